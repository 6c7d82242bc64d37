"""Monthly demand and forecasting jobs for the marketplace and its segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators import forecast, forecast_evaluation, series
from feirascope.operators.categories import UNKNOWN
from feirascope.operators.customers import STATE_KEY, with_customer
from feirascope.operators.order_lines import is_skewed_order
from feirascope.operators.sellers import SELLER_KEY
from feirascope.plans.sales import labelled_items
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs
from feirascope.sources.schemas import ORDERS

PRODUCT = ("product_id",)


def seller_series(market: Marketplace, through: date) -> DataFrame:
    """Build the packed demand series for every seller with a sale in or before the month `through`."""
    return series.item_series(market.items, market.orders, SELLER_KEY, through)


def product_series(market: Marketplace, through: date | None = None) -> DataFrame:
    """Build the packed demand series for every product with sales, up to the month `through` if given."""
    return series.item_series(
        market.items, market.orders, PRODUCT, through, is_skewed_order(market.items)
    )


def monthly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write gap-filled monthly order counts as CSV.

    This is the forecast's input series. Months without orders are filled with 0, and partial months
    at either end are kept.
    """
    demand = series.unpack_series(
        series.order_series(Marketplace.at(spark, data_dir).orders)
    )
    return Outputs(spark, output_dir).monthly_csv("monthly_demand", demand)


def monthly_demand_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly orders per customer state, filling gaps between each state's first and last month."""
    market = Marketplace.at(spark, data_dir)
    return series.unpack_series(
        series.order_series(with_customer(market.orders, market.customers), STATE_KEY),
        STATE_KEY,
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    holdout: Holdout = DEFAULT_HOLDOUT,
    train: DataFrame | None = None,
) -> DataFrame:
    """Forecast marketplace demand and evaluate it on the holdout.

    `rmse` and `mae` are the same on every row. They cover the forecast months that have actuals, and
    are null if there are none. If `train` is given, that series is forecast instead, and the
    marketplace's orders, if any, are used only for evaluation.
    """
    market = Marketplace.at(spark, data_dir)
    if train is None:
        return forecast.with_error_metrics(
            forecast.forecast(series.order_series(market.orders), holdout)
        ).drop("lead")
    orders = market.optional(ORDERS)
    actuals = (
        None if orders is None else series.unpack_series(series.order_series(orders))
    )
    return forecast.forecast_demand(train, holdout, actuals).drop("lead")


def forecast_timeline(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Combine the marketplace's training months, holdout months and forecast into one timeline.

    This is the source data for the forecast chart. `error` is predicted minus actual.
    """
    return forecast.build_forecast_timeline(
        series.order_series(Marketplace.at(spark, data_dir).orders), holdout
    )


def demand_forecast_by_state(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Forecast and evaluate demand independently for each customer state.

    A state whose orders stopped before the cutoff is forecast from its own last month.
    """
    market = Marketplace.at(spark, data_dir)
    demand = series.order_series(
        with_customer(market.orders, market.customers), STATE_KEY
    )
    return forecast.with_error_metrics(
        forecast.forecast(demand, holdout), STATE_KEY
    ).drop("lead", "model_name")


def demand_forecast_by_seller(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Forecast the holdout months for every registered seller, including new and inactive ones.

    Capacity planning needs the same months for all sellers, so inactive months up to the cutoff are
    filled with 0. Sellers with no history get a forecast of 0.
    """
    market = Marketplace.at(spark, data_dir)
    demand = market.sellers.select(*SELLER_KEY).join(
        seller_series(market, holdout.last_training_month), *SELLER_KEY, "left"
    )
    return forecast.forecast(demand, holdout).select(
        *SELLER_KEY, "month", "history_months", "predicted_order_count"
    )


def demand_forecast_by_category(
    spark: SparkSession, data_dir: str, holdout: Holdout = Holdout(horizon=15)
) -> DataFrame:
    """Forecast demand per category more than a year ahead, for inventory planning.

    Beyond twelve months, the last seasonal cycle repeats. Predictions are never fed back in as history.
    """
    market = Marketplace.at(spark, data_dir)
    demand = series.item_series(
        labelled_items(market), market.orders, ["category"], holdout.last_training_month
    )
    return forecast.forecast(demand, holdout).select(
        "category", "month", "predicted_order_count"
    )


def train_holdout_split_by_product(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Split each product's gap-filled monthly demand into training and holdout sets.

    The result can be used to train and test other models. Each series runs from the product's first
    sale to its last.
    """
    market = Marketplace.at(spark, data_dir)
    return series.split_at_cutoff(product_series(market), holdout, PRODUCT)


def forecast_components_by_product(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return the mean, trend and seasonal components of each product's forecast.

    Useful for explaining unexpected predictions. Products first sold after the cutoff have no rows.
    """
    market = Marketplace.at(spark, data_dir)
    demand = product_series(market, holdout.last_training_month)
    return forecast.get_forecast_components(demand, holdout, PRODUCT)


def forecast_accuracy_by_product(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Evaluate each product's forecast against its actual sales in the holdout.

    Shows which product forecasts are reliable. Months without sales have an actual of 0.
    """
    market = Marketplace.at(spark, data_dir)
    demand = product_series(market, holdout.last_month)
    return forecast_evaluation.evaluate_accuracy(demand, holdout, PRODUCT)


def forecast_backtest(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Backtest the seller forecasts over twelve rolling cutoffs, reporting error by lead time.

    A single holdout may be unrepresentative. This shows how error varies with season and lead time; a
    negative `bias` indicates under-forecasting.
    """
    demand = seller_series(Marketplace.at(spark, data_dir), holdout.last_month)
    return forecast_evaluation.backtest(demand, holdout).withColumnRenamed(
        "forecasts", "sellers"
    )


def forecast_model_comparison(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Rank the blended forecast against its three components on each eligible seller's holdout.

    Shows whether blending improves accuracy. Rank 1 has the lowest squared error. Sellers need a year
    of history to be eligible.
    """
    demand = seller_series(Marketplace.at(spark, data_dir), holdout.last_month)
    return forecast_evaluation.compare_models(demand, SELLER_KEY, holdout)


def forecast_reconciliation(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Reconcile the state forecasts by scaling them to sum to the marketplace forecast.

    This keeps regional and central plans consistent. Orders without a state are grouped under 'unknown'.
    """
    market = Marketplace.at(spark, data_dir)
    orders_with_state = market.orders.join(
        market.customers, "customer_id", "left"
    ).fillna(UNKNOWN, list(STATE_KEY))
    reconciled = forecast_evaluation.reconcile_forecasts(
        series.monthly_order_counts(orders_with_state, STATE_KEY), *STATE_KEY, holdout
    )
    return reconciled.withColumnRenamed("predicted_order_count", "state_prediction")
