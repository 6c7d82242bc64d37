"""Jobs for acting on recommendations about capacity, inventory risk, delivery promises and checkout."""

from pyspark.sql import DataFrame, SparkSession

from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators import (
    baskets,
    calendar,
    categories,
    forecast_tuning,
    payments,
    promises,
    reach,
    track_record,
)
from feirascope.operators.customers import STATE_KEY, with_customer
from feirascope.operators.sellers import SELLER_KEY
from feirascope.plans.forecasts import seller_series
from feirascope.plans.sales import labelled_items
from feirascope.sources.marketplace import Marketplace


def best_model_forecast_by_seller(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Forecast each seller's demand with its historically best model: the blend or one of its three components.

    The trend suits growing sellers and the mean suits stable ones. Unlike `forecast_model_comparison`,
    this selects the model without using the holdout, so its predictions can be used for planning.
    """
    demand_df = seller_series(Marketplace.at(spark, data_dir), holdout.last_month)
    return forecast_tuning.best_model_forecast(demand_df, SELLER_KEY, holdout)


def forecast_ranges_by_seller(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Forecast each seller's demand with a prediction interval that covered at least 80% of past outcomes.

    Planning capacity on the point forecast leaves no headroom for a high-demand month. Use
    `high_orders` instead.
    """
    demand_df = seller_series(Marketplace.at(spark, data_dir), holdout.last_month)
    return forecast_tuning.forecast_ranges(demand_df, SELLER_KEY, holdout)


def demand_peaks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a state's order count far exceeded its baseline for that weekday.

    Monthly aggregates hide holiday and promotion peaks, which determine depot staffing needs.
    """
    market = Marketplace.at(spark, data_dir)
    return calendar.detect_demand_peaks(
        with_customer(market.orders, market.customers), STATE_KEY
    )


def category_supply_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller concentration per category and month.

    A high-revenue category supplied mostly by one seller is vulnerable to a single stock-out.
    """
    market = Marketplace.at(spark, data_dir)
    return categories.supply_concentration(labelled_items(market), market.orders)


def delivery_promises_by_lane(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Calibrate each lane's promised delivery time to a 95% on-time rate and compare it with current promises.

    Long delivery estimates reduce sales, while late deliveries lower review scores. This shows whether
    to shorten or extend the estimate for each lane (seller state to customer state).
    """
    market = Marketplace.at(spark, data_dir)
    customer_orders_df = with_customer(market.orders, market.customers)
    return promises.calibrate_promises(
        promises.lane_deliveries(customer_orders_df, market.items, market.sellers),
        holdout,
    )


def payment_friction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval time and order abandonment metrics per payment method and month.

    This complements the payment mix by showing which methods need improvement.
    """
    market = Marketplace.at(spark, data_dir)
    return payments.payment_approval_metrics(market.payments, market.orders)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, for bundles and promotions.

    A `lift` well above 1 indicates an association beyond the other product's overall popularity.
    """
    return baskets.find_copurchased_products(Marketplace.at(spark, data_dir).items)


def seller_reach_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance to the nearest seller and the seller count within 50 km per customer zip prefix.

    Recruiting sellers in prefixes with many orders and no nearby seller would shorten the most deliveries.
    """
    market = Marketplace.at(spark, data_dir)
    return reach.seller_reach(
        market.orders, market.customers, market.sellers, market.geolocation
    )


def seller_record_at_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller's delivery and review metrics as of purchase time, for each order and seller.

    The metrics are point-in-time correct. Training on the current scorecard would leak future data.
    """
    market = Marketplace.at(spark, data_dir)
    return track_record.seller_history_at_purchase(
        market.orders, market.items, market.reviews
    )
