"""A pooled demand model across all (customer state, category) pairs.

Most pairs are too sparse to forecast from their own history. The baseline for each is its category's
recent demand times its state's market share. A regression on past months then corrects the baseline
for the pair's own mix, category momentum, seller availability and seasonality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit

from feirascope.functions.dates import calendar_months_between
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.models.linear import LinearModel
from feirascope.operators.customers import STATE_KEY
from feirascope.operators.series import order_months, pack_series, unpack_series
from feirascope.sources.scratch import materialize

STATE_CATEGORY_KEY = (*STATE_KEY, "category")

_BASELINE = "category_recent * state_year / greatest(market_year, 1)"


def _excess_growth(metric: str, reference: str) -> str:
    """Return SQL for the baseline times the category's excess growth over the market, from `reference` to `metric`."""
    return f"baseline * (try_divide(category_{metric} * market_{reference}, category_{reference} * market_{metric}) - 1)"


# Corrections to the baseline, measured in orders. The regression fits a coefficient for each.
_CORRECTION_FEATURES = {
    "own_level": "recent - baseline",
    "category_mix": "category_recent * year / greatest(category_year, 1) - baseline",
    "momentum": _excess_growth("latest", "recent"),
    "reversion": _excess_growth("year", "recent"),
    "seller_availability": _excess_growth("sellers_latest", "sellers_recent"),
    "season": "baseline * (season_index - 1)",
}
# Training uses all past months, with sample weights that decay exponentially at this half-life.
_HALF_LIFE_MONTHS = 6


def pooled_forecast(
    labelled_items: DataFrame, orders: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return holdout `actual_orders` and `predicted_orders` for every pair with sales by the cutoff.

    `orders` must include the customer's state. Orders after the cutoff do not affect predictions.
    """
    sales = materialize(
        labelled_items.select("order_id", "category", "seller_id")
        .distinct()
        .join(order_months(orders, STATE_KEY, holdout.last_month), "order_id")
    )
    examples = materialize(_build_examples(sales, holdout))
    cutoff = f"DATE '{holdout.last_training_month}'"
    weight = F.pow(0.5, calendar_months_between("origin", cutoff) / _HALF_LIFE_MONTHS)
    label = expr("actual_orders - baseline")
    train_df = examples.filter(f"month <= {cutoff}").withColumns(
        {"label": label, "weight": weight}
    )
    model = LinearModel.fit(
        train_df, list(_CORRECTION_FEATURES), "gaussian", ridge=1e-6, intercept=False
    )
    prediction = greatest(col("baseline") + model.margin(), lit(0))
    return examples.filter(f"origin = {cutoff}").select(
        *STATE_CATEGORY_KEY,
        "month",
        "actual_orders",
        prediction.alias("predicted_orders"),
    )


def _build_examples(sales: DataFrame, holdout: Holdout) -> DataFrame:
    """Build one row per pair, forecast `origin` and target `month`, with point-in-time features and actuals."""
    demand = materialize(
        sales.groupBy(*STATE_CATEGORY_KEY, "month").agg(
            count_distinct("order_id").alias("order_count")
        )
    )
    market_series = pack_series(
        demand.groupBy("month").agg(F.sum("order_count").alias("order_count"))
    )
    prev_month, same_month, next_month = (
        f"nullif(get(market.counts, year_ago + {n}), 0)" for n in (-1, 0, 1)
    )
    return (
        _build_origin_features(demand, sales, holdout)
        .selectExpr(
            "* EXCEPT (month)",
            "month AS origin",
            "posexplode(coming) AS (ahead, actual_orders)",
        )
        .withColumn("month", expr("add_months(origin, ahead + 1)"))
        .withColumn("market", market_series.selectExpr("struct(*)").scalar())
        .withColumn(
            "year_ago", calendar_months_between("market.first_month", "month") - 12
        )
        .selectExpr(
            "*",
            f"{_BASELINE} AS baseline",
            # Ratio of the year-ago month to its centered three-month mean, if all three are known at the origin.
            f"IF(ahead < 11, 3 * {same_month} / ({prev_month} + {same_month} + {next_month}), NULL) AS season_index",
        )
        .selectExpr(
            *STATE_CATEGORY_KEY,
            "origin",
            "month",
            "actual_orders",
            "baseline",
            # Round so that the regression does not fit floating-point noise.
            *(
                f"round(coalesce({correction}, 0), 9) AS {name}"
                for name, correction in _CORRECTION_FEATURES.items()
            ),
        )
    )


def _build_origin_features(
    demand: DataFrame, sales: DataFrame, holdout: Holdout
) -> DataFrame:
    """Compute trailing demand at each level and future counts (`coming`) per pair and month up to the cutoff."""
    window_spec = f"PARTITION BY {', '.join(STATE_CATEGORY_KEY)} ORDER BY month"
    future_counts = (
        f"lead(order_count, {lead}) OVER ({window_spec})"
        for lead in range(1, holdout.horizon + 1)
    )
    pair_features = materialize(
        unpack_series(
            pack_series(demand, STATE_CATEGORY_KEY, holdout.last_month),
            STATE_CATEGORY_KEY,
        )
        .selectExpr(
            *STATE_CATEGORY_KEY,
            "month",
            "double(order_count) AS latest",
            f"{_trailing_sum('order_count', 3, STATE_CATEGORY_KEY)} / 3 AS recent",
            f"{_trailing_sum('order_count', 12, STATE_CATEGORY_KEY)} AS year",
            f"CAST(array({', '.join(future_counts)}) AS ARRAY<BIGINT>) AS coming",
        )
        .filter(f"month <= DATE '{holdout.last_training_month}'")
    )
    periods = ("latest", "recent", "year")
    levels = {
        ("month", *STATE_KEY): {"state_year": "year"},
        ("month", "category"): {f"category_{period}": period for period in periods},
        ("month",): {f"market_{period}": period for period in periods},
    }
    return _with_totals(pair_features, levels).join(
        _build_supply_features(sales), ["category", "month"], "left"
    )


def _build_supply_features(sales: DataFrame) -> DataFrame:
    """Compute current and trailing active seller counts per category and month, plus market-wide totals."""
    active_sellers = (
        sales.groupBy("category", "month")
        .agg(expr("double(count(DISTINCT seller_id)) AS category_sellers_latest"))
        .selectExpr(
            "*",
            f"{_trailing_sum('category_sellers_latest', 3, ['category'])} AS category_sellers_recent",
        )
    )
    market_sums = {
        f"market_sellers_{period}": f"category_sellers_{period}"
        for period in ("latest", "recent")
    }
    return _with_totals(active_sellers, {("month",): market_sums})


def _trailing_sum(column: str, months: int, partition_cols: Sequence[str]) -> str:
    """Return SQL for a rolling sum of `column` over the last `months` calendar months of each series."""
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY year(month) * 12 + month(month)"
    return f"double(sum({column}) OVER ({window_spec} RANGE {months - 1} PRECEDING))"


def _with_totals(
    df: DataFrame, levels: Mapping[tuple[str, ...], Mapping[str, str]]
) -> DataFrame:
    """Join named column totals at each aggregation level. A window would put all rows of a group in one task."""
    joined = df
    for group_cols, sums in levels.items():
        totals = df.groupBy(*group_cols).agg(
            *(F.sum(column).alias(name) for name, column in sums.items())
        )
        joined = joined.join(totals, list(group_cols))
    return joined
