"""Calendar effects on demand: incomplete months and daily sales peaks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    greatest,
    last_day,
    lit,
    posexplode,
    reverse,
    sort_array,
    sqrt,
    struct,
    trunc,
    unix_date,
    weekday,
    when,
)

from feirascope.functions.measures import PURCHASED_AT
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators.forecast import SEASON_MONTHS
from feirascope.operators.series import pack_series

COMPLETE = "complete"

# Minimum monthly volume, as a share of the order-weighted mean monthly order count. That mean is robust
# to occasional orders with mistyped dates, regardless of how many months they span.
_MIN_VOLUME_SHARE = 0.05
# Number of preceding weeks in a day's same-weekday baseline.
_BASELINE_WEEKS = 4


def daily_order_counts(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `order_count` for each `day` that has orders."""
    dated_orders = orders.filter(col(PURCHASED_AT).isNotNull())
    return dated_orders.groupBy(*by, col(PURCHASED_AT).cast("date").alias("day")).agg(
        F.count("*").alias("order_count")
    )


def month_completeness(orders: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Return a completeness `finding` for every month from the first purchase to the last.

    The finding is the first that applies: 'empty'; 'starts_late' or 'ends_early' if the data begins
    or ends mid-month; 'low_volume' if the count is below the minimum volume or `min_share` of
    `usual_orders` (the median of the previous twelve months that met the minimum); otherwise 'complete'.
    """
    daily = daily_order_counts(orders)
    monthly = daily.groupBy(trunc("day", "month").alias("month")).agg(
        F.sum("order_count").alias("order_count")
    )
    date_range = daily.select(
        struct(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )

    position = col("position")
    month = col("month")
    count = col("order_count")
    weighted_mean = monthly.select(F.sum(count.cast("double") * count) / F.sum(count))
    prior_counts = F.filter(
        F.slice("counts", 1, position),
        lambda order_count: order_count >= col("least_real"),
    )
    median = "(get(compared, int((size(compared) - 1) / 2)) + get(compared, int(size(compared) / 2))) / 2"
    finding = (
        when(count == 0, "empty")
        .when(col("period.first_day") > month, "starts_late")
        .when(col("period.last_day") < last_day(month), "ends_early")
        .when(
            count < greatest(col("usual_orders") * min_share, "least_real"),
            "low_volume",
        )
        .otherwise(COMPLETE)
    )
    return (
        pack_series(monthly)
        .withColumns(
            {
                "period": date_range.scalar(),
                "least_real": weighted_mean.scalar() * _MIN_VOLUME_SHARE,
            }
        )
        .select("*", posexplode("counts").alias("position", "order_count"))
        .withColumn("month", add_months("first_month", position))
        .withColumn(
            "compared", sort_array(F.slice(reverse(prior_counts), 1, SEASON_MONTHS))
        )
        .withColumn("usual_orders", expr(median))
        .select("month", "order_count", "usual_orders", finding.alias("finding"))
    )


def latest_holdout(
    orders: DataFrame, horizon: int = DEFAULT_HOLDOUT.horizon
) -> Holdout:
    """Return a holdout of `horizon` months ending with the last complete month of orders."""
    (last_month,) = (
        month_completeness(orders)
        .filter(col("finding") == COMPLETE)
        .agg(F.max("month"))
        .first()
    )
    if last_month is None:
        raise ValueError("the orders have no complete month to place a cutoff by")
    holdout_start = Holdout(last_month).month(1 - max(horizon, 0))
    return Holdout(holdout_start - timedelta(days=1), horizon)


def detect_demand_peaks(
    orders: DataFrame,
    by: Sequence[str],
    min_lift: float = 1.5,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Return the days when a segment's orders far exceed those on the same weekday in the previous four weeks.

    `expected_orders` is the mean of those four days, with a minimum of 1. `lift` is the ratio of actual to
    expected orders, and `surprise` is the Poisson z-score. A peak must meet both thresholds, since small
    segments have high lifts by chance and large ones have high z-scores from any drift. A segment's
    first four weeks have no baseline and are excluded.
    """
    day = unix_date("day")
    count = col("order_count")
    expected = col("expected_orders")
    baseline_days = 7 * _BASELINE_WEEKS
    baseline_window = (
        Window.partitionBy(*by, weekday("day"))
        .orderBy(day)
        .rangeBetween(-baseline_days, -1)
    )
    return (
        daily_order_counts(orders, by)
        .withColumn("days_open", day - F.min(day).over(Window.partitionBy(*by)))
        .withColumn(
            "expected_orders",
            greatest(F.sum(count).over(baseline_window) / _BASELINE_WEEKS, lit(1)),
        )
        .withColumns(
            {"lift": count / expected, "surprise": (count - expected) / sqrt(expected)}
        )
        .filter(col("days_open") >= baseline_days)
        .filter((col("lift") >= min_lift) & (col("surprise") >= min_z_score))
        .drop("days_open")
    )
