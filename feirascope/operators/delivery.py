"""Delivery time, late delivery and open order backlog metrics. Negative durations are not filtered out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from feirascope.functions.dates import SECONDS_PER_DAY, elapsed_seconds
from feirascope.functions.measures import (
    APPROVED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    delivery_days,
    delivery_seconds,
    is_abandoned,
    is_delivered,
    is_late,
)
from feirascope.functions.numbers import safe_divide, rounded_ratio
from feirascope.operators.quantiles import exact_quantiles
from feirascope.sources.scratch import materialize

# Maps each fulfilment stage to its start and end timestamp columns.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED),
    "total": (PURCHASED_AT, DELIVERED),
}

_MICROS_PER_SECOND = 1_000_000


def delivery_facts(orders: DataFrame) -> DataFrame:
    """Return `delivery_days` and `is_late` for each delivered order."""
    return orders.filter(is_delivered()).select(
        "order_id", delivery_days().alias("delivery_days"), is_late().alias("is_late")
    )


def delivery_aggregates() -> list[Column]:
    """Return additive aggregates over orders: delivered count, late count and total delivery time."""
    return [
        count_if(is_delivered()).alias("delivered_orders"),
        count_if(is_late()).alias("late_orders"),
        F.sum(delivery_seconds()).alias("delivery_seconds"),
    ]


def with_delivery_rates(aggregates: DataFrame) -> DataFrame:
    """Add the unrounded mean delivery time and late share to rows of `delivery_aggregates`."""
    return aggregates.withColumns(
        {
            "avg_delivery_days": safe_divide(
                "delivery_seconds", f"delivered_orders * {SECONDS_PER_DAY}"
            ),
            "late_delivery_share": safe_divide("late_orders", "delivered_orders"),
        }
    )


def rollup_delivery_metrics(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up rows of `delivery_aggregates` and add their rates, dropping groups with no deliveries."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("delivered_orders", "late_orders", "delivery_seconds")
    )
    return with_delivery_rates(
        aggregates.groupBy(*by).agg(*sum_exprs).filter("delivered_orders > 0")
    )


def delivery_summary(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return delivery metrics rounded for reporting."""
    avg_days = rounded_ratio(
        "delivery_seconds", f"delivered_orders * {SECONDS_PER_DAY}", 2
    )
    late_share = rounded_ratio("late_orders", "delivered_orders", 4)
    return rollup_delivery_metrics(aggregates, by).select(
        *by,
        "delivered_orders",
        avg_days.cast("double").alias("avg_delivery_days"),
        late_share.cast("double").alias("late_delivery_share"),
    )


def stage_duration_stats(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of each stage's duration in days."""
    duration_micros = (
        (elapsed_seconds(start, end) * _MICROS_PER_SECOND).cast("long").alias(stage)
        for stage, (start, end) in STAGES.items()
    )
    durations = materialize(orders.select(*by, *duration_micros)).unpivot(
        list(by), list(STAGES), "stage", "value"
    )
    statistics = exact_quantiles(
        durations.filter("value IS NOT NULL"), [*by, "stage"], {"median": 50, "p90": 90}
    )
    micros_to_days = f"/ {_MICROS_PER_SECOND} / {SECONDS_PER_DAY}"
    return statistics.selectExpr(
        *by,
        "stage",
        "size AS orders",
        f"mean {micros_to_days} AS avg_days",
        f"median {micros_to_days} AS median_days",
        f"p90 {micros_to_days} AS p90_days",
    )


def open_order_backlog(
    orders: DataFrame, coverage: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count open and overdue orders at the end of each day in `coverage`, a row from `time_coverage`.

    To avoid exploding orders into one row per open day, each order emits up to three delta
    events, and the two counts are running sums of those deltas.
    """
    order_dates = orders.filter(~is_abandoned()).selectExpr(
        *by,
        f"date({PURCHASED_AT}) AS opened",
        f"date({DELIVERED}) AS closed",
        f"date({ESTIMATED_DELIVERY_AT}) AS promised",
    )
    intervals = order_dates.filter("opened IS NOT NULL").selectExpr(
        "*",
        "int(closed IS NULL OR closed > opened) AS opens",
        "int(promised IS NOT NULL AND (closed IS NULL OR closed > greatest(opened, promised))) AS slips",
    )
    daily_deltas = (
        intervals.selectExpr(
            *by,
            """stack(3,
                opened, opens, 0,
                greatest(opened, promised), 0, slips,
                closed, -opens, -slips
            ) AS (since, open_change, overdue_change)""",
        )
        .filter("since IS NOT NULL")
        .groupBy(*by, "since")
        .agg(
            F.sum("open_change").alias("open_change"),
            F.sum("overdue_change").alias("overdue_change"),
        )
    )
    # Each row is valid until the next event. The first row also covers earlier days, which are zero-filled.
    window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY since)"
    period = coverage.selectExpr(
        "struct(date(first_purchase) AS first_day, date(last_purchase) AS last_day)"
    )
    running_totals = (
        daily_deltas.withColumn("period", period.scalar())
        .selectExpr(
            *by,
            "since",
            f"sum(open_change) {window} AS open_orders",
            f"sum(overdue_change) {window} AS overdue_orders",
            f"greatest(IF(row_number() {window} > 1, since, NULL), period.first_day) AS first_day",
            f"least(lead(since) {window} - 1, period.last_day) AS last_day",
        )
        .filter("first_day <= last_day")
    )
    return (
        running_totals.selectExpr(
            "*", "explode(sequence(0, datediff(last_day, first_day))) AS days_on"
        )
        .withColumn("day", expr("first_day + days_on"))
        .selectExpr(
            *by,
            "day",
            "IF(day < since, 0, open_orders) AS open_orders",
            "IF(day < since, 0, overdue_orders) AS overdue_orders",
        )
    )
