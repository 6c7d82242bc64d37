"""Calibrate promised delivery times from historical carrier performance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from feirascope.functions.measures import (
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    is_delivered,
    is_late,
)
from feirascope.functions.numbers import safe_divide
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.sources.scratch import materialize

LANE_KEY = ("seller_state", "customer_state")
# Pseudo-count for shrinking a lane's distribution toward its destination state's, and the state's toward
# the marketplace's. A few parcels are not enough to estimate the 95th percentile.
_PRIOR_WEIGHT_PARCELS = 50


def lane_deliveries(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return one row per delivered order and seller state. `orders` must include the customer state."""
    origins = (
        items.select("order_id", "seller_id")
        .join(sellers.select("seller_id", "seller_state").dropna(), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    return orders.filter(is_delivered()).join(origins, "order_id")


def calibrate_promises(
    deliveries: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT, percentile: int = 95
) -> DataFrame:
    """Estimate the `percentile` delivery time per lane of `lane_deliveries` and backtest it on the holdout.

    `proposed_days` runs from the purchase date to a midnight deadline and is fitted on the
    `past_orders` delivered before the cutoff; sparse lanes are shrunk more toward pooled estimates.
    On the `holdout_orders` it is compared with `current_days`, the mean time actually promised,
    and the share of late deliveries is reported for both.
    """
    purchase_date, delivery_date, promised_date = (
        col(c).cast("date") for c in (PURCHASED_AT, DELIVERED, ESTIMATED_DELIVERY_AT)
    )
    is_training = greatest(purchase_date, delivery_date) < holdout.first_month
    is_holdout = purchase_date.between(holdout.first_month, holdout.last_day)
    # Pre-aggregate by lane and day count so window partitions stay small even for high-volume lanes.
    histogram = deliveries.groupBy(
        *LANE_KEY, (datediff(delivery_date, purchase_date) + 1).alias("needed_days")
    ).agg(
        count_if(is_training).alias("past"),
        count_if(is_holdout).alias("held_out"),
        count_if(is_holdout & is_late()).alias("late"),
        count_if(is_holdout & promised_date.isNotNull()).alias("promises"),
        F.sum(when(is_holdout, datediff(promised_date, purchase_date))).alias(
            "promised_days"
        ),
    )
    histogram = materialize(histogram)
    return (
        histogram.join(_propose_delivery_days(histogram, percentile), list(LANE_KEY))
        .groupBy(*LANE_KEY, "proposed_days")
        .agg(
            F.sum("past").alias("past_orders"),
            F.sum("held_out").alias("holdout_orders"),
            safe_divide(
                "sum(held_out * int(needed_days > proposed_days))", "sum(held_out)"
            ).alias("proposed_late_share"),
            safe_divide("sum(promised_days)", "sum(promises)").alias("current_days"),
            safe_divide("sum(late)", "sum(held_out)").alias("current_late_share"),
        )
    )


def _propose_delivery_days(histogram: DataFrame, percentile: int) -> DataFrame:
    """Compute `proposed_days` per lane. It is null only if no lane has any historical deliveries."""
    all_days = histogram.agg(collect_set("needed_days")).scalar()
    lanes = histogram.select(*LANE_KEY).distinct().withColumn("days", all_days)
    grid = lanes.select(*LANE_KEY, explode("days").alias("needed_days")).join(
        histogram, [*LANE_KEY, "needed_days"], "left"
    )
    lane_window = Window.partitionBy(*LANE_KEY)
    past_count = coalesce("past", lit(0))

    def pool_counts(*partition_cols: str) -> list[Column]:
        return [
            F.sum(c).over(Window.partitionBy("needed_days", *partition_cols))
            for c in ("met", "parcels")
        ]

    def shrink_to_prior(
        on_time_count: Column, parcel_count: Column, prior_rate: Column
    ) -> Column:
        return (on_time_count + _PRIOR_WEIGHT_PARCELS * prior_rate) / (
            parcel_count + _PRIOR_WEIGHT_PARCELS
        )

    on_time_rate = shrink_to_prior(
        col("met"),
        col("parcels"),
        shrink_to_prior(*pool_counts("customer_state"), try_divide(*pool_counts())),
    )
    return (
        grid.withColumns(
            {
                "met": F.sum(past_count).over(lane_window.orderBy("needed_days")),
                "parcels": F.sum(past_count).over(lane_window),
            }
        )
        .withColumn("is_enough", F.round(on_time_rate * 100, 9) >= percentile)
        .groupBy(*LANE_KEY)
        .agg(expr("min(needed_days) FILTER (WHERE is_enough) AS proposed_days"))
    )
