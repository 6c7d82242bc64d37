"""Point-in-time seller metrics as of each purchase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from feirascope.functions.measures import DELIVERED, PURCHASED_AT, is_late
from feirascope.functions.numbers import safe_divide
from feirascope.operators.reshaping import union_by_name
from feirascope.sources.scratch import materialize

_COUNT_COLUMNS = ("past_orders", "delivered_orders", "late_orders", "review_rows")


def seller_history_at_purchase(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, skew_threshold: int = 16
) -> DataFrame:
    """Compute prior orders, deliveries, late deliveries and review scores for each seller of each dated order.

    Only events strictly before the purchase count. Each event is attributed to its order's sellers at the
    time it became known, and never before that order was placed. Orders with more than `skew_threshold`
    sellers and more than `skew_threshold` review timestamps would fan out into too many events, so their
    reviews are looked up separately. The threshold affects only performance, never the result.
    """
    dated_orders = orders.filter(col(PURCHASED_AT).isNotNull()).select(
        "order_id", PURCHASED_AT, DELIVERED, is_late().alias("late")
    )
    seller_orders = materialize(
        items.select("order_id", "seller_id").distinct().join(dated_orders, "order_id")
    )
    review_events = materialize(
        reviews.dropna(subset=["review_score", "review_answer_timestamp"])
        .groupBy("order_id", col("review_answer_timestamp").alias("moment"))
        .agg(count("*").alias("review_rows"), F.sum("review_score").alias("score_sum"))
    )
    ids_over_threshold = [
        df.groupBy("order_id")
        .count()
        .filter(col("count") > skew_threshold)
        .drop("count")
        for df in (seller_orders, review_events)
    ]
    skewed_order_ids = materialize(
        ids_over_threshold[0].join(ids_over_threshold[1], "order_id")
    )
    non_skewed_reviews = materialize(
        review_events.join(skewed_order_ids, "order_id", "anti")
    )

    def build_events(df: DataFrame, time_column: str, *metric_exprs: str) -> DataFrame:
        return df.dropna(subset=time_column).selectExpr(
            "seller_id",
            f"greatest({PURCHASED_AT}, {time_column}) AS moment",
            *metric_exprs,
        )

    purchases = seller_orders.select(
        "order_id", "seller_id", col(PURCHASED_AT).alias("moment")
    )
    event_dfs = [
        build_events(seller_orders, PURCHASED_AT, "1 AS past_orders"),
        build_events(
            seller_orders,
            DELIVERED,
            "1 AS delivered_orders",
            "int(late) AS late_orders",
        ),
        build_events(
            seller_orders.join(non_skewed_reviews, "order_id"),
            "moment",
            "review_rows",
            "score_sum",
        ),
    ]
    partial_totals = [
        _with_prior_totals(purchases, union_by_name(event_dfs), "seller_id")
    ]
    if not skewed_order_ids.isEmpty():
        skewed_seller_orders = seller_orders.join(
            skewed_order_ids, "order_id", "semi"
        ).selectExpr("seller_id", "order_id AS vast_id", PURCHASED_AT)
        lookups = purchases.join(skewed_seller_orders, "seller_id").filter(
            f"{PURCHASED_AT} < moment"
        )
        skewed_reviews = review_events.join(
            skewed_order_ids, "order_id", "semi"
        ).withColumnRenamed("order_id", "vast_id")
        partial_totals.append(_with_prior_totals(lookups, skewed_reviews, "vast_id"))
    mean_score = safe_divide("sum(score_sum)", "sum(review_rows)").alias(
        "avg_review_score"
    )
    return (
        union_by_name(partial_totals)
        .groupBy("order_id", "seller_id")
        .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS), mean_score)
    )


def _with_prior_totals(lookups: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Join each `lookups` row to the cumulative totals of its key's events strictly before its `moment`.

    Running totals are computed across days and then within each day, so a hot key is never sorted in one task.
    """
    metric_columns = [
        column for column in events.columns if column not in (key, "moment")
    ]
    sum_exprs = [F.sum(metric).alias(metric) for metric in metric_columns]

    def sum_preceding(time_column: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(time_column)
        return struct(
            *(
                (F.sum(metric).over(window) - col(metric)).alias(metric)
                for metric in metric_columns
            )
        )

    timestamp_totals = materialize(
        union_by_name([events, lookups.select(key, "moment", lit(True).alias("asked"))])
        .fillna(0, metric_columns)
        .groupBy(key, "moment", col("moment").cast("date").alias("day"))
        .agg(F.max("asked").alias("asked"), *sum_exprs)
    )
    totals_before_day = (
        timestamp_totals.groupBy(key, "day")
        .agg(*sum_exprs)
        .select(key, "day", sum_preceding("day", key).alias("earlier"))
    )
    prior_totals = (
        timestamp_totals.withColumn("lately", sum_preceding("moment", key, "day"))
        .filter("asked")
        .join(totals_before_day, [key, "day"])
        .selectExpr(
            key,
            "moment",
            *(
                f"earlier.{metric} + lately.{metric} AS {metric}"
                for metric in metric_columns
            ),
        )
    )
    return lookups.join(prior_totals, [key, "moment"])
