"""Denormalized fact table with one row per order, for ad hoc analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr

from feirascope.functions.measures import (
    delivery_days,
    is_late,
    item_revenue,
    purchase_month,
)
from feirascope.functions.numbers import to_money


def build_order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Join each order to its customer and to its item, payment and review aggregates.

    Items, payments and reviews are first aggregated to one row per order. This prevents double counting
    from join fan-out and leaves them co-partitioned, so the joins between them need no further shuffle.
    """
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        count_distinct("seller_id").alias("seller_count"),
        F.sum(item_revenue()).alias("item_revenue"),
    )
    payment_totals = payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), F.sum("payment_value").alias("payment_value")
    )
    review_stats = reviews.groupBy("order_id").agg(
        count_distinct("review_id").alias("review_count"),
        avg("review_score").alias("avg_review_score"),
    )
    base_orders = orders.select(
        "order_id",
        "customer_id",
        purchase_month(),
        delivery_days().alias("delivery_days"),
        is_late().alias("is_late"),
    )
    return (
        base_orders.join(customers, "customer_id", "left")
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(review_stats, "order_id", "left")
        .select(
            "order_id",
            "month",
            "customer_unique_id",
            "customer_state",
            expr("coalesce(item_count, 0) AS item_count"),
            expr("coalesce(seller_count, 0) AS seller_count"),
            to_money("item_revenue").alias("item_revenue"),
            expr("coalesce(payment_count, 0) AS payment_count"),
            to_money("payment_value").alias("payment_value"),
            expr("coalesce(review_count, 0) AS review_count"),
            "avg_review_score",
            "delivery_days",
            "is_late",
        )
    )
