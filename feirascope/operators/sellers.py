"""Seller performance metrics. A payment can span sellers, so seller revenue is computed from order items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from feirascope.functions.measures import (
    SHIPPED_AT,
    is_late,
    item_revenue,
    purchase_month,
)
from feirascope.functions.numbers import to_money, safe_divide, total
from feirascope.operators.order_lines import is_skewed_order, is_first_occurrence
from feirascope.operators.reshaping import union_by_name
from feirascope.operators.reviews import score_aggregates
from feirascope.sources.scratch import materialize

SELLER_KEY = ("seller_id",)


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute revenue, missed shipping deadlines, late deliveries and review scores for every registered seller.

    A multi-seller order and its reviews count once for each seller.
    """
    seller_orders = items.groupBy("order_id", "seller_id").agg(
        F.sum(item_revenue()).alias("item_revenue"),
        F.min("shipping_limit_date").alias("deadline"),
    )
    scores = (
        reviews.groupBy("order_id")
        .agg(*score_aggregates())
        .select("order_id", "score_sum", "scored_rows")
    )
    # Materialize first: Spark can split a skewed partition only if the join reshuffles both sides.
    order_outcomes = materialize(
        orders.select("order_id", SHIPPED_AT, is_late().alias("is_late")).join(
            scores, "order_id", "left"
        )
    )
    performance = (
        seller_orders.join(order_outcomes, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("item_revenue").alias("item_revenue"),
            count("*").alias("orders"),
            expr(f"count_if({SHIPPED_AT} > deadline) AS missed_deadline_orders"),
            count("is_late").alias("delivered_orders"),
            expr("avg(int(is_late)) AS late_delivery_share"),
            safe_divide("sum(score_sum)", "sum(scored_rows)").alias("avg_review_score"),
        )
    )
    count_columns = ("orders", "missed_deadline_orders", "delivered_orders")
    return sellers.join(performance, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        to_money("item_revenue").alias("item_revenue"),
        *(expr(f"coalesce({column}, 0) AS {column}") for column in count_columns),
        "late_delivery_share",
        "avg_review_score",
    )


def seller_sales(
    labelled_items: DataFrame, orders: DataFrame, is_skewed: Column | None = None
) -> DataFrame:
    """Aggregate `revenue` and `order_count` by seller, purchase month and category, for items with a matching order.

    An order can span categories, so distinct order counts are not additive across them. Rows with a
    null category hold the seller's monthly totals, where each order is counted only under its first
    category.

    Most items are shuffled once, by order. Items matching `is_skewed` (see `is_skewed_order`) are
    pre-aggregated and also partitioned by seller, then joined to orders so that adaptive query
    execution (AQE) can split the skewed partitions.
    """
    is_skewed = is_skewed_order(labelled_items) if is_skewed is None else is_skewed
    line_key = ("order_id", *SELLER_KEY, "category")
    non_skewed_lines = labelled_items.filter(~is_skewed).select(
        *line_key, "item_revenue"
    )
    skewed_lines = (
        labelled_items.filter(is_skewed)
        .groupBy(*line_key)
        .agg(F.sum("item_revenue").alias("item_revenue"))
    )
    order_months = orders.select("order_id", purchase_month())
    lines = union_by_name(
        [
            _flag_first_lines(non_skewed_lines, "order_id").join(
                order_months.filter(~is_skewed), "order_id"
            ),
            _flag_first_lines(skewed_lines, "order_id", *SELLER_KEY).join(
                order_months.filter(is_skewed), "order_id"
            ),
        ]
    )
    category_sales = lines.groupBy(*SELLER_KEY, "month", "category").agg(
        total("item_revenue").alias("revenue"),
        count_if("first_of_category").alias("order_count"),
        count_if("first_of_seller").alias("first_counts"),
    )
    return _with_month_totals(category_sales)


def _flag_first_lines(lines: DataFrame, *partition_columns: str) -> DataFrame:
    """Flag each order's first line per seller and per (seller, category), shuffling by `partition_columns`."""
    window = Window.partitionBy(*partition_columns).orderBy(*SELLER_KEY, "category")
    return lines.withColumns(
        {
            "first_of_seller": is_first_occurrence(window, *SELLER_KEY),
            "first_of_category": is_first_occurrence(window, *SELLER_KEY, "category"),
        }
    )


def _with_month_totals(category_sales: DataFrame) -> DataFrame:
    """Add a null-category subtotal row per seller and month. A window partition has at most one row per category."""
    month_window = Window.partitionBy(*SELLER_KEY, "month")
    with_totals = category_sales.withColumns(
        {
            "month_revenue": F.sum("revenue").over(month_window),
            "month_orders": F.sum("first_counts").over(month_window),
            "first_of_month": col("category") == F.min("category").over(month_window),
        }
    )
    stack_expr = (
        "stack(2, category, revenue, order_count, NULL, month_revenue, month_orders)"
    )
    return (
        with_totals.selectExpr(
            *SELLER_KEY,
            "month",
            "first_of_month",
            f"{stack_expr} AS (category, revenue, order_count)",
        )
        .filter("category IS NOT NULL OR first_of_month")
        .drop("first_of_month")
    )
