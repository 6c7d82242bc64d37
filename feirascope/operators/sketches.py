"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from feirascope.functions.formats import format_month
from feirascope.functions.measures import delivery_days, is_delivered, purchase_month
from feirascope.operators.categories import ALL
from feirascope.operators.customers import UNIQUE_CUSTOMER_KEY, with_customer
from feirascope.operators.series import order_months

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Frequency sketches are merged in two stages: into this many groups, then into one.
_MERGE_GROUPS = 256


def distinct_sketch(value_expr: str) -> str:
    """Return a SQL aggregate that builds a HyperLogLog sketch of non-null values of any type."""
    return f"hll_sketch_agg(IF({value_expr} IS NULL, NULL, xxhash64({value_expr})), {_REGISTER_BITS})"


def buyer_sketches(
    labelled_items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute `item_rows` and a `sketch` of distinct buyers per category and purchase month."""
    buyers = order_months(
        with_customer(orders, customers, UNIQUE_CUSTOMER_KEY), UNIQUE_CUSTOMER_KEY
    )
    return (
        labelled_items.join(buyers, "order_id")
        .groupBy("category", "month")
        .agg(
            count("*").alias("item_rows"),
            expr(f"{distinct_sketch('customer_unique_id')} AS sketch"),
        )
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers, including all subtotals, using only the output of `buyer_sketches`.

    `level` is the grouping ID: it adds 2 where categories are rolled up and 1 where months are.
    """
    return (
        sketches.cube("category", "month")
        .agg(
            expr("int(grouping_id()) AS level"),
            F.sum("item_rows").alias("item_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers"),
        )
        .selectExpr(
            "level",
            f"coalesce(category, '{ALL}') AS category",
            f"coalesce({format_month('month')}, '{ALL}') AS period",
            "item_rows",
            "buyers",
        )
    )


def delivery_percentiles(
    orders: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of delivery days per purchase month."""
    return (
        orders.filter(is_delivered())
        .select(*group_columns, purchase_month(), delivery_days().alias("days"))
        .groupBy(*group_columns, "month")
        .agg(
            count("*").alias("delivered_orders"),
            expr(
                f"percentile_approx(days, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS days"
            ),
        )
        .selectExpr(
            *group_columns,
            "month",
            "delivered_orders",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def frequent_products(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every product with at least `min_share` of units sold, and none below half of that.

    A Misra-Gries sketch with c counters has an error of at most 3.5 / c of total units. The sketch is sized
    to keep that below a quarter of `min_share`, and products estimated at three quarters or more are returned.
    """
    num_counters = math.ceil(16 / min_share)
    return (
        items.select(
            "product_id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        # Spark cannot merge zero sketches, so add a null placeholder row that is excluded from the results.
        .unionByName(
            items.sparkSession.sql("SELECT NULL AS product_id, 0 AS merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
            count("product_id").alias("units"),
        )
        .selectExpr(
            f"approx_top_k_combine(sketch, {num_counters}) AS sketch",
            "sum(units) AS total_units",
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_counters}))", "total_units"
        )
        .toDF("product_id", "estimated_units", "total_units")
        .filter(
            f"product_id IS NOT NULL AND estimated_units >= {0.75 * min_share} * total_units"
        )
    )
