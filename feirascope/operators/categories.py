"""Revenue by product category, measured as item price plus freight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, row_number, struct

from feirascope.functions.formats import format_month
from feirascope.functions.measures import item_revenue, purchase_month
from feirascope.functions.numbers import safe_divide, total
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators.order_lines import is_skewed_order, is_first_occurrence
from feirascope.operators.ranking import top_k
from feirascope.operators.reshaping import union_by_name
from feirascope.operators.series import order_months

UNKNOWN = "unknown"
ALL = "all"


def enrich_items(
    items: DataFrame, products: DataFrame, translation: DataFrame | None = None
) -> DataFrame:
    """Add `item_revenue` and `category`: the English name, falling back to the original, then to unknown.

    Neither join has a hint, since neither table has a known size bound. Spark broadcasts a table that it
    measures to be small, and otherwise splits partitions skewed by best-selling products.
    """
    category_sql = "product_category_name"
    if translation is not None:
        products = products.join(translation, category_sql, "left")
        category_sql = f"coalesce(product_category_name_english, {category_sql})"
    return items.join(
        products.selectExpr("product_id", f"{category_sql} AS category"),
        "product_id",
        "left",
    ).select(
        *items.columns,
        expr(f"coalesce(category, '{UNKNOWN}') AS category"),
        item_revenue().alias("item_revenue"),
    )


def order_category_revenue(enriched_items: DataFrame) -> DataFrame:
    """Sum `item_revenue` per order and category, so a category's row count is its distinct order count."""
    return enriched_items.groupBy("order_id", "category").agg(
        F.sum("item_revenue").alias("item_revenue")
    )


def category_totals(order_revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of `order_category_revenue` to `item_revenue` and distinct `orders` per category."""
    return order_revenue.groupBy(*by, "category").agg(
        total("item_revenue").alias("item_revenue"), count("*").alias("orders")
    )


def top_categories(
    totals: DataFrame, limit: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows of `category_totals` by revenue."""
    ranked = top_k(totals, "item_revenue", "category", limit, by)
    return ranked.select(*by, "category", "rank", "item_revenue", "orders")


def revenue_cube(
    enriched_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    is_skewed: Column | None = None,
) -> DataFrame:
    """Compute revenue and exact distinct order counts by state, category and month, with all subtotals.

    `level` is a bitmask of the rolled-up dimensions: 4 for state, 2 for category and 1 for month. An order
    has one state and one month, and counts only in its first category when categories are rolled up.
    All subtotals are therefore sums over the finest grain, which avoids expanding the items eightfold.

    Most items are shuffled once, by order. Items matching `is_skewed` (see `is_skewed_order`) are
    pre-aggregated to one row per order and category.
    """
    is_skewed = is_skewed_order(enriched_items) if is_skewed is None else is_skewed
    order_dims = orders.join(customers, "customer_id", "left").select(
        "order_id", "customer_state", purchase_month()
    )
    non_skewed_items = enriched_items.filter(~is_skewed).select(
        "order_id", "category", "item_revenue"
    )
    order_window = Window.partitionBy("order_id").orderBy("category")
    first_row_flags = {
        "is_first": row_number().over(order_window) == 1,
        "first_of_category": is_first_occurrence(order_window, "category"),
    }
    base_cells = (
        union_by_name(
            [non_skewed_items, order_category_revenue(enriched_items.filter(is_skewed))]
        )
        .withColumns(first_row_flags)
        .join(order_dims, "order_id", "left")
        .groupBy("customer_state", "category", "month")
        .agg(
            F.sum("item_revenue").alias("item_revenue"),
            count_if("first_of_category").alias("orders"),
            count_if("is_first").alias("first_counts"),
        )
        .withColumn("period", expr(format_month("month")))
        .fillna(UNKNOWN)
    )
    dimensions = ("customer_state", "category", "period")
    return (
        base_cells.cube(*dimensions)
        .agg(
            expr("int(grouping_id()) AS level"),
            total("item_revenue").alias("item_revenue"),
            expr(
                "IF(grouping(category) = 1, sum(first_counts), sum(orders)) AS orders"
            ),
        )
        .select("level", *dimensions, "item_revenue", "orders")
        .fillna(ALL)
    )


def revenue_growth(
    enriched_items: DataFrame, orders: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Compute revenue per category and complete month, with month-over-month and year-over-year growth."""
    monthly = (
        enriched_items.join(
            order_months(orders, through=holdout.last_month), "order_id"
        )
        .groupBy("category", "month")
        .agg(total("item_revenue").alias("item_revenue"))
    )

    def sum_revenue_between(start: str, end: str) -> str:
        window_spec = "PARTITION BY category ORDER BY year(month) * 12 + month(month)"
        return f"sum(item_revenue) OVER ({window_spec} RANGE BETWEEN {start} AND {end})"

    return monthly.selectExpr(
        "*",
        f"{sum_revenue_between('UNBOUNDED PRECEDING', 'CURRENT ROW')} AS cumulative_revenue",
        f"{sum_revenue_between('1 PRECEDING', '1 PRECEDING')} AS previous_month_revenue",
        f"{sum_revenue_between('12 PRECEDING', '12 PRECEDING')} AS previous_year_revenue",
    ).withColumns(
        {
            "month_growth": safe_divide(
                "item_revenue - previous_month_revenue", "previous_month_revenue"
            ),
            "year_growth": safe_divide(
                "item_revenue - previous_year_revenue", "previous_year_revenue"
            ),
        }
    )


def supply_concentration(enriched_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the seller count, units sold and top seller's share per category and purchase month.

    `effective_sellers` is the inverse Herfindahl index: the number of equally sized sellers that would
    give the same concentration. Ties for top seller are broken by the smaller id.
    """
    units = col("sold").cast("double")
    return (
        enriched_items.join(order_months(orders), "order_id")
        .groupBy("category", "month", "seller_id")
        .agg(count("*").alias("sold"))
        .groupBy("category", "month")
        .agg(
            count("*").alias("sellers"),
            F.sum("sold").alias("units"),
            min_by("seller_id", struct(-col("sold"), "seller_id")).alias(
                "top_seller_id"
            ),
            (F.max(units) / F.sum(units)).alias("top_seller_share"),
            (F.sum(units) ** 2 / F.sum(units**2)).alias("effective_sellers"),
        )
    )
