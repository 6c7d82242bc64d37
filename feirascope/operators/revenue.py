"""Payment-based revenue metrics per order, per month and overall.

Orders are included regardless of status. Payments with no matching order are excluded from revenue.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from feirascope.functions.measures import item_revenue, purchase_month
from feirascope.functions.numbers import to_money, rounded_ratio, total
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators.delivery import delivery_aggregates
from feirascope.operators.reshaping import union_by_name


def order_values(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's purchase `month` and `order_payment_value`, the sum of its payments."""
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    return orders.join(payment_totals, "order_id", "left").select(
        *orders.columns, purchase_month(), to_money("paid").alias("order_payment_value")
    )


def monthly_totals(
    orders: DataFrame, payments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `order_count`, `revenue` and delivery totals by purchase month (null for undated orders).

    All measures are additive across months, so the overview, both monthly series and the delivery
    summary can be derived from this small table without rescanning the orders.
    """
    return (
        order_values(orders, payments)
        .groupBy(*by, "month")
        .agg(
            count("*").alias("order_count"),
            total("order_payment_value").alias("revenue"),
            *delivery_aggregates(),
        )
    )


def business_overview(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up `monthly_totals` into revenue, order count, average order value and month range."""
    overall_totals = totals.groupBy(*by).agg(
        total("revenue").alias("total_revenue"),
        expr("coalesce(sum(order_count), 0) AS total_orders"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return overall_totals.withColumn(
        "avg_order_value",
        rounded_ratio("total_revenue", "greatest(total_orders, 1)", 2),
    )


def revenue_by_month(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the revenue time series from `monthly_totals`. Months without orders have no row."""
    return totals.filter("month IS NOT NULL").select(*by, "month", "revenue")


def recent_complete_revenue(
    revenue: DataFrame,
    holdout: Holdout = DEFAULT_HOLDOUT,
    num_months: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest `num_months` revenue rows through the end of the holdout, oldest at `position` 1."""
    latest_expr = f"reverse(slice(sort_array(collect_list(struct(month, revenue)), false), 1, {num_months}))"
    return (
        revenue.filter(f"month <= DATE '{holdout.last_month}'")
        .groupBy(*by)
        .agg(expr(f"{latest_expr} AS latest"))
        .selectExpr(*by, "posexplode(latest) AS (position, row)")
        .selectExpr(*by, "row.*", "position + 1 AS position")
    )


def reconcile_revenue(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Return orders whose payments and items do not reconcile, with the discrepancy type in `finding`.

    The three tables are unioned and aggregated once to avoid two full outer joins.
    """
    unioned = union_by_name(
        [
            orders.selectExpr("order_id", "true AS known"),
            payments.selectExpr("order_id", "coalesce(payment_value, 0) AS paid"),
            items.select("order_id", item_revenue().alias("billed")),
        ]
    )
    finding_expr = """CASE
        WHEN known IS NULL THEN 'unknown_order'
        WHEN paid IS NULL AND billed IS NULL THEN 'empty_order'
        WHEN paid IS NULL THEN 'no_payment'
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid > billed THEN 'overpaid'
        WHEN paid < billed THEN 'underpaid'
    END"""
    return (
        unioned.groupBy("order_id")
        .agg(
            F.max("known").alias("known"),
            F.sum("paid").alias("paid"),
            F.sum("billed").alias("billed"),
        )
        .select(
            "order_id",
            to_money("paid").alias("paid"),
            to_money("billed").alias("billed"),
            to_money("coalesce(paid, 0) - coalesce(billed, 0)").alias("difference"),
            expr(f"{finding_expr} AS finding"),
        )
        .filter("finding IS NOT NULL")
    )
