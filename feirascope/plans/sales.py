"""Revenue jobs: totals, trends and breakdowns by category, product, payment method and customer."""

from pyspark.sql import DataFrame, SparkSession

from feirascope.analysis import Analysis
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators import (
    categories,
    customers,
    payments,
    products,
    revenue,
    sellers,
)
from feirascope.operators.customers import STATE_KEY, with_customer
from feirascope.operators.order_facts import build_order_facts
from feirascope.operators.order_lines import is_skewed_order
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs


def labelled_items(market: Marketplace) -> DataFrame:
    """Return order items enriched with category and revenue."""
    return categories.enrich_items(market.items, market.products, market.translation)


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its purchase month and total payment value.

    This is the base grain for all payment revenue aggregates. Unpaid orders have a value of 0, and
    duplicate or negative payments are included as is.
    """
    market = Marketplace.at(spark, data_dir)
    return revenue.order_values(market.orders, market.payments).select(
        "order_id", "customer_id", "order_status", "month", "order_payment_value"
    )


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count and average order value.

    The result is always a single row of headline KPIs. Cancelled, unpaid and undated orders are included,
    and all three metrics are 0 if there are no orders.
    """
    market = Marketplace.at(spark, data_dir)
    overview = revenue.business_overview(
        revenue.monthly_totals(market.orders, market.payments)
    )
    return overview.select("total_revenue", "total_orders", "avg_order_value")


def revenue_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue per purchase month as CSV.

    Months without orders are omitted. Undated orders are excluded here but included in the overview.
    """
    market = Marketplace.at(spark, data_dir)
    monthly_revenue = revenue.revenue_by_month(
        revenue.monthly_totals(market.orders, market.payments)
    )
    return Outputs(spark, output_dir).monthly_csv("revenue_by_month", monthly_revenue)


def recent_complete_revenue_by_state(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return each state's revenue for its three latest complete months.

    Months after the holdout are excluded because their incomplete data would look like a sharp revenue drop.
    `position` 1 is the oldest of the three.
    """
    market = Marketplace.at(spark, data_dir)
    totals = revenue.monthly_totals(
        with_customer(market.orders, market.customers), market.payments, STATE_KEY
    )
    return revenue.recent_complete_revenue(totals, holdout, by=STATE_KEY)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not reconcile with their item totals, with the reason.

    Payment revenue and item revenue differ in practice. The `difference` column sums to exactly
    that discrepancy.
    """
    market = Marketplace.at(spark, data_dir)
    return revenue.reconcile_revenue(market.orders, market.payments, market.items)


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item with its category label and revenue including freight.

    This is the base grain for all category revenue aggregates. Duplicate items and items with no
    matching order are retained.
    """
    return labelled_items(Marketplace.at(spark, data_dir)).selectExpr(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "category",
        "CAST(item_revenue AS DECIMAL(38, 2))",
    )


def top_categories(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top categories by item revenue.

    Use this to prioritize inventory and promotions. 'unknown' is ranked like any other category, and an
    order is counted once for each category it contains.
    """
    return Analysis(Marketplace.at(spark, data_dir)).top_categories(limit)


def top_categories_by_state(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top categories by item revenue for each customer state.

    Use this for regional merchandising. Only items from orders with a known state are included.
    """
    return Analysis(Marketplace.at(spark, data_dir), by=STATE_KEY).top_categories(limit)


def item_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of item revenue and distinct order counts by state, category and month.

    All subtotals are precomputed for dashboards because distinct order counts are not additive across
    categories. Rolled-up dimensions are labelled 'all' and missing values 'unknown'.
    """
    market = Marketplace.at(spark, data_dir)
    is_skewed = is_skewed_order(market.items)
    return categories.revenue_cube(
        labelled_items(market), market.orders, market.customers, is_skewed
    )


def category_revenue_growth(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth.

    Only complete months are included. Growth is null if the comparison month had no revenue.
    """
    market = Marketplace.at(spark, data_dir)
    return categories.revenue_growth(labelled_items(market), market.orders, holdout)


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute the cumulative revenue share.

    Use this for Pareto analysis, e.g. to find the rank at which `cumulative_share` exceeds 0.8.
    """
    return products.revenue_concentration(Marketplace.at(spark, data_dir).items)


def payment_mix(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """The payment methods through which most is paid.

    Unlike the overview, this includes payments towards unknown orders. An order that was paid in
    several ways counts once under each.
    """
    return Analysis(Marketplace.at(spark, data_dir)).payment_mix(limit)


def payment_mix_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment method, split payment and installment metrics per state and month.

    Use this to track checkout behavior by region over time. There is one row per state, purchase month
    and payment type.
    """
    market = Marketplace.at(spark, data_dir)
    return payments.monthly_payment_mix(
        market.payments, with_customer(market.orders, market.customers), STATE_KEY
    )


def top_customer_states(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top customer states by order count.

    Use this to prioritize regions. Orders without a known state are excluded.
    """
    return Analysis(Marketplace.at(spark, data_dir)).top_states(limit)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) for each unique customer with orders.

    Each order has a new `customer_id`, so repeat buyers are only visible at the `customer_unique_id` grain.
    """
    market = Marketplace.at(spark, data_dir)
    return customers.customer_value(market.orders, market.customers, market.payments)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for customer cohorts defined by first purchase month.

    Each cohort extends to the latest purchase month, with 0 for months with no returning customers.
    """
    market = Marketplace.at(spark, data_dir)
    return customers.cohort_retention(market.orders, market.customers)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, on-time performance and review scores for each registered seller.

    Use this to identify underperforming sellers. Sellers with no sales have zero counts and null rates.
    """
    market = Marketplace.at(spark, data_dir)
    return sellers.seller_scorecard(
        market.sellers, market.items, market.orders, market.reviews
    )


def order_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a wide, order-grain fact table with customer, item, payment and review columns.

    Joining the raw tables causes fan-out that inflates amounts. This table has one row per order, so it
    is safe to sum.
    """
    market = Marketplace.at(spark, data_dir)
    facts = build_order_facts(
        market.orders, market.customers, market.items, market.payments, market.reviews
    )
    return Outputs(spark, output_dir).table("order_facts", facts)
