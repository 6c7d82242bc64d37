"""Customer location, value and retention metrics.

A `customer_id` is specific to one order; `customer_unique_id` identifies a customer across orders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    datediff,
    explode,
    expr,
    lit,
    sequence,
)

from feirascope.functions.dates import calendar_months_between
from feirascope.functions.measures import PURCHASED_AT
from feirascope.functions.numbers import rounded_ratio, total
from feirascope.operators.ranking import top_k
from feirascope.operators.revenue import order_values
from feirascope.operators.series import order_months
from feirascope.sources.scratch import materialize

STATE_KEY = ("customer_state",)
UNIQUE_CUSTOMER_KEY = ("customer_unique_id",)


def with_customer(
    orders: DataFrame, customers: DataFrame, columns: Sequence[str] = STATE_KEY
) -> DataFrame:
    """Join the given customer columns onto orders, dropping orders where any of them is missing.

    There are as many customers as orders, so this is a shuffle join of two narrow tables.
    """
    return orders.join(
        customers.select("customer_id", *columns).dropna(), "customer_id"
    )


def state_totals(order_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum `order_count` per `customer_state` into an `orders` column."""
    return order_counts.groupBy(*dict.fromkeys([*by, *STATE_KEY])).agg(
        F.sum("order_count").alias("orders")
    )


def top_states(totals: DataFrame, limit: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Return the top states by order count from the output of `state_totals`."""
    return top_k(totals, "orders", "customer_state", limit, by).selectExpr(
        "* EXCEPT (orders)", "orders"
    )


def customer_value(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute RFM metrics per unique customer. Recency is in days, as of the latest order in the dataset."""
    as_of_date = orders.selectExpr(f"date(max({PURCHASED_AT}))").scalar()
    return (
        order_values(with_customer(orders, customers, UNIQUE_CUSTOMER_KEY), payments)
        .groupBy(*UNIQUE_CUSTOMER_KEY)
        .agg(
            count("*").alias("orders"),
            total("order_payment_value").alias("revenue"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
        .select(
            *UNIQUE_CUSTOMER_KEY,
            "orders",
            "revenue",
            rounded_ratio("revenue", "orders", 2).alias("avg_order_value"),
            "first_purchase",
            "last_purchase",
            datediff(as_of_date, expr("date(last_purchase)")).alias("recency_days"),
        )
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first purchase month."""
    cohort_activity = materialize(
        order_months(
            with_customer(orders, customers, UNIQUE_CUSTOMER_KEY), UNIQUE_CUSTOMER_KEY
        )
        .groupBy(*UNIQUE_CUSTOMER_KEY)
        # The set size is bounded by the number of calendar months, regardless of order volume.
        .agg(collect_set("month").alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("persons"))
    )
    return (
        cohort_activity.groupBy("cohort_month")
        .agg(expr("map_from_entries(collect_list(struct(month, persons))) AS persons"))
        .withColumn("last_month", cohort_activity.selectExpr("max(month)").scalar())
        .withColumn(
            "months_since",
            explode(
                sequence(lit(0), calendar_months_between("cohort_month", "last_month"))
            ),
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "persons[cohort_month] AS cohort_size",
            "coalesce(persons[add_months(cohort_month, months_since)], 0) AS active_persons",
        )
        .selectExpr("*", "active_persons / cohort_size AS retention")
    )
