"""Payment mix and approval metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from feirascope.functions.dates import elapsed_days
from feirascope.functions.measures import APPROVED_AT, PURCHASED_AT, is_abandoned
from feirascope.functions.numbers import safe_divide, total
from feirascope.operators.ranking import top_k
from feirascope.operators.series import order_months


def order_payment_types(payments: DataFrame) -> DataFrame:
    """Aggregate to one row per order and payment type, so row counts per type are distinct order counts.

    Payments with a null type are dropped.
    """
    return (
        payments.filter("payment_type IS NOT NULL")
        .groupBy("order_id", "payment_type")
        .agg(
            F.sum("payment_value").alias("payment_value"),
            F.sum("payment_installments").alias("installments"),
            count("payment_installments").alias("installment_plans"),
        )
    )


def payment_mix(
    order_payments: DataFrame, limit: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top payment types by total value from the output of `order_payment_types`."""
    totals = order_payments.groupBy(*by, "payment_type").agg(
        total("payment_value").alias("payment_value"), count("*").alias("orders")
    )
    return top_k(totals, "payment_value", "payment_type", limit, by).select(
        *by, "payment_type", "rank", "payment_value", "orders"
    )


def monthly_payment_mix(
    payments: DataFrame, orders: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute value, value share, split orders and mean installments per payment type and purchase month.

    An order is split if it was paid with more than one payment type. `by` names columns of `orders`.
    """
    period_keys = [*by, "month"]
    return (
        order_payment_types(payments)
        .selectExpr("*", "count(*) OVER (PARTITION BY order_id) > 1 AS is_split")
        .join(order_months(orders, by), "order_id")
        .groupBy(*period_keys, "payment_type")
        .agg(
            total("payment_value").alias("payment_value"),
            count("*").alias("orders"),
            count_if("is_split").alias("split_orders"),
            safe_divide("sum(installments)", "sum(installment_plans)").alias(
                "avg_installments"
            ),
        )
        .withColumn(
            "value_share",
            safe_divide(
                "payment_value",
                f"sum(payment_value) OVER (PARTITION BY {', '.join(period_keys)})",
                default=0,
            ),
        )
    )


def payment_approval_metrics(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute approval time and order abandonment metrics per purchase month and payment type.

    An approval is slow if it took over a day. The mean time and slow share cover approved orders only.
    An order with several payment types counts under each, with the amount paid by that type.
    """
    approval_days = col("days_to_approval")
    abandoned = col("is_abandoned")
    outcome_columns = {
        "days_to_approval": elapsed_days(PURCHASED_AT, APPROVED_AT),
        "is_abandoned": is_abandoned(),
    }
    return (
        order_payment_types(payments)
        .join(
            order_months(orders.withColumns(outcome_columns), list(outcome_columns)),
            "order_id",
        )
        .groupBy("month", "payment_type")
        .agg(
            count("*").alias("orders"),
            count_if(approval_days.isNull()).alias("unapproved_orders"),
            (avg(approval_days) * 24).alias("avg_approval_hours"),
            avg((approval_days > 1).cast("int")).alias("slow_approval_share"),
            count_if(abandoned).alias("abandoned_orders"),
            total("IF(is_abandoned, payment_value, NULL)").alias("abandoned_value"),
        )
    )
