"""Business metric definitions shared by batch jobs, streaming jobs and models."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from feirascope.functions.dates import elapsed_days, elapsed_seconds, month_start

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

MAX_LOW_SCORE = 2
# Orders with these statuses are no longer awaiting delivery.
ABANDONED_STATUSES = ("canceled", "unavailable")


def purchase_month() -> Column:
    return month_start(PURCHASED_AT).alias("month")


def item_revenue() -> Column:
    """Return price plus freight, treating nulls as 0."""
    return expr("coalesce(price, 0) + coalesce(freight_value, 0)")


def is_abandoned() -> Column:
    """Return whether an order is canceled or unavailable; false for a null status."""
    return coalesce(col("order_status").isin(*ABANDONED_STATUSES), lit(False))


def is_delivered() -> Column:
    """Return whether an order has both purchase and delivery timestamps, regardless of its status."""
    return expr(f"{PURCHASED_AT} IS NOT NULL AND {DELIVERED} IS NOT NULL")


def delivery_seconds() -> Column:
    return elapsed_seconds(PURCHASED_AT, DELIVERED)


def delivery_days() -> Column:
    return elapsed_days(PURCHASED_AT, DELIVERED)


def is_late() -> Column:
    """Return whether an order arrived after its estimated delivery timestamp; null if it is not delivered.

    A delivered order without an estimate is not late.
    """
    return when(
        is_delivered(), expr(f"coalesce({DELIVERED} > {ESTIMATED_DELIVERY_AT}, false)")
    )


def is_low_score() -> Column:
    """Return whether the review score is at most `MAX_LOW_SCORE`; null if the score is null."""
    return expr(f"review_score <= {MAX_LOW_SCORE}")
