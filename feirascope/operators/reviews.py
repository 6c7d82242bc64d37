"""Customer satisfaction metrics.

Review counts use distinct IDs, but means and shares are computed over rows. Rows with a null
score are excluded from the mean but included in the denominator of the low-score share.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, when

from feirascope.functions.measures import (
    PURCHASED_AT,
    is_late,
    is_low_score,
    purchase_month,
)
from feirascope.functions.numbers import safe_divide, rounded_ratio


def score_aggregates() -> list[Column]:
    """Return additive aggregate expressions over review rows."""
    return [
        count("*").alias("review_rows"),
        count("review_score").alias("scored_rows"),
        F.sum("review_score").alias("score_sum"),
        count_if(is_low_score()).alias("low_rows"),
    ]


def with_score_rates(sums: DataFrame) -> DataFrame:
    """Add the unrounded mean score and low-score share, derived from the `score_aggregates` columns."""
    return sums.withColumns(
        {
            "avg_review_score": safe_divide("score_sum", "scored_rows"),
            "low_score_share": safe_divide("low_rows", "review_rows"),
        }
    )


def review_totals(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `review_count` and the `score_aggregates` per group."""
    return reviews.groupBy(*by).agg(
        count_distinct("review_id").alias("review_count"), *score_aggregates()
    )


def review_summary(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute rounded reporting metrics from `review_totals`, omitting groups with no reviews."""
    return totals.filter("review_rows > 0").select(
        *by,
        "review_count",
        rounded_ratio("score_sum", "scored_rows", 2)
        .cast("double")
        .alias("avg_review_score"),
        rounded_ratio("low_rows", "review_rows", 4)
        .cast("double")
        .alias("low_score_share"),
    )


def scores_by_delivery_outcome(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute review metrics by purchase month and delivery outcome (late, on time or undelivered)."""
    outcome = (
        when(is_late(), "late").when(~is_late(), "on_time").otherwise("undelivered")
    )
    order_outcomes = orders.filter(f"{PURCHASED_AT} IS NOT NULL").select(
        "order_id", purchase_month(), outcome.alias("delivery_outcome")
    )
    return (
        reviews.join(order_outcomes, "order_id")
        .groupBy("month", "delivery_outcome")
        .agg(
            count_distinct("order_id").alias("orders"),
            count_distinct("review_id").alias("review_count"),
            *score_aggregates(),
        )
        .transform(with_score_rates)
        .select(
            "month",
            "delivery_outcome",
            "orders",
            "review_count",
            "avg_review_score",
            "low_score_share",
        )
    )
