"""Revenue concentration across the product catalogue."""

from pyspark.sql import DataFrame

from feirascope.functions.measures import item_revenue
from feirascope.functions.numbers import to_money, safe_divide, total
from feirascope.operators.ranking import rank_globally


def revenue_concentration(items: DataFrame) -> DataFrame:
    """Rank all sold products by revenue, with the cumulative revenue and share at each rank."""
    product_revenue = (
        items.withColumn("item_revenue", item_revenue())
        .groupBy("product_id")
        .agg(total("item_revenue").alias("item_revenue"))
    )
    return rank_globally(product_revenue, "item_revenue", "product_id").select(
        "product_id",
        "rank",
        "item_revenue",
        to_money("running_total").alias("cumulative_revenue"),
        safe_divide("running_total", "grand_total", default=0).alias(
            "cumulative_share"
        ),
    )
