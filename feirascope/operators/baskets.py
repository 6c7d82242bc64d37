"""Exact co-purchase analysis that avoids enumerating every product pair in large baskets.

Pairs are enumerated only within small baskets. Products that appear in exactly the same large baskets
differ there only by id, so they are grouped into one equivalence class. A companion that shares no
small basket with a product can only reach its top k by being a top candidate for the product's class.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lit, struct, xxhash64

from feirascope.operators.ranking import top_k
from feirascope.sources.scratch import materialize

_PAIR_KEY = ["product_id", "companion_id"]


def find_copurchased_products(
    items: DataFrame, limit: int = 5, small_basket: int = 32
) -> DataFrame:
    """Return each product's top `limit` companions by `shared_orders`, breaking ties by the smaller id.

    `confidence` is the share of the product's baskets that contain the companion, and `lift` is confidence
    divided by the companion's share of all baskets. `small_basket` affects only performance, not the result.
    """
    basket_items = materialize(items.select("order_id", "product_id").distinct())
    basket_sizes = materialize(basket_items.groupBy("order_id").count())
    items_with_size = materialize(basket_items.join(basket_sizes, "order_id"))
    is_small = col("count") <= small_basket
    small_basket_items = items_with_size.filter(is_small).drop("count")
    large_basket_items = items_with_size.filter(~is_small).drop("count")

    signature = struct(*(bit_xor(xxhash64(lit(salt), "order_id")) for salt in (0, 1)))
    product_classes = materialize(
        large_basket_items.groupBy("product_id").agg(signature.alias("class"))
    )
    class_baskets = (
        large_basket_items.join(product_classes, "product_id")
        .select("order_id", "class")
        .distinct()
    )
    class_pair_counts = materialize(
        _count_cooccurrences(class_baskets, "class", "other_class").withColumnRenamed(
            "count", "large"
        )
    )

    # Keep limit + 1 candidates, since one may be the product itself.
    companion_classes = product_classes.toDF("companion_id", "other_class")
    representatives = top_k(
        companion_classes.withColumn("same", lit(0)),
        "same",
        "companion_id",
        limit + 1,
        ["other_class"],
    )
    candidates = top_k(
        class_pair_counts.join(representatives.drop("rank"), "other_class"),
        "large",
        "companion_id",
        limit + 1,
        ["class"],
    )
    pair_counts = (
        _count_cooccurrences(small_basket_items, *_PAIR_KEY)
        .unionByName(
            product_classes.join(candidates, "class").select(
                *_PAIR_KEY, lit(0).alias("count")
            )
        )
        .filter("product_id != companion_id")
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("small"))
        .join(product_classes, "product_id", "left")
        .join(companion_classes, "companion_id", "left")
        .join(class_pair_counts, ["class", "other_class"], "left")
        .selectExpr(*_PAIR_KEY, "small + coalesce(large, 0) AS shared_orders")
    )
    baskets_per_product = materialize(basket_items.groupBy("product_id").count())
    confidence = col("shared_orders") / col("own_baskets")
    return (
        top_k(pair_counts, "shared_orders", "companion_id", limit, ["product_id"])
        .join(baskets_per_product.toDF("product_id", "own_baskets"), "product_id")
        .join(
            baskets_per_product.toDF("companion_id", "companion_baskets"),
            "companion_id",
        )
        .select(
            *_PAIR_KEY,
            "rank",
            "shared_orders",
            confidence.alias("confidence"),
            (
                col("shared_orders")
                / expr("double(own_baskets) * companion_baskets")
                * basket_sizes.count()
            ).alias("lift"),
        )
    )


def _count_cooccurrences(df: DataFrame, item_col: str, other_col: str) -> DataFrame:
    return (
        df.join(df.withColumnRenamed(item_col, other_col), "order_id")
        .groupBy(item_col, other_col)
        .count()
    )
