"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from feirascope.sources.scratch import materialize

# Values are bucketed by right-shifting this many bits, from the coarsest level to the finest.
_COARSE_SHIFT = 32
_FINER_SHIFTS = (16, 0)


def exact_quantiles(
    df: DataFrame, by: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `size`, `mean` and the named quantiles of the integer column `value` per group.

    The p-th percentile is the value at position ceil(p * size / 100) in ascending order (nearest rank).
    A coarse histogram locates the bucket containing that position, and finer histograms of that bucket
    narrow it to a single value. Only bucket counts are sorted. `df` is scanned twice.
    An optional `weight` column gives each row's frequency.
    """
    weight_expr = "weight" if "weight" in df.columns else "1 AS weight"
    bucketed = df.selectExpr(
        *by, "value", weight_expr, f"shiftright(value, {_COARSE_SHIFT}) AS bucket"
    )
    over_clause = f"OVER (PARTITION BY {', '.join(by)})"
    histogram = (
        bucketed.groupBy(*by, "bucket")
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(CAST(value AS DOUBLE) * weight) AS amount"),
        )
        .selectExpr(
            "*",
            f"sum(weight) {over_clause} AS size",
            f"sum(amount) {over_clause} / sum(weight) {over_clause} AS mean",
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, set(percentiles.values())))})) AS percent",
        )
        .selectExpr("*", "greatest((size * percent + 99) DIV 100, 1) AS position")
    )
    target_buckets = materialize(_bucket_at_position(histogram, by))

    candidates = (
        bucketed.join(target_buckets, [*by, "bucket"], "left_semi")
        .groupBy(*by, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    for parent_shift, child_shift in zip(
        (_COARSE_SHIFT, *_FINER_SHIFTS), _FINER_SHIFTS, strict=False
    ):
        child_histogram = candidates.groupBy(
            *by,
            expr(f"shiftright(value, {parent_shift}) AS parent"),
            expr(f"shiftright(value, {child_shift}) AS bucket"),
        ).agg(F.sum("weight").alias("weight"))
        target_buckets = _bucket_at_position(
            child_histogram.join(
                target_buckets.withColumnRenamed("bucket", "parent"), [*by, "parent"]
            ),
            by,
        )

    return target_buckets.groupBy(*by).agg(
        F.max("size").alias("size"),
        F.max("mean").alias("mean"),
        *(
            expr(f"max(bucket) FILTER (WHERE percent = {p}) AS {name}")
            for name, p in percentiles.items()
        ),
    )


def _bucket_at_position(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the bucket containing `position` and make the position relative to that bucket's start."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*by, "percent").orderBy("bucket")
    )
    return (
        histogram.withColumn("position", expr("position + weight") - cumulative_weight)
        .filter("position BETWEEN 1 AND weight")
        .select(*by, "size", "mean", "percent", "bucket", "position")
    )
