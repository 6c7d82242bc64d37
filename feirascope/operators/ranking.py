"""Top-k selection and distributed global ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    row_number,
    spark_partition_id,
)

from feirascope.sources.scratch import materialize


def top_k(
    df: DataFrame, measure: str, tiebreaker: str, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows per group by descending `measure`, with a `rank` column.

    Ties are broken by ascending `tiebreaker`. Each task emits only its local top rows.
    """
    sort_cols = (desc(measure), asc(tiebreaker))
    if by:
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*by).orderBy(*sort_cols))
        )
        return ranked.filter(f"rank <= {limit}")
    top_rows = df.orderBy(*sort_cols).limit(limit)
    sorted_rows = top_rows.selectExpr(
        f"sort_array(collect_list(struct(-{measure}, {tiebreaker}, struct(*) AS row))).row AS rows"
    )
    return sorted_rows.selectExpr("posexplode(rows) AS (position, row)").selectExpr(
        "row.*", "position + 1 AS rank"
    )


def range_partition(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Repartition into balanced ranges of `sort_cols` and add the ordered partition ID as `slice`.

    Windows partitioned by `slice` stay small regardless of group size. Range boundaries are
    resampled on every evaluation, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*sort_cols).withColumn("slice", spark_partition_id())


def rank_globally(df: DataFrame, measure: str, tiebreaker: str) -> DataFrame:
    """Rank all rows by descending `measure` without moving them to a single partition.

    Adds `rank` and the measure's `running_total` and `grand_total`.
    Each range partition is ranked locally, then offset by the totals of the preceding partitions.
    """
    sort_cols = (desc(measure), asc(tiebreaker))
    partitioned = materialize(range_partition(df, *sort_cols))
    # One row per shuffle partition, regardless of input size.
    offsets = (
        partitioned.groupBy("slice")
        .agg(count("*").alias("size"), F.sum(measure).alias("amount"))
        .selectExpr(
            "slice",
            "sum(size) OVER (ORDER BY slice) - size AS rows_before",
            "sum(amount) OVER (ORDER BY slice) - amount AS amount_before",
            "sum(amount) OVER () AS grand_total",
        )
    )
    partition_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), "slice").select(
        *df.columns,
        (row_number().over(partition_window) + col("rows_before")).alias("rank"),
        (F.sum(measure).over(partition_window) + col("amount_before")).alias(
            "running_total"
        ),
        "grand_total",
    )
