"""Helpers to union and merge metric tables and to create empty placeholders."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_keys(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that have at most one row per key, like a full outer join on `by`.

    Unlike chained joins, this takes one shuffle for any number of inputs and allows an empty key.
    """
    unioned = union_by_name(dfs)
    return unioned.groupBy(*by).agg(
        *(expr(f"any_value({c}, true) AS {c}") for c in unioned.columns if c not in by)
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame with schema `ddl` that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{ddl}>>)) LIMIT 0")
