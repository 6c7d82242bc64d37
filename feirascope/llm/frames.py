"""Shared DataFrame helpers for the corpus operators."""

import gc
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from feirascope.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def text_hash() -> Column:
    """Hash the sanitized text. Combined with `doc_id`, this distinguishes rows with null or duplicate ids."""
    return xxhash64(sanitize_text()).alias("text_hash")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return a `key` struct (doc_id, text_hash), with the original columns nested in `row` to avoid name collisions."""
    return docs.select(
        struct(col("doc_id").cast("long").alias("doc_id"), text_hash()).alias("key"),
        struct("*").alias("row"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often lambdas in `body` reference it."""
    return transform(array(value), lambda x: body(x))[0]


def settle(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and immediately delete its upstream shuffle files.

    Spark would otherwise keep them until a later garbage collection, so a multi-step job would
    need disk space for all of its shuffles rather than just the largest.
    """
    conf = table.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(table)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that lazily calls `factory` once per Python worker and caches the result.

    `factory` is broadcast, so it must capture only fixed-size data, such as a vocabulary. Workers
    reuse broadcast values across tasks, so any cache inside the created object is reused as well.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            # Vectorized code rarely triggers garbage collection, so caches from earlier jobs would accumulate.
            gc.collect()
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create
