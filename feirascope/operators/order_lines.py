"""Helpers for counting distinct orders with a single shuffle of order items.

The join to orders already shuffles and sorts items by order, and that sort also identifies duplicate
products, sellers or categories within an order. Pre-aggregating adds a second shuffle that is almost
as large, since most orders have one or two items, so it only helps for very large orders.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, pmod, row_number

# A partition is skewed if its item count would exceed this multiple of the mean partition size.
_SKEW_FACTOR = 1.5


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_skewed_order(items: DataFrame) -> Column:
    """Return a non-null predicate that is true when `order_id` hashes to a skewed shuffle partition.

    It only affects how items are shuffled, never the result. This eagerly scans `order_id` and
    collects one count per shuffle partition, so call it on the items before any joins.
    """
    num_partitions = get_shuffle_partitions(items)
    partition_id = pmod(F.hash("order_id"), lit(num_partitions))
    partition_sizes = dict(items.groupBy(partition_id).count().collect())
    skew_threshold = _SKEW_FACTOR * sum(partition_sizes.values()) / num_partitions
    return partition_id.isin(
        [index for index, size in partition_sizes.items() if size > skew_threshold]
    )


def is_first_occurrence(window: WindowSpec, *columns: str) -> Column:
    """Flag the first row for each combination of `columns` (null-safe). `window` must be ordered by them."""
    is_first = row_number().over(window) == 1
    # Compare columns individually: a struct would be built before the shuffle and duplicate the shuffled data.
    for column in columns:
        is_first |= ~lag(column).over(window).eqNullSafe(col(column))
    return is_first
