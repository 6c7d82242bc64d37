"""Monthly demand time series.

Each series is packed into a single row with its `first_month` and `counts`, an array with one
element per consecutive month. Array size is bounded by the date range, regardless of order volume.
Splitting, forecasting and scoring are then per-row operations that need no further shuffles.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from feirascope.functions.measures import PURCHASED_AT, purchase_month
from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.operators.order_lines import is_first_occurrence, get_shuffle_partitions
from feirascope.operators.reshaping import union_by_name


def order_months(
    orders: DataFrame, group_columns: Sequence[str] = (), through: date | None = None
) -> DataFrame:
    """Select `order_id`, `group_columns` and purchase `month` for dated orders, up to and including month `through`."""
    # Filter on the raw timestamp to allow predicate pushdown; a filter on the derived month would not be pushed down.
    cutoff_filter = (
        f"{PURCHASED_AT} < CAST(add_months(DATE '{through}', 1) AS TIMESTAMP_NTZ)"
        if through
        else None
    )
    return orders.filter(cutoff_filter or f"{PURCHASED_AT} IS NOT NULL").select(
        "order_id", *group_columns, purchase_month()
    )


def monthly_order_counts(
    orders: DataFrame, group_columns: Sequence[str] = (), through: date | None = None
) -> DataFrame:
    """Compute `order_count` for each month that has orders. `group_columns` are columns of `orders`."""
    return (
        order_months(orders, group_columns, through)
        .groupBy(*group_columns, "month")
        .agg(count("*").alias("order_count"))
    )


def pack_series(
    monthly_counts: DataFrame,
    group_columns: Sequence[str] = (),
    through: date | None = None,
) -> DataFrame:
    """Pack monthly counts into one row per series, filling missing months with 0.

    A series ends at its last month with orders, or is padded with zeros to the month `through`.
    """
    last_month_expr = (
        f"greatest(max(month_no), {through.year * 12 + through.month})"
        if through
        else "max(month_no)"
    )
    return (
        monthly_counts.filter("month IS NOT NULL")
        .selectExpr("*", "year(month) * 12 + month(month) AS month_no")
        .groupBy(*group_columns)
        .agg(
            F.min("month").alias("first_month"),
            expr(f"sequence(min(month_no), {last_month_expr}) AS calendar"),
            expr(
                "map_from_entries(collect_list(struct(month_no, order_count))) AS observed"
            ),
        )
        .selectExpr(
            *group_columns,
            "first_month",
            # Referencing the map twice also stops the optimizer from inlining it and rebuilding it for every month.
            "IF(size(observed) = 0, array(), transform(calendar, m -> coalesce(observed[m], 0))) AS counts",
        )
    )


def order_series(
    orders: DataFrame, group_columns: Sequence[str] = (), through: date | None = None
) -> DataFrame:
    """Build packed series of monthly order counts. If `through` is given, every series ends at that month."""
    return pack_series(
        monthly_order_counts(orders, group_columns, through), group_columns, through
    )


def item_series(
    items: DataFrame,
    orders: DataFrame,
    group_columns: Sequence[str],
    through: date | None = None,
    is_skewed: Column | None = None,
) -> DataFrame:
    """Build series like `order_series`, grouped by columns of `items`. An order counts once per group.

    By default, items are deduplicated in a separate shuffle, before a join that adaptive query execution
    can split. If `is_skewed` is given (see `is_skewed_order`), only skewed orders take that path, and the
    rest are shuffled once, by order. Omit `is_skewed` for tables bucketed by order, which need neither shuffle.
    """
    is_skewed = lit(True) if is_skewed is None else is_skewed
    line_key = ("order_id", *group_columns)
    non_skewed_lines = (
        items.filter(~is_skewed)
        .select(*line_key)
        # Rows are sorted before deduplication, so double the partition count to halve each task's input.
        .repartition(2 * get_shuffle_partitions(items), "order_id")
        .withColumn(
            "is_first",
            is_first_occurrence(
                Window.partitionBy("order_id").orderBy(*line_key), *group_columns
            ),
        )
        .filter("is_first")
        .drop("is_first")
    )
    skewed_lines = items.filter(is_skewed).select(*line_key).distinct()
    joined_lines = union_by_name(
        [
            non_skewed_lines.join(orders.filter(~is_skewed), "order_id"),
            skewed_lines.join(orders.filter(is_skewed), "order_id"),
        ]
    )
    return order_series(joined_lines, group_columns, through)


def unpack_series(series: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Explode packed series into rows of `month` and `order_count`, without gaps."""
    return series.selectExpr(
        *group_columns,
        "inline(transform(counts, (n, i) -> struct(add_months(first_month, i) AS month, n AS order_count)))",
    )


def split_at_cutoff(
    series: DataFrame,
    holdout: Holdout = DEFAULT_HOLDOUT,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode packed series into monthly rows with `split` set to 'train' or 'holdout'.

    The holdout is a series' first `horizon` months after the cutoff. Later months are dropped.
    """
    holdout_end = f"add_months(greatest(first_month, DATE '{holdout.first_month}'), {max(holdout.horizon, 0)})"
    split_expr = f"IF(month < DATE '{holdout.first_month}', 'train', 'holdout')"
    return (
        unpack_series(series, [*group_columns, "first_month"])
        .filter(f"month < {holdout_end}")
        .selectExpr(*group_columns, "month", "order_count", f"{split_expr} AS split")
    )
