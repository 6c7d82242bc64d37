"""Incrementally refresh stored monthly order counts and revenue as new exports arrive.

The series is a `KeyedTable`. Its base batch is computed from the source tables and recomputed only when
their files change. Each later batch applies the exports not yet processed since the base batch, and stores
their required columns alongside it. Exports count as applied only once their batch is committed, so an
interrupted refresh is safe to rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from feirascope.functions.measures import PURCHASED_AT
from feirascope.functions.numbers import to_money, total
from feirascope.operators import changes
from feirascope.operators.reshaping import create_empty_df, merge_on_keys, union_by_name
from feirascope.operators.revenue import monthly_totals
from feirascope.sources import csv_exports, filesystem
from feirascope.sources.keyed_table import KeyedTable
from feirascope.sources.marketplace import Marketplace, find_table_paths
from feirascope.sources.outputs import Outputs
from feirascope.sources.schemas import ORDERS, PAYMENTS
from feirascope.sources.scratch import materialize

_ORDERS = ORDERS.narrowed(PURCHASED_AT)
_PAYMENTS = PAYMENTS.narrowed("payment_value")
# One row per exported order or payment, plus one marker row per file with only `file_id` set.
_APPLIED_SCHEMA = (
    "file_id BIGINT, table_name STRING, exported_at TIMESTAMP_NTZ, record_no INT, "
    f"{PURCHASED_AT} TIMESTAMP_NTZ, {_PAYMENTS.ddl}"
)


def refresh_series(data_dir: str, outputs: Outputs) -> DataFrame:
    """Apply new exports and return each month's totals before and after all exports."""
    spark = outputs.spark
    market = Marketplace.at(spark, data_dir)
    series = KeyedTable(outputs, "monthly_series", key=["month"])
    base_batch = _ensure_base_batch(market, data_dir, series)
    next_batch = series.last_batch() + 1
    applied_paths = [
        outputs.path(f"{series.name}/exports-{batch}")
        for batch in range(base_batch + 1, next_batch)
    ]
    applied_exports = (
        spark.read.schema(_APPLIED_SCHEMA).parquet(*applied_paths)
        if applied_paths
        else create_empty_df(spark, _APPLIED_SCHEMA)
    )

    files = market.csv_files.filter(col("table_name").isin(ORDERS.name, PAYMENTS.name))
    applied_files = applied_exports.filter("table_name IS NULL")
    new_file_ids = materialize(
        files.select("file_id").distinct().join(applied_files, "file_id", "left_anti")
    )
    if not new_file_ids.isEmpty():
        parsed = _parse_exports(
            materialize(csv_exports.filter_files_by_id(files, new_file_ids))
        )
        new_exports = outputs.table(
            f"{series.name}/exports-{next_batch}", union_by_name([new_file_ids, parsed])
        )
        series.upsert(
            changes.apply_monthly_deltas(
                series.read(),
                _compute_monthly_deltas(market, applied_exports, new_exports),
            ),
            next_batch,
        )

    base_totals = series.read(through_batch=base_batch).toDF(
        "month", "count_before", "revenue_before"
    )
    return (
        merge_on_keys([base_totals, series.read()], ["month"])
        .select(
            "month",
            expr("coalesce(count_before, 0) AS order_count_before"),
            to_money("revenue_before").alias("revenue_before"),
            "order_count",
            "revenue",
        )
        .filter("order_count_before > 0 OR order_count > 0")
        .selectExpr(
            "*",
            "order_count != order_count_before OR revenue != revenue_before AS changed",
        )
    )


def _ensure_base_batch(market: Marketplace, data_dir: str, series: KeyedTable) -> int:
    """Return the base batch number, writing a new base if the source fingerprint marker is missing or stale."""
    spark = market.spark
    orders, payments = market.require(ORDERS, PAYMENTS)
    source_paths = [
        *find_table_paths(spark, data_dir, ORDERS),
        *find_table_paths(spark, data_dir, PAYMENTS),
    ]
    marker = f"_SOURCE-{filesystem.fingerprint(spark, source_paths)}"
    next_batch = 0 if series.last_batch() is None else series.last_batch() + 1
    for batch in reversed(range(next_batch)):
        if markers := filesystem.glob(spark, series.batch_path(batch), "_SOURCE-*"):
            if markers[0].endswith(marker):
                return batch
            break
    monthly_dfs = [monthly_totals(orders, payments).filter("month IS NOT NULL")]
    if next_batch:
        # Include the stale series' months so that any with no remaining orders are reset to zero.
        monthly_dfs.append(series.read().select("month"))
    series.upsert(_sum_by_month(monthly_dfs), next_batch)
    filesystem.touch(spark, f"{series.batch_path(next_batch)}/{marker}")
    return next_batch


def _parse_exports(files: DataFrame) -> DataFrame:
    records = materialize(csv_exports.split_records(files, [_ORDERS, _PAYMENTS]))
    return union_by_name(
        csv_exports.parse_records(records, table).withColumn(
            "table_name", lit(table.name)
        )
        for table in (_ORDERS, _PAYMENTS)
    )


def _compute_monthly_deltas(
    market: Marketplace, applied_exports: DataFrame, new_exports: DataFrame
) -> DataFrame:
    """Compute monthly deltas for the orders in `new_exports`: deltas from all exports minus those already applied."""
    # Materialize so Spark has size statistics and can broadcast the IDs, if small, instead of shuffling the large tables.
    affected_order_ids = materialize(new_exports.select("order_id").dropna().distinct())
    orders, payments, applied_exports = (
        materialize(df.join(affected_order_ids, "order_id", "left_semi"))
        for df in (
            market.orders.select(*_ORDERS.columns),
            market.payments.select(*_PAYMENTS.columns),
            applied_exports,
        )
    )

    def compute_deltas(exports: DataFrame) -> DataFrame:
        latest_orders = csv_exports.get_latest_per_key(
            exports.filter(col("table_name") == ORDERS.name), _ORDERS
        )
        new_payments = changes.new_events(
            payments, exports.filter(col("table_name") == PAYMENTS.name), _PAYMENTS
        )
        return changes.compute_monthly_deltas(
            orders, payments, latest_orders, new_payments
        )

    negated_deltas = compute_deltas(applied_exports).selectExpr(
        "month", "-order_count AS order_count", "-revenue AS revenue"
    )
    return _sum_by_month(
        [compute_deltas(union_by_name([applied_exports, new_exports])), negated_deltas]
    ).filter("order_count != 0 OR revenue != 0")


def _sum_by_month(dfs: list[DataFrame]) -> DataFrame:
    sum_exprs = expr("coalesce(sum(order_count), 0) AS order_count"), total(
        "revenue"
    ).alias("revenue")
    return union_by_name(dfs).groupBy("month").agg(*sum_exprs)
