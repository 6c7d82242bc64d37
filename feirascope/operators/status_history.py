"""Order status history (SCD Type 2), rebuilt from successive exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from feirascope.operators.ranking import range_partition
from feirascope.sources.csv_exports import EXPORT_ORDER
from feirascope.sources.scratch import materialize


def build_status_history(exported_orders: DataFrame) -> DataFrame:
    """Return one row per order and run of consecutive versions with the same status.

    A single order may have far more versions than fit in one task. Versions are therefore
    range-partitioned into slices, runs are detected within each slice, and only per-slice
    summaries are used to merge runs across slice boundaries.
    """
    versions = materialize(
        exported_orders.selectExpr("order_id", "order_status", *EXPORT_ORDER).dropna(
            subset=["order_id", "order_status"]
        )
    )
    slice_window = (
        f"OVER (PARTITION BY order_id, slice ORDER BY {', '.join(EXPORT_ORDER)})"
    )
    runs = materialize(
        range_partition(versions, "order_id", *EXPORT_ORDER)
        .selectExpr("*", f"lag(order_status) {slice_window} AS previous_status")
        .filter("order_status IS DISTINCT FROM previous_status")
        .selectExpr(
            "order_id",
            "slice",
            "order_status",
            "exported_at AS valid_from",
            f"row_number() {slice_window} AS run_no",
            f"lead(exported_at) {slice_window} AS valid_to",
        )
    )
    return (
        runs.join(_resolve_slice_boundaries(runs), ["order_id", "slice"], "left")
        .filter("run_no > coalesce(continued, 0)")
        .selectExpr(
            "order_id",
            "int(run_no + coalesce(periods_before - continued, 0)) AS period_no",
            "order_status",
            "valid_from",
            "coalesce(valid_to, next_start) AS valid_to",
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )


def _resolve_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute each slice's period offset and next period start, for orders that span multiple slices.

    `continued` is 1 if the slice's first run continues the last run of the previous slice.
    """
    order_window = "PARTITION BY order_id ORDER BY slice"
    return (
        runs.groupBy("order_id", "slice")
        .agg(
            count("*").alias("runs"),
            expr("min_by(order_status, run_no) AS first_status"),
            expr("max_by(order_status, run_no) AS last_status"),
            F.min("valid_from").alias("first_start"),
            F.min("valid_to").alias("second_start"),
        )
        .selectExpr(
            "*",
            f"int(first_status <=> lag(last_status) OVER ({order_window})) AS continued",
        )
        .selectExpr(
            "order_id",
            "slice",
            "continued",
            f"sum(runs - continued) OVER ({order_window}) - (runs - continued) AS periods_before",
            f"lead(IF(continued = 1, second_start, first_start)) IGNORE NULLS OVER ({order_window}) AS next_start",
            "count(*) OVER (PARTITION BY order_id) AS slices",
        )
        .filter("slices > 1")
    )
