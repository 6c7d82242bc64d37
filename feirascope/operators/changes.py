"""Merge exported records into the stored tables and incrementally update derived aggregates.

`exported` always refers to the output of `csv_exports.parse_records`. Results depend on the order in
which records were exported, never on file arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct, when

from feirascope.functions.measures import purchase_month
from feirascope.functions.numbers import to_money, total
from feirascope.operators.reshaping import union_by_name
from feirascope.sources.csv_exports import export_position, get_latest_per_key
from feirascope.sources.schemas import Table

OUTCOMES = ("unchanged", "updated", "inserted")


def merge(stored: DataFrame, exported: DataFrame, table: Table) -> DataFrame:
    """Merge exported records into a table and tag each row with its `outcome`. Event tables are append-only."""
    if table.key:
        return upsert(stored, exported, table)
    inserted = new_events(stored, exported, table).select(
        *table.columns, lit("inserted").alias("outcome")
    )
    return stored.withColumn("outcome", lit("unchanged")).unionByName(inserted)


def upsert(stored: DataFrame, exported: DataFrame, table: Table) -> DataFrame:
    """Upsert the latest exported record for each key and tag each row with its `outcome`."""
    payload = struct(*(column for column in table.columns if column != table.key))
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        stored.select(table.key, payload.alias("old"))
        .join(
            get_latest_per_key(exported, table).select(table.key, payload.alias("new")),
            table.key,
            "full",
        )
        .select(table.key, coalesce(new, old).alias("merged"), outcome.alias("outcome"))
        .select(table.key, "merged.*", "outcome")
    )


def new_events(stored: DataFrame, exported: DataFrame, table: Table) -> DataFrame:
    """Return the earliest exported record of each event not already in `stored`, with its `file_id`."""
    key_cols = list(table.identity)
    payload_cols = [column for column in table.columns if column not in key_cols]
    return (
        exported.filter(_has_complete_key(table))
        .groupBy(*key_cols)
        .agg(min_by(struct(*payload_cols, "file_id"), export_position()).alias("first"))
        .join(stored.select(*key_cols).distinct(), key_cols, "left_anti")
        .select(*key_cols, "first.*")
    )


def get_null_key_records(exported: DataFrame, table: Table) -> DataFrame:
    """Return the exported records that cannot be merged because a key column is null."""
    return exported.filter(f"NOT ({_has_complete_key(table)})")


def _has_complete_key(table: Table) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in table.identity)


def compute_monthly_deltas(
    orders: DataFrame,
    payments: DataFrame,
    order_updates: DataFrame,
    new_payments: DataFrame,
) -> DataFrame:
    """Compute the monthly order count and revenue deltas from `order_updates` and `new_payments`.

    Each affected order is subtracted from its old month with its existing payments, then added to its
    new month with all of its payments. The first join excludes unaffected orders.
    """
    affected_orders = (
        union_by_name(
            [
                order_updates.select(
                    "order_id", lit(True).alias("revised"), purchase_month()
                ),
                new_payments.select("order_id", "payment_value"),
            ]
        )
        .groupBy("order_id")
        .agg(
            expr("count(revised) > 0 AS revised"),
            F.max("month").alias("revised_month"),
            total("payment_value").alias("added"),
        )
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    return (
        affected_orders.join(
            orders.select("order_id", purchase_month()), "order_id", "left"
        )
        .join(payment_totals, "order_id", "left")
        .withColumn("paid", to_money("paid"))
        .selectExpr("""stack(2,
                month, -1L, -paid,
                IF(revised, revised_month, month), 1L, paid + added
            ) AS (month, order_count, revenue)""")
        .filter("month IS NOT NULL")
        .groupBy("month")
        .agg(
            F.sum("order_count").alias("order_count"), total("revenue").alias("revenue")
        )
        .filter("order_count != 0 OR revenue != 0")
    )


def apply_monthly_deltas(series: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the output of `compute_monthly_deltas` to a monthly series and return only the affected months."""
    return (
        union_by_name([series, deltas.withColumn("touched", lit(True))])
        .groupBy("month")
        .agg(
            F.sum("order_count").alias("order_count"),
            total("revenue").alias("revenue"),
            F.max("touched").alias("touched"),
        )
        .filter("touched")
        .drop("touched")
    )
