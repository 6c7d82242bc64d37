"""Parse raw CSV exports from a landing table that stores one whole file per row.

Each file has its own header, so Spark's CSV reader, which maps a single header by position, cannot
read them. They are parsed with regular expressions instead, which keeps execution in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
)

from feirascope.functions.text import sql_string
from feirascope.sources import csv_text
from feirascope.sources.csv_cells import cast_cell
from feirascope.sources.csv_text import split_into_fields, split_into_records
from feirascope.sources.schemas import BUSINESS_TABLE_NAMES, BUSINESS_TABLES, Table

# Sort columns that define a total order over exported records, from oldest to newest.
EXPORT_ORDER = ("exported_at", "file_id", "record_no")
_ID_BUCKETS = 1 << 20
_TEXT = "IF(startswith(content, '\N{BYTE ORDER MARK}'), substring(content, 2), content) AS text"


def export_position() -> Column:
    """Return a sort key that increases with export order."""
    return expr(f"struct({', '.join(EXPORT_ORDER)})")


def filter_files_by_table(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the files for the given tables, deduplicated by `file_id`.

    Duplicates are detected from the IDs alone, so only the contents of candidate duplicates are shuffled.
    """
    table_files = files.filter(col("table_name").isin([table.name for table in tables]))
    duplicate_ids = table_files.groupBy("file_id").count().filter("count > 1")
    unique, candidates = (
        _filter_by_id_bucket(table_files, duplicate_ids, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(candidates.dropDuplicates(["file_id"]))


def filter_files_by_id(files: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the deduplicated files with the given `file_id`s, prefiltering to avoid shuffling other files."""
    return (
        _filter_by_id_bucket(files, ids, "left_semi")
        .dropDuplicates(["file_id"])
        .join(ids, "file_id", "left_semi")
    )


def _filter_by_id_bucket(files: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter files by ID hash bucket to bound the broadcast size. Collisions may match a few extra files."""
    bucket = pmod(F.hash("file_id"), lit(_ID_BUCKETS)).alias("bucket")
    return (
        files.select("*", bucket)
        .join(broadcast(ids.select(bucket).distinct()), "bucket", how)
        .drop("bucket")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return the `verdict`, first `broken_record` and `accepted_records` count for each business table file.

    The header is record 0. A record is malformed if it has an unclosed quote at the end of the file or,
    failing that, more fields than the header. Empty or malformed files have no accepted records.
    """
    error_expr = f"""CASE
        WHEN {csv_text.leaves_quote_open("record")} THEN '{csv_text.UNCLOSED_QUOTE}'
        WHEN size({split_into_fields("record")}) > width THEN '{csv_text.TOO_MANY_FIELDS}'
    END"""
    errors = (
        f"transform(records, (record, number) -> struct(number, {error_expr} AS flaw))"
    )
    keys = ("file_id", "table_name")
    return (
        filter_files_by_table(files, BUSINESS_TABLES)
        .selectExpr(*keys, _TEXT)
        .selectExpr(
            *keys, f"coalesce({split_into_records('text')}, array()) AS records"
        )
        # Use a generator so the header width is evaluated once per file instead of once per record.
        .selectExpr(
            "*",
            f"explode(array(size({split_into_fields('get(records, 0)')}))) AS width",
        )
        .selectExpr(
            *keys,
            "size(records) AS records",
            f"get(filter({errors}, r -> r.flaw IS NOT NULL), 0) AS broken",
        )
        .selectExpr(
            *keys,
            f"IF(records = 0, '{csv_text.EMPTY}', coalesce(broken.flaw, '{csv_text.OK}')) AS verdict",
            "bigint(broken.number) AS broken_record",
            "IF(records > 0 AND broken IS NULL, records - 1L, 0) AS accepted_records",
        )
    )


def get_exported_table_names(files: DataFrame) -> set[str]:
    """Collect the names of the business tables that have at least one file (at most nine names)."""
    known_files = files.filter(col("table_name").isin(*BUSINESS_TABLE_NAMES))
    return {
        row.table_name for row in known_files.select("table_name").distinct().collect()
    }


def unknown_files(files: DataFrame) -> DataFrame:
    """Return the files with an unrecognised table name, along with the valid names."""
    unknown = files.filter(~col("table_name").isin(*BUSINESS_TABLE_NAMES)).select(
        "file_id", "table_name"
    )
    return unknown.distinct().withColumn(
        "valid_names", lit(", ".join(BUSINESS_TABLE_NAMES))
    )


def split_records(files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Split the files for `tables` into one row per record.

    For a valid record, `cells` holds its string fields in schema order. A record with more fields
    than its header cannot be mapped to columns and is stored in `rejected_record` instead.
    """
    column_map = ", ".join(
        f"'{table.name}', array({', '.join(map(sql_string, table.columns))})"
        for table in tables
    )
    metadata = ("table_name", "file_id", "exported_at")
    return (
        filter_files_by_table(files, tables)
        .selectExpr(*metadata, _TEXT)
        .selectExpr(*metadata, f"{split_into_records('text')} AS records")
        .selectExpr(
            *metadata, "records", f"{split_into_fields('get(records, 0)')} AS header"
        )
        .selectExpr(
            *metadata,
            "records",
            "size(header) AS width",
            f"transform(map({column_map})[table_name], name -> int(array_position(header, name)) - 1) AS places",
        )
        .selectExpr(
            *metadata,
            "width",
            "places",
            "posexplode(slice(records, 2, size(records))) AS (position, record)",
        )
        # The generator blocks predicate pushdown, so downstream filters do not split each record again.
        .selectExpr("*", f"explode(array({split_into_fields('record')})) AS fields")
        .selectExpr(
            *metadata,
            "position + 1 AS record_no",
            "IF(size(fields) <= width, transform(places, i -> get(fields, i)), NULL) AS cells",
            "IF(size(fields) > width, record, NULL) AS rejected_record",
        )
    )


def parse_records(records: DataFrame, table: Table) -> DataFrame:
    """Cast a table's valid records to its schema and append the `EXPORT_ORDER` columns."""
    columns = (
        f"{cast_cell(f'cells[{i}]', dtype)} AS {name}"
        for i, (name, dtype) in enumerate(table.columns.items())
    )
    return records.filter(
        f"table_name = '{table.name}' AND rejected_record IS NULL"
    ).selectExpr(*columns, *EXPORT_ORDER)


def read_exported_rows(files: DataFrame, table: Table) -> DataFrame:
    """Split and parse the files in one step, for jobs that read a single table's exports once."""
    return parse_records(split_records(files, [table]), table)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw text of unparseable records, with their source file and rejection reason."""
    return records.filter("rejected_record IS NOT NULL").selectExpr(
        "table_name",
        *EXPORT_ORDER,
        "rejected_record AS record",
        "'more fields than the header' AS reason",
    )


def to_rejected_records(df: DataFrame, table: Table, reason: str) -> DataFrame:
    """Convert rows from `parse_records` to the `rejected_records` schema, serializing each as JSON."""
    record = to_json(struct(*table.columns)).alias("record")
    return df.select(
        lit(table.name).alias("table_name"),
        *EXPORT_ORDER,
        record,
        lit(reason).alias("reason"),
    )


def get_latest_per_key(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate a keyed table's `parse_records` output, keeping the latest export per non-null key.

    `max_by` partially aggregates before the shuffle, so frequently exported keys do not cause skew.
    """
    value_columns = ", ".join(column for column in table.columns if column != table.key)
    latest = max_by(expr(f"struct({value_columns})"), export_position()).alias("latest")
    return (
        df.filter(f"{table.key} IS NOT NULL")
        .groupBy(table.key)
        .agg(latest)
        .select(table.key, "latest.*")
    )
