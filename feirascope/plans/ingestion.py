"""Jobs that load raw CSV exports into typed tables and merge them into the stored tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from feirascope.operators import changes
from feirascope.operators.reshaping import union_by_name
from feirascope.operators.series_refresh import refresh_series
from feirascope.operators.status_history import build_status_history
from feirascope.session import run_concurrently
from feirascope.sources import csv_exports, schemas
from feirascope.sources.marketplace import Marketplace, MissingTableError, parquet_path
from feirascope.sources.outputs import Outputs
from feirascope.sources.schemas import ORDERS, PAYMENTS, Table
from feirascope.sources.scratch import materialize

QUARANTINE = "rejected_records"
MERGED_MARKETPLACE = "marketplace"
_ARCHIVES = (schemas.CSV_FILES, schemas.STORED_BRIEFS, schemas.MODEL_RESPONSES)


def load_exports(
    files_df: DataFrame, tables: Sequence[Table], outputs: Outputs
) -> dict[str, DataFrame]:
    """Publish a typed table for each of `tables`, and write rejected records to `QUARANTINE`.

    The files are split into records once for all tables. Returns the published DataFrames keyed by table name.
    """
    records_df = materialize(
        csv_exports.split_records(files_df, tables), partition_by=["table_name"]
    )
    table_dfs = {
        table.name: csv_exports.parse_records(records_df, table) for table in tables
    }
    table_dfs[QUARANTINE] = csv_exports.rejected_records(records_df)
    published_dfs = run_concurrently(
        outputs.spark,
        *(partial(outputs.table, name, df) for name, df in table_dfs.items()),
    )
    return dict(zip(table_dfs, published_dfs, strict=True))


def load_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = schemas.BUSINESS_TABLE_NAMES,
    strict: bool = False,
) -> DataFrame:
    """Load the exports into typed tables, and count files, loaded rows, rejected rows and null cells per table.

    Files for unrecognised tables are listed in `unknown_files`. A `strict` load fails before
    writing anything if a requested table has no export file.
    """
    tables = [schemas.get_table_by_name(name) for name in names]
    files_df = Marketplace.at(spark, data_dir).csv_files
    if strict and (
        missing := sorted(set(names) - csv_exports.get_exported_table_names(files_df))
    ):
        raise MissingTableError(f"no file was exported for: {', '.join(missing)}")

    outputs = Outputs(spark, output_dir)
    loaded_dfs, _ = run_concurrently(
        spark,
        lambda: load_exports(files_df, tables, outputs),
        lambda: outputs.table("unknown_files", csv_exports.unknown_files(files_df)),
    )
    selected_files_df = files_df.select("file_id", "table_name").filter(
        col("table_name").isin(*names)
    )
    metric_dfs = [
        spark.sql(
            f"SELECT explode(array({', '.join(map(repr, names))})) AS table_name"
        ),
        selected_files_df.distinct().selectExpr("table_name", "1 AS files"),
        loaded_dfs[QUARANTINE].selectExpr("table_name", "1 AS rejected_rows"),
    ]
    for table in tables:
        null_count_sql = " + ".join(
            f"int({column} IS NULL)" for column in table.columns
        )
        metric_dfs.append(
            loaded_dfs[table.name].selectExpr(
                f"'{table.name}' AS table_name",
                "1 AS loaded_rows",
                f"{null_count_sql} AS null_cells",
            )
        )
    metric_cols = ("files", "loaded_rows", "rejected_rows", "null_cells")
    return (
        union_by_name(metric_dfs)
        .groupBy("table_name")
        .agg(*(expr(f"coalesce(sum({c}), 0) AS {c}") for c in metric_cols))
    )


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file, accepting or rejecting it as a whole and reporting its first malformed record.

    Run this before a load to find files that need to be resent. The same validation runs whenever a job
    reads a plain directory of CSV files, in which case a rejected file fails the job.
    """
    return csv_exports.validate_files(Marketplace.at(spark, data_dir).csv_files)


def load_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order exports into a table with parsed timestamps.

    All parseable records are kept, including duplicates. Use `upsert_orders` to keep only the latest version.
    """
    loaded_dfs = load_exports(
        Marketplace.at(spark, data_dir).csv_files, [ORDERS], Outputs(spark, output_dir)
    )
    return loaded_dfs[ORDERS.name].select("file_id", *ORDERS.columns)


def load_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the review exports and re-export them in a consistent CSV format.

    Commas, quotes, line breaks and backslashes in comments are preserved, and the output CSV
    round-trips to the same rows.
    """
    outputs = Outputs(spark, output_dir)
    loaded_dfs = load_exports(
        Marketplace.at(spark, data_dir).csv_files, [schemas.REVIEWS], outputs
    )
    reviews_df = loaded_dfs[schemas.REVIEWS.name].select(
        "file_id", *schemas.REVIEWS.columns
    )
    outputs.csv("reviews_csv", reviews_df)
    return reviews_df


def load_addresses_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer, seller and geolocation exports, and count their rows per zip prefix.

    Prefixes are kept as strings to preserve leading zeros. The counts show which prefixes lack geolocation data.
    """
    tables_by_entity = {
        "customer": schemas.CUSTOMERS,
        "seller": schemas.SELLERS,
        "geolocation": schemas.GEOLOCATION,
    }
    loaded_dfs = load_exports(
        Marketplace.at(spark, data_dir).csv_files,
        [*tables_by_entity.values()],
        Outputs(spark, output_dir),
    )
    prefixes_df = union_by_name(
        loaded_dfs[table.name].selectExpr(
            f"{entity}_zip_code_prefix AS zip_code_prefix", f"'{entity}' AS kind"
        )
        for entity, table in tables_by_entity.items()
    )
    return (
        prefixes_df.filter("zip_code_prefix IS NOT NULL")
        .groupBy("zip_code_prefix")
        .agg(
            *(
                expr(f"count_if(kind = '{entity}') AS {entity}_rows")
                for entity in tables_by_entity
            )
        )
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exported orders into the order table and publish the result.

    An order's latest exported version overwrites the entire row, including with nulls. No rows are
    deleted, and the input is not modified.
    """
    market = Marketplace.at(spark, data_dir)
    merged_df = changes.upsert(
        market.orders, csv_exports.read_exported_rows(market.csv_files, ORDERS), ORDERS
    )
    return Outputs(spark, output_dir).table("merged_orders", merged_df)


def append_new_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new, deduplicated payments from the exports to the payment table and publish the result.

    The append is idempotent, so a resent file never inflates revenue. `file_id` is null for
    existing rows.
    """
    market = Marketplace.at(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    exported_df = load_exports(market.csv_files, [PAYMENTS], outputs)[PAYMENTS.name]
    combined_df = union_by_name(
        [market.payments, changes.new_events(market.payments, exported_df, PAYMENTS)]
    )
    published_df, _ = run_concurrently(
        spark,
        lambda: outputs.table("extended_payments", combined_df),
        lambda: outputs.table(
            "unidentified_payments", changes.get_null_key_records(exported_df, PAYMENTS)
        ),
    )
    return published_df


def merge_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Publish a new data directory with all exports merged in, and count rows per table and merge outcome.

    The tables are published atomically to `Outputs.path("marketplace")`, which any other job can use as
    input. Keyed tables are upserted; items, payments, reviews and geolocation points are deduplicated and
    appended. Archived exports, briefs and model responses are copied unchanged. Exports are read from
    `exports_dir`, which defaults to `data_dir`.
    """
    market = Marketplace.at(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files_df = Marketplace.at(spark, exports_dir or data_dir).csv_files
    exported_names = csv_exports.get_exported_table_names(files_df)
    tables = [
        t
        for t in schemas.BUSINESS_TABLES
        if t.name in exported_names or market.optional(t) is not None
    ]
    if not tables:
        raise MissingTableError(
            f"there are neither tables in {data_dir} nor exports of any"
        )

    records_df = materialize(
        csv_exports.split_records(files_df, tables), partition_by=["table_name"]
    )
    exported_dfs = {
        table.name: csv_exports.parse_records(records_df, table) for table in tables
    }
    null_key_dfs = [
        csv_exports.to_rejected_records(
            changes.get_null_key_records(exported_dfs[t.name], t), t, "no identity"
        )
        for t in tables
    ]
    outputs.table(
        QUARANTINE,
        union_by_name([csv_exports.rejected_records(records_df), *null_key_dfs]),
    )

    def merge_table(table: Table) -> DataFrame:
        return materialize(
            changes.merge(market.or_empty(table), exported_dfs[table.name], table)
        )

    merged_tables = list(
        zip(
            tables,
            run_concurrently(spark, *(partial(merge_table, table) for table in tables)),
            strict=True,
        )
    )
    archive_tables = [
        (table, df) for table in _ARCHIVES if (df := market.optional(table)) is not None
    ]

    def write_tables(target_dir: str) -> None:
        writers = [
            (df.select(*t.columns).write, parquet_path(target_dir, t))
            for t, df in merged_tables + archive_tables
        ]
        run_concurrently(
            spark, *(partial(writer.parquet, path) for writer, path in writers)
        )

    outputs.publish(MERGED_MARKETPLACE, write_tables)
    outcome_counts = [
        count_if(col("outcome") == outcome).alias(f"{outcome}_rows")
        for outcome in changes.OUTCOMES
    ]
    return union_by_name(
        df.select(lit(table.name).alias("table_name"), *outcome_counts)
        for table, df in merged_tables
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the status history of each exported order as an SCD Type 2 table.

    The order table stores only the current status. `valid_to` is null for the current period.
    """
    exported_df = csv_exports.read_exported_rows(
        Marketplace.at(spark, data_dir).csv_files, ORDERS
    )
    return Outputs(spark, output_dir).table(
        "order_status_history", build_status_history(exported_df)
    )


def refresh_monthly_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh monthly order counts and revenue from the exports, returning old and new values.

    Use the same `output_dir` for every run, so that it parses only new exports, processes only the
    affected orders, and writes only the months that changed.
    """
    return refresh_series(data_dir, Outputs(spark, output_dir))
