"""Source-independent access to a marketplace's tables."""

from collections.abc import Callable, Mapping
from functools import cache, partial
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from feirascope.operators.reshaping import create_empty_df
from feirascope.session import run_concurrently
from feirascope.sources import csv_exports, csv_folder, filesystem, schemas
from feirascope.sources.schemas import Table
from feirascope.sources.scratch import materialize


class MissingTableError(FileNotFoundError):
    """Raised when tables required by a job are missing from the marketplace."""


def parquet_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.stored_name}.parquet"


def find_table_paths(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """Return a table's paths in `folder`, preferring Parquet to CSV, or an empty list if it is missing."""
    path = parquet_path(folder, table)
    return (
        [path]
        if filesystem.exists(spark, path)
        else csv_folder.find_csv(spark, folder, table)
    )


def _required_table_property(table: Table) -> property:
    return property(
        lambda market: market.require(table)[0],
        doc=f"The {table.name} table, which must exist.",
    )


class Marketplace:
    """Lazily loaded marketplace tables. `loader` returns a DataFrame, or None if the table is missing.

    A missing table is distinct from an empty one: reports omit results that depend on missing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[Table], DataFrame | None],
        source: str,
    ):
        self.spark = spark
        self._load = loader
        self._source = source
        self._loaded: dict[str, DataFrame | None] = {}

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> Self:
        """Create a marketplace from existing DataFrames, keyed by the table names in `schemas`."""
        return cls(spark, lambda table: tables.get(table.name), "the given DataFrames")

    @classmethod
    def at(cls, spark: SparkSession, folder: str, as_stored: bool = False) -> Self:
        """Create a marketplace from a directory of Parquet tables or CSV files, preferring Parquet.

        Tables are projected onto their declared schema. Primary keys are validated for CSV and
        assumed valid for Parquet. Set `as_stored` to skip both projection and key validation
        and expose the data as is.
        """
        if not filesystem.exists(spark, str(folder)):
            raise FileNotFoundError(f"there is no data folder {folder}")

        def load(table: Table) -> DataFrame | None:
            paths = find_table_paths(spark, folder, table)
            if not paths:
                return None
            if paths == [parquet_path(folder, table)]:
                return (
                    spark.read if as_stored else spark.read.schema(table.ddl)
                ).parquet(*paths)
            df = csv_folder.read_csv(spark, paths, table)
            return df if as_stored else csv_folder.conform_to_schema(df, table)

        return cls(spark, load, str(folder))

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Create a marketplace from a Spark catalog database, looking up tables by stored name.

        If the tables are bucketed by `order_id`, per-order joins and aggregations avoid a shuffle.
        """

        def load(table: Table) -> DataFrame | None:
            name = f"{database}.{table.stored_name}"
            return spark.table(name) if spark.catalog.tableExists(name) else None

        return cls(spark, load, f"the database {database}")

    @classmethod
    def from_exports(cls, files: DataFrame) -> Self:
        """Create a marketplace from raw CSV exports. Tables with no files are treated as missing.

        Keyed tables keep the latest record per key, and the others keep every record. The files
        are split once, on first table access.
        """
        exported_names = csv_exports.get_exported_table_names(files)
        split_lock = Lock()

        @cache
        def get_records() -> DataFrame:
            return materialize(
                csv_exports.split_records(files, schemas.BUSINESS_TABLES),
                partition_by=["table_name"],
            )

        def load(table: Table) -> DataFrame | None:
            if table.name not in exported_names:
                return None
            with split_lock:
                df = csv_exports.parse_records(get_records(), table)
            return (
                csv_exports.get_latest_per_key(df, table)
                if table.key
                else df.select(*table.columns)
            )

        return cls(files.sparkSession, load, "the CSV exports")

    def optional(self, table: Table) -> DataFrame | None:
        """Return a table, or None if it is missing. An existing but unreadable table still raises."""
        if table.name not in self._loaded:
            self._loaded[table.name] = self._load(table)
        return self._loaded[table.name]

    def preload(self, *tables: Table) -> None:
        """Load tables concurrently, since validating and casting a CSV table takes several mostly small jobs."""
        pending = [table for table in tables if table.name not in self._loaded]
        run_concurrently(
            self.spark, *(partial(self.optional, table) for table in pending)
        )

    def or_empty(self, table: Table) -> DataFrame:
        """Return a table, or an empty DataFrame with its schema if it is missing."""
        df = self.optional(table)
        return create_empty_df(self.spark, table.ddl) if df is None else df

    def require(self, *tables: Table) -> list[DataFrame]:
        """Return the given tables, or raise `MissingTableError` listing all that are missing."""
        missing = [table.name for table in tables if self.optional(table) is None]
        if missing:
            raise MissingTableError(
                f"required tables are missing from {self._source}: {', '.join(missing)}"
            )
        return [self._loaded[table.name] for table in tables]

    def table(self, name: str) -> DataFrame:
        """Return a business table by name."""
        return self.require(schemas.get_table_by_name(name))[0]

    def business_tables(self) -> dict[str, DataFrame]:
        """Return all nine business tables keyed by stored name, raising if any is missing."""
        self.preload(*schemas.BUSINESS_TABLES)
        names = (table.stored_name for table in schemas.BUSINESS_TABLES)
        return dict(zip(names, self.require(*schemas.BUSINESS_TABLES), strict=True))

    def create_views(self) -> None:
        """Register the nine business tables as temporary views under their stored names."""
        for name, df in self.business_tables().items():
            df.createOrReplaceTempView(name)

    orders = _required_table_property(schemas.ORDERS)
    items = _required_table_property(schemas.ORDER_ITEMS)
    payments = _required_table_property(schemas.PAYMENTS)
    reviews = _required_table_property(schemas.REVIEWS)
    customers = _required_table_property(schemas.CUSTOMERS)
    products = _required_table_property(schemas.PRODUCTS)
    sellers = _required_table_property(schemas.SELLERS)
    geolocation = _required_table_property(schemas.GEOLOCATION)
    csv_files = _required_table_property(schemas.CSV_FILES)
    stored_briefs = _required_table_property(schemas.STORED_BRIEFS)
    model_responses = _required_table_property(schemas.MODEL_RESPONSES)

    @property
    def translation(self) -> DataFrame | None:
        """English category names. This table is optional for all jobs."""
        return self.optional(schemas.CATEGORY_TRANSLATION)
