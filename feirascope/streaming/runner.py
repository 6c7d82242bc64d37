"""Shared streaming utilities: file sources, exactly-once sinks and running queries to completion."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from feirascope.operators.reshaping import create_empty_df
from feirascope.sources import filesystem
from feirascope.sources.keyed_table import KeyedTable
from feirascope.sources.marketplace import MissingTableError, parquet_path
from feirascope.sources.outputs import Outputs
from feirascope.sources.schemas import Table

DEFAULT_BATCH_BYTES = 256 * 2**30

# State is never evicted, so use RocksDB to keep it off the heap. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Transform = Callable[[DataFrame], DataFrame]


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if it has been seen at only one batch timestamp.
    Spark logs each batch's timestamp, so replays are deterministic.
    """
    grouped = stream.withColumn("seen_at", current_timestamp()).groupBy(*stream.columns)
    return (
        grouped.agg(expr("min(seen_at) = max(seen_at) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StreamRun:
    """A single run of a streaming job that processes all available files and then stops.

    Checkpoints are stored alongside the results, so a later run with the same `output_dir` resumes
    where this one finished or failed. Each micro-batch reads about `batch_bytes` per source.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        batch_bytes: int,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.outputs = Outputs(spark, output_dir)
        self.batch_bytes = batch_bytes
        self._writers: dict[str, DataStreamWriter] = {}
        self._write_empty: dict[str, Callable[[], None]] = {}

    def source(self, table: Table) -> DataFrame:
        """Read an input table as a stream."""
        if not filesystem.exists(self.spark, parquet_path(self.data_dir, table)):
            raise MissingTableError(
                f"there is no Parquet table {table.stored_name} to stream in {self.data_dir}"
            )
        # The file source treats a plain path as a directory. A glob can also match a single file.
        return self.follow(
            f"{self.data_dir}/{{{table.stored_name}.parquet}}", table.ddl
        )

    def follow(self, path: str, ddl: str) -> DataFrame:
        """Read the Parquet files at `path` as a stream."""
        return (
            self.spark.readStream.schema(ddl)
            .option("maxBytesPerTrigger", self.batch_bytes)
            .parquet(path)
        )

    def append(self, name: str, rows: DataFrame) -> str:
        """Register an exactly-once append sink for a Parquet table and return the table's path."""
        path = f"{self.outputs.folder}/{name}"
        self._writers[name] = rows.writeStream.format("parquet").option("path", path)
        return path

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Register `write_batch` as a `foreachBatch` sink in update mode. Batches may be replayed."""
        self._writers[name] = stream.writeStream.outputMode("update").foreachBatch(
            write_batch
        )
        self._write_empty[name] = lambda: write_batch(
            create_empty_df(self.spark, stream.schema.toDDL()), 0
        )

    def upsert(self, name: str, aggregate: DataFrame, key: Sequence[str]) -> KeyedTable:
        """Keep a table in sync with a streaming aggregate by upserting each batch's changed groups."""
        table = KeyedTable(self.outputs, name, key)
        self.each_batch(name, aggregate, table.upsert)
        return table

    def accumulate(
        self,
        name: str,
        stream: DataFrame,
        key: Sequence[str],
        amounts: Transform = _identity,
        finish: Transform = _identity,
    ) -> KeyedTable:
        """Maintain a small table of running totals per `key`, which Spark cannot chain after another aggregation.

        `amounts` converts a batch to deltas, and `finish` post-processes the totals, for example by
        ranking them. Deltas are added to the previous batch's snapshot, so replays are idempotent.
        """
        table = KeyedTable(self.outputs, name, key)

        def update_totals(batch: DataFrame, batch_id: int) -> None:
            rows = amounts(batch)
            if batch_id > 0:
                rows = rows.union(table.read(batch_id - 1).select(*rows.columns))
            sum_exprs = (
                F.sum(column).alias(column)
                for column in rows.columns
                if column not in key
            )
            table.upsert(finish(rows.groupBy(*key).agg(*sum_exprs)), batch_id)

        self.each_batch(name, stream, update_totals)
        return table

    def drain(self) -> None:
        """Run the sinks registered since the last call concurrently until all available input is processed."""
        writers, self._writers = self._writers, {}
        queries = []
        try:
            with _apply_default_settings(self.spark, _STATE_SETTINGS):
                for name, writer in writers.items():
                    queries.append(
                        writer.trigger(availableNow=True).start(
                            checkpointLocation=self._checkpoint(name)
                        )
                    )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

        # No batch runs until the first file arrives. Write empty placeholder tables, which batch 0 will replace.
        for name, write_empty in self._write_empty.items():
            if not filesystem.glob(
                self.spark, self._checkpoint(name), "commits/[0-9]*"
            ):
                write_empty()

    def _checkpoint(self, name: str) -> str:
        return f"{self.outputs.folder}/_checkpoints/{name}"


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. Queries retain the settings they start with."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
