"""A merge-on-read Parquet table that is updated incrementally by writing only changed rows."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feirascope.sources.outputs import Outputs


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table upserted in batches with consecutive IDs starting at 0.

    A batch contains one row per changed key. On read, each column takes its value from the key's
    latest row, unless `combine` maps it to an aggregate function to apply across the key's rows.
    Every `compact_every`-th batch is a full snapshot, which bounds how many batches a read scans;
    this setting must not change during the table's lifetime. Rewriting a batch replaces it, which
    makes `upsert` an exactly-once sink for `foreachBatch`.
    """

    outputs: Outputs
    name: str
    key: Sequence[str]
    combine: Mapping[str, str] = field(default_factory=dict)
    compact_every: int = 20

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.selectExpr("*", f"{batch_id}L AS batch")
        if batch_id > 0 and batch_id % self.compact_every == 0:
            batch_df = self._merged(batch_df.unionByName(self._stored(batch_id - 1)))
        self.outputs.publish(self._batch_name(batch_id), batch_df.write.parquet)

    def read(self, through_batch: int | None = None) -> DataFrame:
        """Read the table as of `through_batch` (inclusive), defaulting to the latest batch."""
        batch_id = self.last_batch() if through_batch is None else through_batch
        if batch_id is None:
            raise FileNotFoundError(
                f"nothing has been written to {self.name!r} in {self.outputs.folder}"
            )
        stored_df = self._stored(batch_id)
        return (
            self._merged(stored_df) if batch_id % self.compact_every else stored_df
        ).drop("batch")

    def last_batch(self) -> int | None:
        versions = self.outputs.versions(f"{self.name}/batch-*")
        return (
            int(posixpath.dirname(versions[-1]).rpartition("-")[2])
            if versions
            else None
        )

    def batch_path(self, batch_id: int) -> str:
        """Return the directory containing a batch's data."""
        return self.outputs.path(self._batch_name(batch_id))

    def _batch_name(self, batch_id: int) -> str:
        return f"{self.name}/batch-{batch_id:09d}"

    def _stored(self, through_batch: int) -> DataFrame:
        batch_ids = range(
            through_batch - through_batch % self.compact_every, through_batch + 1
        )
        return self.outputs.spark.read.parquet(*map(self.batch_path, batch_ids))

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = {
            column: f"max_by({column}, batch)"
            for column in df.columns
            if column not in self.key
        }
        agg_exprs |= {
            column: f"{agg_func}({column})" for column, agg_func in self.combine.items()
        }
        return df.groupBy(*self.key).agg(
            *(F.expr(f"{expr} AS {column}") for column, expr in agg_exprs.items())
        )
