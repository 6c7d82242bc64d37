"""Publish versioned outputs as Parquet, CSV, JSON and text.

Versions are immutable. Each write goes to a new directory, such as `<output folder>/<name>/v000001`,
and is committed with a marker file once complete. The highest committed version is the current one.
A rerun therefore replaces an output instead of appending to it, and an interrupted run leaves the
previous version readable.
"""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feirascope.sources import filesystem
from feirascope.sources.scratch import new_scratch_path

PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_GLOB = "v" + "[0-9]" * 6

# RFC 4180 quoting, with strings written verbatim and timestamps at second precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


class Outputs:
    """A directory of named outputs. `folder` defaults to a new scratch directory in shared storage.

    Methods that write a table return a DataFrame backed by the written files, so downstream
    steps do not recompute it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "outputs")

    def versions(self, name: str) -> list[str]:
        """List the directories of an output's committed versions, oldest first. `name` may be a glob."""
        markers = filesystem.glob(
            self.spark, self.folder, f"{name}/{_VERSION_GLOB}/{PUBLISHED_MARKER}"
        )
        return [posixpath.dirname(marker) for marker in markers]

    def path(self, name: str) -> str:
        """Return the directory of an output's current version."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(
                f"no output named {name!r} has been published in {self.folder}"
            )
        return versions[-1]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet output written with `table`."""
        return self.spark.read.parquet(self.path(name))

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Call `write` with a new version directory, then commit that version and return its path."""
        existing_versions = filesystem.glob(
            self.spark, self.folder, f"{name}/{_VERSION_GLOB}"
        )
        next_version = int(existing_versions[-1][-6:]) + 1 if existing_versions else 1
        path = f"{self.folder}/{name}/v{next_version:06d}"
        write(path)
        filesystem.touch(self.spark, f"{path}/{PUBLISHED_MARKER}")
        return path

    def table(self, name: str, df: DataFrame) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV with a header, preserving commas, quotes, line breaks and whitespace in strings."""
        path = self.publish(name, df.write.options(**CSV_OPTIONS).csv)
        return (
            self.spark.read.schema(df.schema)
            .options(**CSV_OPTIONS)
            .csv(path, multiLine=True)
        )

    def monthly_csv(self, name: str, series: DataFrame) -> DataFrame:
        """Write a monthly time series as a single CSV file in ascending month order."""
        return self.csv(name, series.repartition(1).sortWithinPartitions("month"))

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write JSON Lines, including null fields."""
        path = self.publish(name, df.write.option("ignoreNullFields", False).json)
        return self.spark.read.schema(df.schema).json(path)

    def text(self, name: str, documents: DataFrame, by: Sequence[str] = ()) -> None:
        """Write the single non-partition column of `documents` as text, partitioned by the `by` columns."""
        self.publish(
            name, (documents.write.partitionBy(*by) if by else documents.write).text
        )
