"""Path utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that PyArrow can open inside a task."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return re.sub(
        "^s3a:", "s3:", filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a relative glob pattern, preserving the `folder` prefix as given."""
    filesystem, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString().split("/")
        for status in filesystem.globStatus(hadoop_path) or []
    )
    return sorted("/".join([str(folder), *parts[-depth:]]) for parts in matches)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash file metadata under `paths` to detect added, removed or rewritten files without opening them."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return (
        files.select(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register a path for Hadoop to delete when the application exits."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)
