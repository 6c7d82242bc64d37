"""Scratch space in the cluster's shared storage, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feirascope.sources import filesystem


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feirascope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`, grouped by application for easy expiry."""
    return f"{_get_scratch_root(spark)}/feirascope/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, so it is computed only once.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics,
    so the table is broadcast only if it really is small. The data is written to a new scratch
    directory that is deleted when the application exits.
    """
    spark = table.sparkSession
    path = new_scratch_path(spark, "scratch")
    table.write.parquet(path, partitionBy=list(partition_by) or None)
    filesystem.delete_on_exit(spark, path)
    return spark.read.schema(table.schema).parquet(path)
