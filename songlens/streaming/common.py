"""Shared plumbing of the streaming jobs: sources, batch folders and versioned tables.

Every job writes each micro-batch's output to a folder named by the batch id,
replacing that folder if the batch runs again after a failure, and the
checkpoint records which batches are committed. A restarted query replays at
most the uncommitted batch, which rewrites the same folder, so answers are
never lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from songlens.sources.tables import SCHEMAS, table_path
from songlens.sources.versions import file_system


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a file stream with its declared schema, in arrival (file) order.

    A table is either a folder of Parquet files (new files are new arrivals) or a
    single ``<name>.parquet`` file, which is picked out of its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    fs, p = file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def committed_batches(spark: SparkSession, root: str, before: int | None = None) -> list[int]:
    """Batch ids with a complete (``_SUCCESS``) folder under ``root``."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            b = int(name.split("=", 1)[1])
            if before is None or b < before:
                ids.append(b)
    return sorted(ids)


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """Union of the committed batch folders (optionally those before a batch id)."""
    ids = committed_batches(spark, root, before)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(root, b) for b in ids])


def latest_version(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """The newest committed version of a table kept as one folder per batch."""
    ids = committed_batches(spark, root, before)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))
