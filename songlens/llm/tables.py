"""Saved intermediate tables, and joins that keep hot keys spread over many tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlens.session import ship_package, storage_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not used before, in the folder that all executors share."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_column_in_parts(df: DataFrame, source: str, into: str, kind: str, compute: Callable[[pa.Array], pa.Array],
                         part_bytes: int = 1 << 20) -> DataFrame:
    """Add a column computed from another, a few rows at a time.

    For results that are much larger than their source: no batch that a task
    holds has more than ``part_bytes`` bytes of the source, or one row.
    """
    df = df.drop(into)
    at = df.columns.index(source)
    schema = T.StructType([*df.schema.fields, T.StructField(into, T._parse_datatype_string(kind))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(part_bytes * len(batch) / (batch.column(at).nbytes + 1)))
            for first in range(0, len(batch), rows):
                part = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays([*part.columns, compute(part.column(at))], [*part.schema.names, into])

    return df.mapInArrow(run, schema)


def join_hot(left: DataFrame, right: DataFrame, key: str, how: str = "left", share: float = 0.001,
             pieces: int = 64) -> DataFrame:
    """Join ``left`` to ``right``, which has one row per ``key``, though a few keys hold much of ``left``.

    Keys with at least ``share`` of the left rows (so at most ``1 / share`` keys,
    which is what is broadcast) are split into ``pieces``, and their single right
    row is repeated for each piece. Rows with a null key match nothing.
    """
    counts = left.where(F.col(key).isNotNull()).groupBy(key).count()
    counts = saved(counts.where("count > 1000"), "key-counts")
    total = counts.agg(F.sum("count")).first()[0]
    if not total:
        return left.join(right, key, how)
    hot = F.broadcast(counts.where(F.col("count") >= share * total).select(key, F.lit(True).alias("_hot")))
    spread: Column = F.when(F.col("_hot"), F.floor(F.rand(7) * pieces).cast("int")).otherwise(0)
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(F.array(F.lit(0)))
    left = left.join(hot, key, "left").withColumn("_piece", spread).drop("_hot")
    right = right.join(hot, key, "left").withColumn("_piece", F.explode(every)).drop("_hot")
    return left.join(right, [key, "_piece"], how).drop("_piece")
