"""Read the raw input tables with their declared schemas.

Declaring the schema (instead of inferring it) keeps every read identical and lets
the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from songlens.config import AUDIO_COLUMNS, CATALOG_COLUMNS

_STRING_CATALOG = [c for c in CATALOG_COLUMNS if c not in AUDIO_COLUMNS]

SCHEMAS: dict[str, T.StructType] = {
    "song_catalog": T.StructType(
        [T.StructField(c, T.StringType()) for c in _STRING_CATALOG]
        + [T.StructField(c, T.DoubleType()) for c in AUDIO_COLUMNS]
    ),
    "seed_requests": T.StructType([
        T.StructField("query_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("selected_genre", T.StringType()),
        T.StructField("seeds", T.ArrayType(T.StringType())),
    ]),
    "prompt_requests": T.StructType([
        T.StructField("query_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("selected_genre", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("lyrics_mode", T.BooleanType()),
    ]),
    "track_feedback": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("track_key", T.StringType()),
        T.StructField("vote", T.IntegerType()),
    ]),
    "lyric_embeddings": T.StructType([
        T.StructField("track_id", T.StringType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("encoded_at", T.TimestampType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
    "prompt_embeddings": T.StructType([
        T.StructField("query_id", T.StringType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
    "stop_words": T.StructType([T.StructField("word", T.StringType())]),
}

# The raw catalog keeps its columns in this order.
SONG_CATALOG_ORDER = CATALOG_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if name == "song_catalog":
        df = df.select(*SONG_CATALOG_ORDER)
    return df
