"""Sentence vectors of lyrics: validating encoder output and encoding text in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlens.config import EMBEDDING_DIM
from songlens.functions.vectors import norm, unit, zeros


def embedding_quality(embedding: F.Column, dim: int = EMBEDDING_DIM) -> F.Column:
    """Reason a vector is unusable (null, wrong_length, non_finite, zero), or null when valid."""
    non_finite = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    all_zero = F.forall(embedding, lambda x: x == 0)
    return (F.when(embedding.isNull(), F.lit("null"))
            .when(F.size(embedding) != dim, F.lit("wrong_length"))
            .when(non_finite, F.lit("non_finite"))
            .when(all_zero, F.lit("zero")))


def split_encoder_output(vectors: DataFrame, dim: int = EMBEDDING_DIM) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason``)."""
    tagged = vectors.withColumn("reason", embedding_quality(F.col("embedding"), dim))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def current_vectors(valid: DataFrame) -> DataFrame:
    """Latest valid vector per track (latest ``encoded_at``, then larger encoder name), unit length."""
    latest = (valid.groupBy("track_id")
              .agg(F.max_by("embedding", F.struct("encoded_at", "encoder")).alias("embedding")))
    n = norm(F.col("embedding"))
    return latest.select("track_id", F.transform("embedding", lambda x: (x.cast("double") / n).cast("float"))
                         .alias("embedding"))


def encoder_vectors(vectors: DataFrame, key: str, encoder: str) -> DataFrame:
    """``(key, vector)``: the valid vectors of one named encoder at unit length; other encoders have other spaces."""
    valid, _ = split_encoder_output(vectors.where(F.col("encoder") == encoder))
    return valid.groupBy(key).agg(F.max("embedding").alias("vector")).select(key, unit(F.col("vector")).alias("vector"))


def attach_vectors(clean: DataFrame, current: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One row per clean row: its track's current vector, or zeros and ``has_vector`` false."""
    joined = clean.select("row_idx", "track_id").join(current, "track_id", "left")
    return joined.select(
        "row_idx",
        F.coalesce(F.col("embedding"), zeros(dim, "float")).alias("embedding"),
        F.col("embedding").isNotNull().alias("has_vector"))


class HashingTextEncoder:
    """A stand-in text encoder: signed feature hashing of words into ``dim`` values.

    It is a bag-of-words hash, not a semantic sentence model; it exists so the
    batch-inference plumbing can run where no trained encoder is installed. Any
    object with ``encode(list[str]) -> np.ndarray`` can take its place.
    """

    def __init__(self, dim: int = EMBEDDING_DIM, seed: int = 42):
        self.dim = dim
        self.seed = seed

    def encode(self, texts: list[str]) -> np.ndarray:
        import xxhash
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, text in enumerate(texts):
            for word in (text or "").split():
                h = xxhash.xxh64_intdigest(word, seed=self.seed)
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        return out


def sentence_embedding(df: DataFrame, encoder_factory: Callable[[], object], text_col: str = "lyrics_clean",
                       batch_size: int = 64, out_col: str = "embedding") -> DataFrame:
    """Encode ``text_col`` with a caller's encoder in Arrow batches; output is unit length.

    ``encoder_factory`` is called once per Python worker task (models are built on
    the executors, not shipped from the driver); texts go to it ``batch_size`` at
    a time. Zero outputs stay zero.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            values = texts.fillna("").tolist()
            parts = [np.asarray(encoder.encode(values[i:i + batch_size]), dtype=np.float64)
                     for i in range(0, len(values), batch_size)]
            mat = np.vstack(parts) if parts else np.zeros((0, 1))
            lengths = np.linalg.norm(mat, axis=1, keepdims=True)
            mat = np.divide(mat, lengths, out=np.zeros_like(mat), where=lengths > 0)
            yield pd.Series([row.astype(np.float32) for row in mat])

    return df.withColumn(out_col, _encode(F.col(text_col)))
