"""A text encoder learned from texts with known sentence vectors: one vector for each word, by distributed least squares."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.config import EMBEDDING_DIM

TERMS_PER_PART = 4096


def _sparse(ids: pa.ListArray, values: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each text that has terms: its row, its term ids, none of them twice, and their weights."""
    edges = np.concatenate([[0], np.cumsum(np.diff(ids.offsets.to_numpy()))]).tolist()
    ids, values = ids.flatten().to_numpy(), values.flatten().to_numpy()
    for row, (first, last) in enumerate(zip(edges, edges[1:])):
        if last > first:
            yield row, ids[first:last], values[first:last]


def add_rows(total: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Add ``rows`` to the rows of ``total`` that ``keys`` names, repeated ones included."""
    if len(keys):
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        total[keys[first]] += np.add.reduceat(rows[order], first)
    return total


def _term_sums(texts: DataFrame, n_terms: int, width: int, rows_of: Callable) -> np.ndarray:
    """The sum over all texts of what each adds to its terms; ``rows_of`` gives one text's rows, from its ids, weights and vector.

    Each task adds up its own texts, one at a time, so that the rows at hand stay
    in the processor's cache. Parts of the terms are added up in parallel, so what
    reaches the driver is one matrix, of the vocabulary's size.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms, width))
        for batch in batches:
            vectors = batch.column(2).flatten().to_numpy().reshape(-1, EMBEDDING_DIM)
            for row, ids, values in _sparse(batch.column(0), batch.column(1)):
                total[ids] += rows_of(ids, values, vectors[row])
        for part in range(0, n_terms, TERMS_PER_PART):
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total[part:part + TERMS_PER_PART].tobytes()], pa.binary())], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums.as_buffer())
        for part, sums in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([sums.tobytes()], pa.binary())], ["part", "sums"])

    out = np.zeros((n_terms, width))
    for row in texts.mapInArrow(multiply, "part long, sums binary").repartition("part").mapInArrow(add, "part long, sums binary").collect():
        sums = np.frombuffer(row["sums"]).reshape(-1, width)
        out[row["part"]:row["part"] + len(sums)] = sums
    return out


def learn_word_weights(texts: DataFrame, n_terms: int, tolerance: float = 1e-5, max_steps: int = 500) -> np.ndarray:
    """The matrix W, terms by vector elements, with the least |xW - v|^2 over all texts, plus |W|^2.

    ``texts`` has ``term_ids`` and ``values`` (the row x) and the known ``vector``
    v. Conjugate gradients need only sums over the texts, one pass a step; the
    texts stay where they are, and W is as large as the vocabulary, which is bounded.
    All vector elements are solved for together: each one's error is reduced along
    the directions of all, which takes far fewer steps than one direction for each.
    """
    # Every task hands on a matrix in each step, so there are only as many as can run at once.
    texts = texts.select("term_ids", "values", "vector").repartition(texts.sparkSession.sparkContext.defaultParallelism).checkpoint()

    def known(ids, values, vector):
        return np.column_stack([np.outer(values, vector), np.square(values)])

    sums = _term_sums(texts, n_terms, EMBEDDING_DIM + 1, known)
    goal, scale = tolerance * np.linalg.norm(sums[:, :-1], axis=0), 1 / np.sqrt(1 + sums[:, -1:])
    basis, left = np.linalg.qr(scale * sums[:, :-1])  # their product is what is left to explain
    weights, directions = np.zeros((n_terms, EMBEDDING_DIM)), basis
    for _ in range(max_steps):
        if (np.linalg.norm(basis @ left / scale, axis=0) <= goal).all():
            break
        shared = texts.sparkSession.sparkContext.broadcast(scale * directions)

        def fitted(ids, values, vector, shared=shared):
            return np.outer(values, values @ shared.value[ids])

        product = scale * (scale * directions + _term_sums(texts, n_terms, directions.shape[1], fitted))
        shared.unpersist()
        inverse = np.linalg.inv(directions.T @ product)
        weights += directions @ (inverse @ left)
        basis, back = np.linalg.qr(basis - product @ inverse)
        directions, left = basis + directions @ back.T, back @ left
    return scale * weights


def encode_texts(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``embedding``: the sum of the text's word vectors at unit length, or zeros for a text without known words."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def encode(ids: pa.Array, values: pa.Array) -> pa.Array:
        out = np.zeros((len(ids), EMBEDDING_DIM))
        for row, own, weight in _sparse(ids, values):
            out[row] = weight @ shared.value[own]
        length = np.linalg.norm(out, axis=1, keepdims=True)
        out = np.divide(out, length, out=np.zeros_like(out), where=length > 0).astype(np.float32)
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, EMBEDDING_DIM, dtype=np.int32), out.ravel())

    return texts.withColumn("embedding", F.arrow_udf(encode, "array<float>")(F.col("term_ids"), F.col("values")))
