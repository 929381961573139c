"""Approximate nearest rows by cosine: an inverted-file index over k-means cells.

Rows are unit-normalized and dealt over about sqrt(N) cells. k-means finds their
centers from about ``ROWS_PER_CELL`` rows a cell, picked by hash; every row gets a
cell. Each request ranks the cell centers, probes the best fifth of them,
and more until they hold several times N_top rows, and compares only the rows of
those cells, in block products like the exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.operators.retrieval import blocked_top_n

ROWS_PER_CELL = 100
ROWS_PER_TASK = 20_000  # of those that the centers are found from
ROWS_AT_ONCE = 1024


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy()
    rows = rows.reshape(len(vectors), len(rows) // max(1, len(vectors))).astype(np.float64)
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def _nearest(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    halves = np.square(centers).sum(axis=1) / 2
    found = [np.argmax(rows[at:at + ROWS_AT_ONCE] @ centers.T - halves, axis=1) for at in range(0, len(rows), ROWS_AT_ONCE)]
    return np.concatenate([np.zeros(0, np.int64), *found])


def cell_centers(items: DataFrame, n_items: int, cells: int, seed: int, steps: int = 20) -> np.ndarray:
    """At most ``cells`` centers of the rows' directions, by k-means over a bounded part of the rows."""
    one_in = max(1, n_items // (ROWS_PER_CELL * cells))
    order = F.xxhash64(F.lit(seed), "row_idx")
    picked = items.where(F.pmod(order, F.lit(one_in)) == 0).select("vector", order.alias("_h"))
    picked = picked.repartition(math.ceil(n_items / one_in / ROWS_PER_TASK), "_h").checkpoint()
    first = picked.groupBy("vector").agg(F.min("_h").alias("_h")).orderBy("_h").limit(cells).toArrow()["vector"].combine_chunks()
    centers = _unit_rows(first)
    for _ in range(steps):
        def add(batches: Iterator[pa.RecordBatch], centers=centers) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centers), centers.shape[1] + 1))
            for batch in batches:
                rows = _unit_rows(batch.column(0))
                np.add.at(sums, _nearest(rows, centers), np.column_stack([rows, np.ones(len(rows))]))
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

        sums = sum(np.frombuffer(row["sums"]) for row in picked.select("vector").mapInArrow(add, "sums binary").collect()).reshape(len(centers), -1)
        size = sums[:, -1:]
        moved = np.where(size > 0, sums[:, :-1] / np.maximum(size, 1), centers)
        if np.allclose(moved, centers, rtol=0, atol=1e-4):
            break
        centers = moved
    return centers


def best_cells(centers: np.ndarray, sizes: np.ndarray, pool: int, at_least: int):
    """A function of request vectors that tells which cells each one probes: the ``at_least`` most similar, and more until they hold ``pool`` rows."""
    lengths = np.linalg.norm(centers, axis=1)
    directions = centers / np.where(lengths > 0, lengths, 1)[:, None]

    def visited(asked: np.ndarray) -> np.ndarray:
        order = np.argsort(-(asked @ directions.T), axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        probed = np.zeros(order.shape, bool)
        np.put_along_axis(probed, order, (before < pool) | (np.arange(len(centers)) < at_least), axis=1)
        return probed
    return visited


def approx_top_n(items: DataFrame, queries: DataFrame, n: int = 200, pool_factor: int = 8, probe_share: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """``(query_id, row_idx, text_sim, cand_rank)`` from ``items(row_idx, vector)`` and ``queries(query_id, profile)``."""
    n_items = items.count()
    cells = max(1, int(round(math.sqrt(n_items))))
    centers = cell_centers(items, n_items, cells, seed) if n_items else np.zeros((1, 1))

    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_nearest(_unit_rows(vectors), centers), pa.int32())

    # The index is two arrays of about sqrt(N) entries, which every task gets.
    assigned = items.select("row_idx", "vector", F.arrow_udf(cell, "int")(F.col("vector")).alias("group"))
    sizes = np.zeros(len(centers), np.int64)
    for row in assigned.groupBy("group").count().collect():
        sizes[row["group"]] = row["count"]
    visited = best_cells(centers, sizes, min(n_items, pool_factor * n), math.ceil(probe_share * len(centers)))
    return blocked_top_n(assigned, queries, "dense_cosine", n, n_items=n_items, visited=visited)
