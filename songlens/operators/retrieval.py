"""Exact top-N similarity search for whole tables of requests.

Every model keeps the N catalog rows most like each request profile (ties by
``row_idx``). Dense models compare every row by block products, and in full those
near the N best; sparse ones do the same by block products of common terms and
lists of the rows with each rare one (:mod:`songlens.operators.term_index`). Rather than materializing request x
row pairs, the search is blocked: catalog rows are hashed into chunks of bounded
size, requests into blocks of bounded size, and each (chunk, block) cell is
scored in vectorized NumPy steps inside ``cogroup().applyInPandas``, which
emits only that cell's N best rows per request. A final ranking window over
``query_id`` with a literal bound (planned as a partial per-partition limit
before the shuffle) merges the cells. Work per task is bounded by the chunk
and block sizes whatever the catalog and request counts.

Similarities are ranked on values rounded to 12 decimals so that rows with
identical vectors tie exactly whatever the floating-point evaluation order;
the reported similarity is the unrounded value.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.operators.best_scores import possible_best
from songlens.operators.term_index import CosineIndex, JaccardIndex, unit

TOP_N = 200
ITEMS_PER_CHUNK = 20_000
QUERIES_PER_BLOCK = 4096
DENSE_ITEMS_PER_CHUNK = 100_000
DENSE_QUERIES_PER_BLOCK = 16_384
QUERIES_PER_TILE = 64  # requests of a block that are scored at once
KINDS = ("dense_cosine", "dense_euclidean", "unit_euclidean", "sparse_cosine", "jaccard")

CANDIDATE_SCHEMA = "query_id string, row_idx long, text_sim double, _key double"


def _top_rows(found, n):
    """The n best rows of each (request id, row ids, similarities), by rounded similarity, ties by row id."""
    out = [(np.zeros(0, object), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
    for query_id, row_ids, sims in found:
        keys = np.round(sims, 12)
        take = min(n, len(keys))
        idx = np.arange(len(keys))
        if take < len(keys):
            idx = np.nonzero(keys >= np.partition(keys, len(keys) - take)[len(keys) - take])[0]
        order = idx[np.lexsort((row_ids[idx], -keys[idx]))][:take]
        out.append((np.full(take, query_id, dtype=object), row_ids[order], sims[order], keys[order]))
    return pd.DataFrame(dict(zip(("query_id", "row_idx", "text_sim", "_key"), map(np.concatenate, zip(*out)))))


def _stack(series, width=None):
    if len(series) == 0:
        return np.zeros((0, width or 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


def _cosines(profile, vectors):
    lengths = np.linalg.norm(vectors, axis=1) * np.linalg.norm(profile)
    return np.divide(vectors @ profile, lengths, out=np.zeros(len(vectors)), where=lengths > 0)


def _euclidean_similarity(profile, vectors):
    diff = vectors - profile
    return 1.0 / (1.0 + np.sqrt(np.einsum("ij,ij->i", diff, diff)))


def _group_scores(asked, scaled, groups, visited):
    """Products of requests with the rows of the groups that they visit, and minus infinity elsewhere; rows are sorted by group."""
    scores = np.full((len(asked), scaled.shape[1]), -np.inf, np.float32)
    visits = visited(asked)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    for first, last in zip(starts, np.append(starts[1:], len(groups))):
        own = np.flatnonzero(visits[:, groups[first]])
        if len(own):
            scores[own, first:last] = asked[own] @ scaled[:, first:last]
    return scores


def _dense_search(kind, items, queries, n, visited=None):
    """Each request's similarities with the rows of the cell that can be among its n best.

    Single-precision products of whole blocks leave out the other rows; the similarities are exact.
    """
    vectors, row_ids = _stack(items["vector"]), items["row_idx"].to_numpy(dtype=np.int64)
    # Rows without a vector are all equally similar to a request, so that only the first n of them count.
    zero = np.flatnonzero(~vectors.any(axis=1))
    keep = np.delete(np.arange(len(vectors)), zero[np.argsort(row_ids[zero])][n:])
    if visited:
        groups = items["group"].to_numpy()
        keep = keep[np.argsort(groups[keep], kind="stable")]
        groups = groups[keep]
    vectors, row_ids = vectors[keep], row_ids[keep]
    profiles, ids = _stack(queries["profile"]), queries["query_id"].to_numpy()
    error = (vectors.shape[1] + 8) * 2.0 ** -22  # of products of vectors of length 1
    lengths, sizes = np.linalg.norm(vectors, axis=1), np.linalg.norm(profiles, axis=1)
    if kind == "dense_cosine":
        scaled, asked = vectors / np.where(lengths > 0, lengths, 1)[:, None], profiles / np.where(sizes > 0, sizes, 1)[:, None]
        halves = np.zeros(len(vectors))
    else:
        # Nearer rows have a higher product less half their squared length.
        longest = max(lengths.max(), sizes.max()) or 1.0
        scaled, asked, halves = vectors / longest, profiles / longest, np.square(lengths / longest) / 2
        error += 1e-12 * (1 + 2 * longest) ** 2 / longest  # similarities that are equal once rounded
        if kind == "unit_euclidean":
            halves[lengths == 0] = 2  # below all others
    scaled, asked, halves = scaled.T.astype(np.float32), asked.astype(np.float32), halves.astype(np.float32)
    for at in range(0, len(queries), QUERIES_PER_TILE):
        own = slice(at, at + QUERIES_PER_TILE)
        scores = _group_scores(asked[own], scaled, groups, visited) if visited else asked[own] @ scaled
        scores -= halves
        if kind == "unit_euclidean":  # at unit length, a zero vector stands for a missing one
            scores[sizes[own] == 0] = 0
        for query_id, profile, rows in zip(ids[own], profiles[own], possible_best(scores, n, error)):
            near = vectors[rows]
            if kind == "dense_cosine":
                sims = _cosines(profile, near)
            else:
                sims = _euclidean_similarity(profile, near)
                if kind == "unit_euclidean":
                    sims = sims * (near.any(axis=1) & profile.any())
            yield query_id, row_ids[rows], sims


def _sparse_search(kind, items, queries, n):
    """Each request's similarities with the rows of the cell that can be among its n best."""
    items = items.sort_values("row_idx")  # of rows that are like nothing, the index gives the first ones
    row_ids = items["row_idx"].to_numpy(dtype=np.int64)
    if kind == "jaccard":
        index = JaccardIndex(list(items["tokens"]))
        requests = ((terms, np.ones(len(terms))) for terms in queries["tokens"])
    else:
        index = CosineIndex(list(items["term_ids"]), list(items["values"]))
        requests = ((terms, unit(values)) for terms, values in zip(queries["term_ids"], queries["values"]))
    for query_id, (rows, sims) in zip(queries["query_id"], index.nearest_of_each(requests, n)):
        yield query_id, row_ids[rows], sims


def _cell_function(kind, n, visited=None):
    if kind not in KINDS:
        raise ValueError(f"unknown similarity kind {kind!r}")

    def score(items: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(items) or not len(queries):
            return _top_rows([], n)
        return _top_rows(_dense_search(kind, items, queries, n, visited) if "vector" in items else _sparse_search(kind, items, queries, n), n)
    return score


def cell_grid(n_items: int, n_queries: int, cores: int, items_per_chunk: int = ITEMS_PER_CHUNK,
              queries_per_block: int = QUERIES_PER_BLOCK) -> tuple[int, int]:
    """(chunks of rows, blocks of requests): each row is copied once per block, each request once per chunk.

    There are enough chunks for every core to score a cell, and none above the size bound.
    """
    blocks = max(1, math.ceil(n_queries / queries_per_block))
    return max(1, math.ceil(n_items / items_per_chunk), min(cores // blocks, math.ceil(n_items / 512))), blocks


def blocked_top_n(items: DataFrame, queries: DataFrame, kind: str, n: int = TOP_N,
                  items_per_chunk: int | None = None, queries_per_block: int | None = None,
                  n_items: int | None = None, visited: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``(query_id, row_idx, text_sim, cand_rank)``: the min(n, N) best rows per request.

    ``items`` carries ``row_idx`` plus the model's row columns, ``queries``
    ``query_id`` plus the request columns (``vector`` and ``profile``, ``term_ids`` and ``values``, or ``tokens``). Every
    catalog row must be present in ``items``, with an empty or zero vector when
    it has no features, so that zero-similarity rows can still be candidates.

    A search by cosine can leave out rows: ``visited`` tells for an array of request
    vectors of length 1 which numbers in the rows' ``group`` column each one compares.
    """
    n_items = items.count() if n_items is None else n_items
    dense = "vector" in items.columns  # of few numbers a row, so that larger cells fit and fewer rows leave them
    items_per_chunk = items_per_chunk or (DENSE_ITEMS_PER_CHUNK if dense else ITEMS_PER_CHUNK)
    queries_per_block = queries_per_block or (DENSE_QUERIES_PER_BLOCK if dense else QUERIES_PER_BLOCK)
    chunks, blocks = cell_grid(n_items, queries.count(), items.sparkSession.sparkContext.defaultParallelism, items_per_chunk, queries_per_block)

    def spread(df, hash_col, own, other, count_other):
        df = df.withColumn(own, F.pmod(F.xxhash64(hash_col), F.lit(count_other[0])).cast("int"))
        if count_other[1] > 1:
            return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(count_other[1] - 1))))
        return df.withColumn(other, F.lit(0))

    it = spread(items, "row_idx", "_chunk", "_block", (chunks, blocks))
    # Cells are shuffled by (chunk, block); requests are replicated once per chunk
    # and catalog rows once per block, never per pair.
    qs = spread(queries, "query_id", "_block", "_chunk", (blocks, chunks))
    cells = (it.groupBy("_chunk", "_block").cogroup(qs.groupBy("_chunk", "_block"))
             .applyInPandas(_cell_function(kind, n, visited), CANDIDATE_SCHEMA))
    w = Window.partitionBy("query_id").orderBy(F.col("_key").desc(), F.col("row_idx").asc())
    return (cells.withColumn("cand_rank", F.row_number().over(w))
            .where(F.col("cand_rank") <= n)
            .select("query_id", "row_idx", "text_sim", F.col("cand_rank").cast("int")))
