"""Hard negatives: rows of other labels that an anchor finds almost as similar as its own, by Fagin's threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songlens.llm.tables import saved

BLOCK, ANCHORS = 8192, 2048  # rows and anchors that meet in one piece of work
BATCH = 256
# Larger components could make a score that no long holds.
LIMIT = 1 << 26


class SortedLists:
    """The rows of a block, and for each dimension the order of its values."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, 0)

    def search(self, anchors: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
        """Scores of anchors (rows) with all that can be among the first ``k`` of a window from ``low`` to ``high``; others may be missing (-1e400).

        Each list is read from the end that gives an anchor its highest products.
        What one anchor's access brings up is scored for all that still search.
        An unread row scores at most the sum of the products at the depth
        reached; an anchor stops when that is less than the kth score found in
        each of its windows, or than the window's lower end.
        """
        n = len(self.vectors)
        scores = np.full((len(anchors), n), -np.inf, anchors.dtype)
        unseen, active, depth, step = np.ones(n, bool), np.arange(len(anchors)), 0, 16
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        while len(active) and depth < n:
            upto = min(n, depth + step)
            read = np.concatenate([self.order[n - upto:n - depth, (up[active] > 0).any(0)].ravel(), self.order[depth:upto, (down[active] < 0).any(0)].ravel()])
            new = np.unique(read[unseen[read]])
            unseen[new] = False
            scores[np.ix_(active, new)] = anchors[active] @ self.vectors[new].T
            bound = up[active] @ self.values[n - upto] + down[active] @ self.values[upto - 1]
            depth, step = upto, 2 * step
            going = np.zeros(len(active), bool)
            for own_low, own_high in zip(low[active].T, high[active].T):
                open_ = (bound >= own_low) & ~going
                reached = open_ & (bound < own_high)
                if reached.any() and n > k:
                    at = active[reached]
                    inside = np.where(allowed[at] & (scores[at] >= own_low[reached, None]) & (scores[at] <= own_high[reached, None]), scores[at], -np.inf)
                    open_[reached] = np.partition(inside, n - k, 1)[:, n - k] <= bound[reached]
                going |= open_
            active = active[going]
        if len(active):  # anchors of zeros read no list, and score 0 with every row
            rest = np.flatnonzero(unseen)
            scores[np.ix_(active, rest)] = anchors[active] @ self.vectors[rest].T
        return scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows by score, then id, of each anchor's windows: (anchor_id, window, id, score, rank).

    ``rows`` has ``id``, ``label`` and integer ``vector``; ``anchors`` also the ends of its windows, ``low`` and ``high``.
    """
    anchors = saved(anchors, "anchors")  # which also tells their columns from those of the rows they come from
    blocks, groups = (max(1, -(-t.count() // size)) for t, size in ((rows, BLOCK), (anchors, ANCHORS)))

    def dealt(table: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        return table.withColumns({names[0]: F.pmod(F.xxhash64("id"), F.lit(own)), names[1]: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long")))})

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64) for _ in range(4)]
        if len(left) and len(right):
            ids, labels, vectors = right["id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"])
            anchor_ids, anchor_labels, own = left["id"].to_numpy(), left["label"].to_numpy(), _matrix(left["vector"])
            # Products are exact in doubles up to 2^53, else in Python's integers.
            size = 2 * vectors.shape[1] * float(np.abs(vectors).max(initial=0)) * float(np.abs(own).max(initial=0))
            kind = np.float64 if size < 2 ** 53 else object
            lists = SortedLists(vectors.astype(kind))
            windows = [(i, w, low, high) for i, (lows, highs) in enumerate(zip(left["low"].to_pylist(), left["high"].to_pylist())) for w, (low, high) in enumerate(zip(lows, highs))]
            width = max((w for _, w, _, _ in windows), default=-1) + 1
            # Absent windows end before they begin.
            ends = np.full((2, len(left), width), np.inf)
            ends[1] = -np.inf
            for i, w, low, high in windows:
                ends[:, i, w] = -np.inf if low is None else low, np.inf if high is None else high
            for first in range(0, len(left), BATCH):
                part = slice(first, first + BATCH)
                allowed = ((anchor_labels[part, None] == labels) == same_label) & (anchor_ids[part, None] != ids)
                scores = lists.search(own[part].astype(kind), allowed, *ends[:, part], k)
                for i, w in zip(*np.nonzero(ends[0, part] <= ends[1, part])):
                    low, high = ends[:, first + i, w]
                    at = np.flatnonzero(allowed[i] & (scores[i] >= low) & (scores[i] <= high) & (scores[i] > -np.inf))
                    at = at[np.lexsort((ids[at], -scores[i][at]))[:k]]
                    found = [np.concatenate(x) for x in zip(found, (np.full(len(at), anchor_ids[first + i]), np.full(len(at), w), ids[at], scores[i][at].astype(np.int64)))]
        return pa.table(found, ["anchor_id", "window", "id", "score"])

    left, right = dealt(anchors, groups, blocks, ("group", "block")), dealt(rows, blocks, groups, ("block", "group"))
    found = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(search, "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-scores")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has ``id``, ``label`` and ``vector``; ``anchors`` tells which of
    them are anchors. Components count as floor(``scale`` x) and a score is the
    inner product. Positives are the ``n_positives`` best other rows of the
    anchor's label; their negatives are the ``n_negatives`` best rows of other
    labels that score at least ``least_percent`` of the positive, and no more
    than it. Equal scores go by id. All blocks of rows are searched.

    Rows without an id, label or vector, or with a component that is null, not
    finite or beyond 2^26 after scaling take no part; of rows that repeat an id
    the one with the least label and vector counts. Missing components of
    shorter vectors are 0. An empty table gives no rows.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False)))
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector", anchors.alias("anchor")) \
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(fits)
    rows = saved(rows.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"), "anchor")).alias("row")).select("id", "row.*"), "vectors")
    size = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    rows = rows.withColumn("vector", padded)
    own, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    everything = F.array(F.lit(None).cast("long"))
    positives = _best(own.withColumns({"low": everything, "high": everything}), rows, True, n_positives)
    # The least whole number that is at least the given part of the positive's score.
    least = F.ceil(F.col("score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    windows = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", least.alias("low"), F.col("score").alias("high")))).alias("w"))
    bounded = own.join(windows, own["id"] == windows["anchor_id"]).select("id", "label", "vector", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    negatives = _best(bounded, rows, False, n_negatives)
    return negatives.select("anchor_id", (F.col("window") + 1).cast("int").alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")) \
        .join(positives.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "place"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
