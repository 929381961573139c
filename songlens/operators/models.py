"""Learned models: word vectors, audio clusters, isolation-forest outlier scores, PCA maps.

Only bounded model state reaches the driver: the word vectors, MLlib's k-means
models, and the isolation forest (200 trees of at most 511 nodes each). Fitting
data never passes through the driver: trees are grown on the executors from a
bounded hash sample, and every row is scored in Arrow batches on the executors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.config import WORD_VECTOR_DIM
from songlens.functions.text import space_tokens
from songlens.functions.vectors import zeros
from songlens.operators.text_encoder import add_rows

# -- word vectors --------------------------------------------------------------

WORDS_AT_ONCE = 1 << 15  # whose vectors a task holds while it adds them up
WORDS_PAIRED_AT_ONCE = 1 << 20
CELLS_AT_ONCE = 1 << 22  # pairs of a word and a context that a task compares at once


def _count_pairs(words: pa.Array, window: int):
    """Weighs each pair of known words that stand near each other: ``window`` for neighbours, one less for each word between."""
    def count(batches):
        for batch in batches:
            tokens = batch.column(0)
            text = np.repeat(np.arange(len(tokens)), np.diff(tokens.offsets.to_numpy()))
            ids = pc.index_in(tokens.flatten(), value_set=words)
            known = pc.is_valid(ids).to_numpy(zero_copy_only=False)
            ids, text = ids.drop_null().to_numpy().astype(np.int64), text[known]
            for first in range(0, len(ids), WORDS_PAIRED_AT_ONCE):
                found = []
                for distance in range(1, window + 1):
                    right = slice(first + distance, first + distance + WORDS_PAIRED_AT_ONCE)
                    left = slice(first, first + len(ids[right]))
                    same = text[left] == text[right]
                    one, other = ids[left][same], ids[right][same]
                    found.append((np.minimum(one, other) * len(words) + np.maximum(one, other)) * window + distance - 1)
                found, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found // window), pa.array(times * (window - found % window))], ["pair", "weight"])
    return count


def _fit_side(own: np.ndarray, other: np.ndarray, own_share: np.ndarray, other_share: np.ndarray):
    """Moves each word's vector towards the lowest skip-gram loss, while those of the other side stay.

    The direction is the gradient over the mean curvature. The logistic function
    bends by a quarter at most, which gives a length that never raises the loss.
    """
    bend = np.linalg.inv(other.T @ (other * (other_share / other_share.sum())[:, None]) + 1e-6 * np.eye(other.shape[1], dtype=np.float32))

    def fit(batches):
        for batch in batches:
            step = max(1, CELLS_AT_ONCE // len(other))
            for part in (batch.slice(first, step) for first in range(0, batch.num_rows, step)):
                words, near = part.column(0).to_numpy(), part.column(1)
                seen = np.zeros((len(words), len(other)), np.float32)
                rows = np.repeat(np.arange(len(words)), np.diff(near.offsets.to_numpy()))
                seen[rows, near.flatten().to_numpy()] = part.column(2).flatten().to_numpy()
                both, vectors = seen + np.outer(own_share[words], other_share), own[words]
                for _ in range(2):
                    slope = (seen - both / (1 + np.exp(-np.clip(vectors @ other.T, -30, 30)))) @ other
                    move = slope @ bend
                    curve = (both * np.square(move @ other.T)).sum(axis=1) / 4
                    vectors = vectors + move * np.divide((slope * move).sum(axis=1), curve, out=np.zeros_like(curve), where=curve > 0)[:, None]
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array([v.tobytes() for v in vectors.astype(np.float32)], pa.binary())], ["word", "vector"])
    return fit


def word_vectors_fit(clean: DataFrame, dim: int = WORD_VECTOR_DIM, window: int = 5, min_count: int = 2,
                     seed: int = 42, rounds: int = 8, negatives: int = 5) -> DataFrame:
    """Skip-gram word vectors of the cleaned lyrics: ``(word, count, vector)``.

    Sentences are the rows' cleaned lyrics split on spaces. ``count`` is the
    exact total occurrence count; the vocabulary is every word seen at least
    ``min_count`` times.

    The loss of skip-gram with negative sampling depends on the text only through
    how often two words stand near each other. So pairs are counted once, in one
    pass over the lyrics, and each round of training takes as long as the
    vocabulary asks, however many lyrics there are. All words count as negative
    samples, each by its expected number of draws.
    """
    spark = clean.sparkSession
    sentences = clean.select(space_tokens(F.col("lyrics_clean")).alias("tokens")).where("tokens IS NOT NULL")
    counts = (sentences.select(F.explode("tokens").alias("word")).where("word IS NOT NULL").groupBy("word")
              .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count))
    known = counts.orderBy("word").toArrow().combine_chunks()
    words, n = known["word"].combine_chunks() if len(known) else pa.array([], pa.string()), len(known)
    vectors = np.random.default_rng(seed).uniform(-0.5, 0.5, (n, dim)).astype(np.float32)
    if n:
        pairs = (sentences.mapInArrow(_count_pairs(words, window), "pair long, weight long").groupBy("pair").agg(F.sum("weight").alias("weight"))
                 .select(F.expr(f"pair div {n}").cast("int").alias("a"), (F.col("pair") % n).cast("int").alias("b"), (F.col("weight") / window).cast("float").alias("weight")))
        one, other = (F.struct(F.col(x).alias("word"), F.col(y).alias("near"), "weight") for x, y in ("ab", "ba"))
        twice = F.struct(F.col("a").alias("word"), F.col("b").alias("near"), (2 * F.col("weight")).cast("float").alias("weight"))
        near = (pairs.select(F.inline(F.when(F.col("a") == F.col("b"), F.array(twice)).otherwise(F.array(one, other))))
                .groupBy("word").agg(F.collect_list("near").alias("near"), F.collect_list("weight").alias("weight")).checkpoint())
        total = np.zeros(n, np.float32)
        for row in near.select("word", F.aggregate("weight", F.lit(0.0), lambda acc, x: acc + x).alias("total")).collect():
            total[row["word"]] = row["total"]
        share = total ** 0.75 / max((total ** 0.75).sum(), 1)
        contexts = np.zeros_like(vectors)

        def improve(own, other, own_share, other_share):
            out = own.copy()
            for row in near.mapInArrow(_fit_side(own, other, own_share, other_share), "word int, vector binary").collect():
                out[row["word"]] = np.frombuffer(row["vector"], np.float32)
            return out

        for _ in range(rounds if total.any() else 0):
            contexts = improve(contexts, vectors, share, negatives * total)
            vectors = improve(vectors, contexts, negatives * total, share)
    lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * dim, vectors.ravel())
    return spark.createDataFrame(pa.table({"word": words, "count": known["count"], "vector": lists}), "word string, count long, vector array<float>")


def _sum_vectors(rows: pa.Table, words: pa.Table) -> pa.Table:
    """For each row key, how many of its words are known and the sum of their vectors; ``words`` holds each word once."""
    at = pc.index_in(rows["word"], value_set=words["word"].combine_chunks())
    known = rows.filter(pc.is_valid(at))
    keys = known["key"].combine_chunks().dictionary_encode()
    row, at = keys.indices.to_numpy(), at.drop_null().to_numpy()
    vectors = words["vector"].combine_chunks().flatten().to_numpy()
    vectors = vectors.reshape(len(words), len(vectors) // max(1, len(words)))
    total = np.zeros((len(keys.dictionary), vectors.shape[1]))
    for first in range(0, len(row), WORDS_AT_ONCE):
        own = slice(first, first + WORDS_AT_ONCE)
        add_rows(total, row[own], vectors[at[own]].astype(np.float64))
    sums = pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * total.shape[1], total.ravel())
    return pa.table({"key": keys.dictionary, "n": np.bincount(row, minlength=len(total)), "sums": sums})


def _mean_vectors(known: Broadcast, dim: int):
    def mean(batches):
        for batch in batches:
            lists = batch.column(1)
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy())
            found = _sum_vectors(pa.table({"key": row, "word": lists.flatten()}), known.value)
            n, vectors = np.zeros(len(lists), np.int32), np.zeros((len(lists), dim))
            if len(found):
                own = found["key"].to_numpy()
                n[own] = found["n"].to_numpy()
                vectors[own] = found["sums"].combine_chunks().flatten().to_numpy().reshape(-1, dim) / n[own, None]
            means = pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * dim, vectors.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), means], [batch.schema.names[0], "n_known", "vector"])
    return mean


def doc_word_vectors(clean: DataFrame, word_vectors: DataFrame, dim: int = WORD_VECTOR_DIM, key: str = "row_idx",
                     text_col: str = "lyrics_clean", words_per_block: int = 50_000, tokens_per_chunk: int = 2_000_000) -> DataFrame:
    """Mean word vector of each row's words (repeats counted, unknown words left out).

    A vocabulary of one block goes to every task, and rows stay where they are.
    With a larger one, rows are dealt over chunks of about ``tokens_per_chunk`` words and the
    vocabulary over blocks; each task multiplies one chunk's words by one block's
    vectors. So a vector moves once per chunk, not once per row that has its word.
    """
    words = F.filter(space_tokens(F.col(text_col)), lambda w: w.isNotNull())
    kind = clean.schema[key].dataType.simpleString()
    blocks = math.ceil((word_vectors.count() or 1) / words_per_block)
    if blocks == 1:
        known = clean.sparkSession.sparkContext.broadcast(word_vectors.select("word", "vector").toArrow())
        return clean.select(key, words.alias("words")).mapInArrow(_mean_vectors(known, dim), f"`{key}` {kind}, n_known int, vector array<double>")
    tokens = clean.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), words.alias("words"))
    chunks = math.ceil((tokens.agg(F.sum(F.size("words"))).first()[0] or 1) / tokens_per_chunk)
    block = F.pmod(F.xxhash64("word"), F.lit(blocks)).alias("block")
    dealt = tokens.select("key", F.pmod(F.xxhash64("key"), F.lit(chunks)).alias("chunk"), F.explode("words").alias("word")).select("*", block)
    vectors = word_vectors.select("word", "vector", block, F.expr(f"explode(sequence(0L, {chunks - 1}L))").alias("chunk"))
    parts = (dealt.groupBy("chunk", "block").cogroup(vectors.groupBy("chunk", "block"))
             .applyInArrow(_sum_vectors, f"key {kind}, n long, sums array<double>"))
    add = F.aggregate(F.array_sort(F.collect_list("sums")), zeros(dim), lambda acc, part: F.zip_with(acc, part, lambda a, x: a + x))
    summed = parts.groupBy(F.col("key").alias(key)).agg(F.sum("n").alias("n_known"), add.alias("_sum"))
    rows = clean.select(key).join(summed, key, "left")
    n = F.coalesce(F.col("n_known"), F.lit(0))
    mean = F.when(n > 0, F.transform("_sum", lambda x: x / n)).otherwise(zeros(dim))
    return rows.select(key, n.cast("int").alias("n_known"), mean.alias("vector"))


# -- audio clusters -------------------------------------------------------------


def _pack_points(batches):
    """Each batch's vectors as one block of numbers, with a 1 after each vector that counts it."""
    for batch in batches:
        if batch.num_rows:
            points = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array([np.column_stack([points, np.ones(len(points))]).tobytes()], pa.binary())], ["points"])


def _sum_clusters(starts: dict[int, np.ndarray]):
    """For each start's centers, the sum and number of the points nearest to each; the last row holds their squared distances, less the points' squared lengths."""
    factors = {start: np.column_stack([-2 * centers, np.square(centers).sum(axis=1)]) for start, centers in starts.items()}

    def add(batches):
        sums = {start: np.zeros((len(own) + 1, own.shape[1])) for start, own in factors.items()}
        for block in (block for batch in batches for block in batch.column(0)):
            for start, factor in factors.items():
                points = np.frombuffer(block.as_buffer()).reshape(-1, factor.shape[1])
                apart = factor @ points.T
                least = apart.min(axis=0)
                own = apart == least
                if np.count_nonzero(own) > len(points):  # of equally near centers, the first
                    own = apart.argmin(axis=0) == np.arange(len(factor))[:, None]
                sums[start][:-1] += own.astype(np.float64) @ points
                sums[start][-1, 0] += least.sum()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["start", "sums"])
    return add


def audio_clusters(audio: DataFrame, k: int = 20, starts: int = 10, seed: int = 42,
                   max_iter: int = 300) -> tuple[DataFrame, list]:
    """k-means on the z-scored audio vectors, best of ``starts`` seeded runs by within-cluster cost.

    MLlib's k-means|| picks each run's first centers. One pass over the points then
    moves the centers of all runs that still change, until none moves. Returns
    ``(row_idx, cluster)`` and the chosen centers.
    """
    from concurrent.futures import ThreadPoolExecutor

    vectors = audio.select(array_to_vector("audio").alias("features")).cache()

    def first_centers(i):
        model = KMeans(k=k, seed=seed + i, maxIter=0, featuresCol="features").fit(vectors)
        return np.array(model.clusterCenters())

    # The starts are independent; they run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=starts) as pool:
        centers = dict(enumerate(pool.map(first_centers, range(starts))))
    vectors.unpersist()
    points = audio.select("audio").mapInArrow(_pack_points, "points binary").cache()
    moving, costs = dict(centers), {}
    for _ in range(max_iter):
        sums = {start: np.zeros((len(own) + 1, own.shape[1] + 1)) for start, own in moving.items()}
        for row in points.mapInArrow(_sum_clusters(moving), "start int, sums binary").collect():
            sums[row["start"]] += np.frombuffer(row["sums"]).reshape(sums[row["start"]].shape)
        for start, total in sums.items():
            old, size, costs[start] = centers[start], total[:-1, -1:], total[-1, 0]
            centers[start] = np.divide(total[:-1, :-1], size, out=old.copy(), where=size > 0)
            moving[start] = centers[start]
            if np.linalg.norm(centers[start] - old, axis=1).max() <= 1e-9:
                del moving[start]
        if not moving:
            break
    points.unpersist()
    best = centers[min(costs, key=lambda start: (costs[start], start))]

    def nearest(rows: pa.Array) -> pa.Array:
        own = rows.flatten().to_numpy().reshape(-1, best.shape[1])
        return pa.array(np.argmin([np.square(own - center).sum(axis=1) for center in best], axis=0), pa.int32())

    return audio.select("row_idx", F.arrow_udf(nearest, "int")(F.col("audio")).alias("cluster")), best.tolist()


# -- isolation forest -------------------------------------------------------------

EULER_GAMMA = 0.5772156649
HASH_RANGE = 1 << 40


def average_path(n):
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(points: np.ndarray, depth_limit: int, rng: np.random.Generator) -> np.ndarray:
    """One isolation tree as rows (feature, threshold, left, right, size, depth); leaves have feature -1."""
    nodes = []

    def grow(idx, depth):
        node = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx), depth])
        if depth >= depth_limit or len(idx) <= 1:
            return node
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            return node
        q = int(rng.choice(usable))
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < p
        nodes[node][0], nodes[node][1] = q, p
        nodes[node][2] = grow(idx[go_left], depth + 1)
        nodes[node][3] = grow(idx[~go_left], depth + 1)
        return node

    grow(np.arange(len(points)), 0)
    return np.asarray(nodes, dtype=np.float64)


def path_lengths(tree: np.ndarray, points: np.ndarray) -> np.ndarray:
    node = np.zeros(len(points), dtype=np.int64)
    feature = tree[:, 0].astype(np.int64)
    while True:
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            break
        rows = np.nonzero(inner)[0]
        go_left = points[rows, f[rows]] < tree[node[rows], 1]
        node[rows] = np.where(go_left, tree[node[rows], 2], tree[node[rows], 3]).astype(np.int64)
    return tree[node, 5] + average_path(tree[node, 4])


def exact_quantile(df: DataFrame, column: str, share: float, n: int, accuracy: int = 100_000) -> float:
    """The quantile of ``n`` non-null values with linear interpolation.

    A sketch gives a value surely below it; only the few values from there on are ordered.
    """
    if not n:
        return 0.0
    place = share * (n - 1)
    below = df.agg(F.percentile_approx(column, max(0.0, share - 2 / accuracy), accuracy)).first()[0]
    skipped = df.where(F.col(column) < below).count()
    first = math.floor(place)
    if skipped > first:
        below, skipped = float("-inf"), 0
    pair = [row[0] for row in df.where(F.col(column) >= below).select(column).orderBy(column).offset(first - skipped).limit(2).collect()]
    return pair[0] + (place - first) * (pair[-1] - pair[0])


def isolation_forest(audio: DataFrame, trees: int = 200, max_samples: int = 256, contamination: float = 0.02,
                     seed: int = 42) -> DataFrame:
    """``(row_idx, outlier_score, outlier_flag)``: isolation-forest scores, the lowest 2% flagged -1.

    Each tree takes the ``m = min(256, N)`` rows that come first in its own hash
    order. Rows go only to trees in which their hash is low enough to be among
    them, so every row can be drawn and about ``4 x m`` rows move for each tree.
    Trees grow in parallel, one group per tree; the forest is broadcast and rows
    are scored in Arrow batches. ``outlier_score`` is the raw score minus its
    ``contamination`` quantile over all rows, with linear interpolation.
    """
    spark = audio.sparkSession
    n = audio.count()
    m = min(max_samples, n)
    depth_limit = int(math.ceil(math.log2(m))) if m > 1 else 0
    limit = min(HASH_RANGE, int(HASH_RANGE * 4.0 * max_samples / max(n, 1)))
    order = lambda tree: F.pmod(F.xxhash64(F.lit(seed + 1), tree, F.col("row_idx")), F.lit(HASH_RANGE))
    low = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: order(tree) < limit)
    per_tree = audio.select("row_idx", "audio", F.explode(low).alias("tree")).withColumn("_h", order(F.col("tree")))
    w = Window.partitionBy("tree").orderBy("_h", "row_idx")
    chosen = per_tree.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        pts = np.vstack([np.asarray(a, dtype=np.float64) for a in pdf.sort_values("_r")["audio"]])
        rng = np.random.default_rng([seed, tree_id])
        t = grow_tree(pts, depth_limit, rng)
        return pd.DataFrame({"tree": tree_id, "node": np.arange(len(t)), "feature": t[:, 0].astype(np.int64),
                             "threshold": t[:, 1], "left": t[:, 2].astype(np.int64), "right": t[:, 3].astype(np.int64),
                             "size": t[:, 4].astype(np.int64), "depth": t[:, 5].astype(np.int64)})

    schema = "tree int, node long, feature long, threshold double, left long, right long, size long, depth long"
    nodes = chosen.groupBy("tree").applyInPandas(build, schema).toPandas()
    forest = [g.sort_values("node")[["feature", "threshold", "left", "right", "size", "depth"]].to_numpy(np.float64)
              for _, g in nodes.groupby("tree")]
    shared = spark.sparkContext.broadcast(forest)
    scale = float(average_path(np.array([m]))[0]) or 1.0

    def score(batches):
        trees_ = shared.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            pts = np.vstack([np.asarray(a, dtype=np.float64) for a in pdf["audio"]])
            mean_path = np.mean([path_lengths(t, pts) for t in trees_], axis=0)
            yield pd.DataFrame({"row_idx": pdf["row_idx"].to_numpy(), "raw": -np.power(2.0, -mean_path / scale)})

    raw = audio.select("row_idx", "audio").mapInPandas(score, "row_idx long, raw double")
    raw = raw.checkpoint()
    cut = exact_quantile(raw, "raw", contamination, n)
    shifted = raw.withColumn("outlier_score", F.col("raw") - F.lit(cut))
    return shifted.select("row_idx", "outlier_score",
                          F.when(F.col("outlier_score") < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int")
                          .alias("outlier_flag"))


# -- PCA maps -----------------------------------------------------------------------


def _pca_2d(points: np.ndarray) -> np.ndarray:
    """Coordinates of mean-centered points on the first two principal directions.

    Each direction's sign makes its largest-magnitude loading positive (ties to
    the lower index); directions with no variance give 0.
    """
    n = len(points)
    out = np.zeros((n, 2))
    if n == 0:
        return out
    centered = points - points.mean(axis=0)
    cov = centered.T @ centered
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    scale = max(float(np.abs(vals).max()), 1.0)
    for j in range(2):
        if j >= len(order) or vals[order[j]] <= 1e-12 * scale:
            continue
        v = vecs[:, order[j]]
        top = int(np.argmax(np.abs(v)))
        if v[top] < 0:
            v = -v
        out[:, j] = centered @ v
    return out


def pca_projection(points: DataFrame) -> DataFrame:
    """Per request, ``(query_id, pt, label, row_idx, x, y)`` from ``(query_id, pt, label, row_idx, embedding)``.

    A request's points are its own result and seed rows, a small bounded group.
    """
    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pt")
        pts = np.vstack([np.asarray(e, dtype=np.float64) for e in pdf["embedding"]])
        xy = _pca_2d(pts)
        return pd.DataFrame({"query_id": pdf["query_id"].to_numpy(), "pt": pdf["pt"].to_numpy(),
                             "label": pdf["label"].to_numpy(), "row_idx": pdf["row_idx"].to_numpy(),
                             "x": xy[:, 0], "y": xy[:, 1]})

    return points.groupBy("query_id").applyInPandas(
        project, "query_id string, pt int, label string, row_idx long, x double, y double")
