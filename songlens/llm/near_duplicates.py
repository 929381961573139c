"""Near-duplicate texts: consistent weighted sampling over TF-IDF shingles, banding, weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.llm.tables import join_hot, saved
from songlens.llm.text_arrays import LOWER, NOT_SPACE, find_words, hash_windows, hash_words, mix, utf8_runs

WIDTH = 5
IDF_BITS = 18
# How much more a shingle of one text weighs than one that every text holds.
IDF_SHARE = 0.25
BANDS, ROWS = 12, 4
# Texts that are 0.8 alike agree in 38 of the 48 samples, give or take 2.8; four times that below is out of the question.
LEAST_AGREEMENT = 27
# Texts under one key whose samples are compared in one piece of work.
PART = 2048
PART_SHINGLES = 1 << 21


def shingle_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted hashes of each text's shingles, and how often it holds them.

    A shingle is five words in lower case; a text of fewer words is one shingle,
    one without words has none.
    """
    for data, offsets in utf8_runs(texts):
        data = LOWER[data]
        start, end, text_of = find_words(data, offsets, NOT_SPACE)
        words = hash_words(data, start, end)
        windows = hash_windows(words, WIDTH)
        edges = np.searchsorted(text_of, np.arange(len(offsets)))
        for first, last in zip(edges[:-1], edges[1:]):
            if last - first >= WIDTH:
                yield np.unique(windows[first:last - WIDTH + 1], return_counts=True)
            else:
                yield np.unique(hash_windows(words[first:last], last - first) if last > first else words[:0], return_counts=True)


def shingle_idf(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The weight of shingles by their document frequency, by hash bucket, over all texts.

    It falls from 1 + IDF_SHARE for a shingle of one text to 1 for one in every
    text: what many texts share counts for less, but the shingles of a large group of near copies,
    which are all frequent, still outweigh the few that differ. The table has a
    fixed size; the rarest shingles level off at the usual load of a bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((1 << IDF_BITS) + 1, np.int64)
        for batch in batches:
            for shingles, _ in shingle_counts(batch.column(0)):
                held[shingles >> np.uint64(64 - IDF_BITS)] += 1
                held[-1] += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "n"])

    rows = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros((1 << IDF_BITS) + 1, np.int64)
    held[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return (1 + IDF_SHARE * np.log((2 + held[-1]) / (1 + held[:-1])) / np.log(2 + held[-1])).astype(np.float32)


def weights(shingles: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return counts * idf[shingles >> np.uint64(64 - IDF_BITS)]


def weighted_samples(shingles: np.ndarray, weight: np.ndarray, n: int = BANDS * ROWS, block: int = 2048) -> np.ndarray:
    """``n`` samples of a weighted set; two sets agree in each with the chance of their weighted Jaccard similarity.

    Improved consistent weighted sampling: every shingle draws two gamma
    variables and an offset from its own hash, and the least key wins.
    """
    seeds = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
    best, sample = np.full(n, np.inf, np.float32), np.zeros(n, np.uint64)
    for at in range(0, len(shingles), block):
        own = shingles[at:at + block]
        a = mix(own ^ seeds)
        b = mix(a + np.uint64(1))

        def uniform(bits: np.ndarray, shift: int, size: int = 24) -> np.ndarray:
            part = ((bits >> np.uint64(shift)) & np.uint64((1 << size) - 1)).astype(np.float32)
            return (part + np.float32(0.5)) * np.float32(2.0 ** -size)

        r = -np.log(uniform(a, 40) * uniform(a, 16))
        c = -np.log(uniform(b, 40) * uniform(b, 16))
        offset = uniform(b, 0, 16)
        step = np.floor(np.log(weight[at:at + block].astype(np.float32)) / r + offset)
        key = np.log(c) - r * (step - offset + 1)
        place = key.argmin(1)
        rows = np.arange(n)
        better = key[rows, place] < best
        best[better] = key[rows, place][better]
        sample[better] = mix(own[place] + step[rows, place].astype(np.int64).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))[better]
    return sample


def band_keys(samples: np.ndarray) -> np.ndarray:
    return hash_windows(samples, ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], idf: np.ndarray) -> float:
    """The weighted Jaccard similarity of two texts' shingle counts."""
    weight_a, weight_b = weights(*a, idf), weights(*b, idf)
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(weight_a[in_a], weight_b[in_b]).sum()
    return float(shared / (weight_a.sum() + weight_b.sum() - shared)) if len(in_a) else 0.0


def _star_pairs(keys: DataFrame, samples: DataFrame) -> DataFrame:
    """Pairs (a, b) of each id with the smallest id that shares a key, if their samples agree often enough."""
    heads = keys.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = keys.join(heads, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    pairs = pairs.join(samples.toDF("a", "sample_a"), "a").join(samples.toDF("b", "sample_b"), "b")
    equal = F.aggregate(F.zip_with("sample_a", "sample_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return saved(pairs.where(equal >= LEAST_AGREEMENT).select("a", "b"), "pairs")


def open_pairs(classes: np.ndarray, parts: np.ndarray, samples: np.ndarray, band: int) -> np.ndarray:
    """Which texts of a piece may be linked though their classes differ, and meet in no earlier band: a symmetric table.

    Of two parts, only pairs between them count.
    """
    agree, earlier = np.zeros((len(classes), len(classes)), np.uint8), np.zeros((len(classes), len(classes)), bool)
    for at in range(BANDS):
        whole = np.ones_like(earlier)
        for own in samples[:, at * ROWS:(at + 1) * ROWS].T:
            same = own[:, None] == own
            agree += same
            whole &= same
        if at < band:
            earlier |= whole
    found = (agree >= LEAST_AGREEMENT) & (classes[:, None] != classes) & ~earlier
    if parts[0] != parts.min() or parts[0] != parts.max():
        found &= parts[:, None] != parts
    return found


def links_within(found: np.ndarray, classes: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of texts, at least ``threshold`` alike, that join the classes of a piece; ``found`` tells which to compare.

    A text is compared with all others at once, and not with those it is joined to already.
    """
    joined, links = np.unique(classes, return_inverse=True)[1], []
    places = np.concatenate([s for s, _ in texts])
    weight = np.concatenate([weights(s, n, idf) for s, n in texts])
    edges = np.concatenate([[0], np.cumsum([len(s) for s, _ in texts])])
    terms, places = np.unique(places, return_inverse=True)
    total, own = np.add.reduceat(weight, edges[:-1]), np.zeros(len(terms), weight.dtype)
    # The text that may be linked to most others comes first: the original of many edited copies.
    for b in np.argsort(-found.sum(1), kind="stable"):
        if not (found[b] & (joined != joined[b])).any():
            continue
        at = slice(edges[b], edges[b + 1])
        own[places[at]] = weight[at]
        shared = np.add.reduceat(np.minimum(weight, own[places]), edges[:-1])
        own[places[at]] = 0
        for a in np.flatnonzero(found[b] & (shared >= threshold * (total + total[b] - shared))):
            if joined[a] != joined[b]:
                joined[joined == joined[a]] = joined[b]
                links.append((a, b))
    return links


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``piece``, the first column, by which the batches are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        piece = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(piece)]
        for first, last in zip(edges[:-1], edges[1:]):
            if held and last > first and held[0].column(0)[0].as_py() != piece[first]:
                yield pa.Table.from_batches(held)
                held = []
            if last > first:
                held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def _links_under_keys(originals: DataFrame, classes: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Links (a, b) that join the classes which meet under a key: all pairs of their texts are ruled out by their samples, or compared.

    Pairs stay inside the tasks that compare them: what leaves a task are the
    texts worth comparing, and then at most one link for each text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(idf)
    members = originals.select("id", "samples", "size", F.posexplode("bands").alias("band", "key")).join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    keys = members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                      F.greatest(F.ceil(F.count("*") / PART), F.ceil(F.sum("size") / PART_SHINGLES)).cast("int").alias("parts"))
    members = members.join(keys.where("low < high").select("key", "parts"), "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    # Large keys are dealt over pieces, one for each two parts.
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("piece"), "id", "class", "part", "band", "samples")

    def pairs_of(piece: pa.Table) -> np.ndarray:
        samples = piece["samples"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS * ROWS)
        return open_pairs(piece["class"].to_numpy(), piece["part"].to_numpy(), samples, piece["band"][0].as_py())

    def worth_comparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            yield from piece.filter(pa.array(pairs_of(piece).any(1))).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            counts = [c for chunk in piece["text"].chunks for c in shingle_counts(chunk)]
            # Rows that repeat an id may hold no words.
            piece, counts = piece.filter(pa.array([len(s) > 0 for s, _ in counts])), [c for c in counts if len(c[0])]
            links = links_within(pairs_of(piece), piece["class"].to_numpy(), counts, shared.value, threshold) if counts else []
            ids = piece["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[[a for a, _ in links]], pa.int64()), pa.array(ids[[b for _, b in links]], pa.int64())], ["a", "b"])

    found = saved(members.repartition("piece").sortWithinPartitions("piece").mapInArrow(worth_comparing, members.schema), "texts-to-compare")
    # Always a shuffled join: whether the ids would fit into a broadcast changes as the collection grows.
    rows = found.hint("merge").join(texts, "id").select(*found.columns, "text")
    return rows.repartition("piece").sortWithinPartitions("piece").mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``threshold`` alike.

    Each text b meets its texts a in up to 256 separate runs, which are read
    once, one text at a time, however many texts a there are.
    """
    shared = texts.sparkSession.sparkContext.broadcast(idf)
    pairs = pairs.select("a", "b", F.pmod(F.xxhash64("a"), F.lit(256)).alias("piece"))
    needed = saved(pairs.select(F.col("a").alias("id"), "b", "piece").union(pairs.select("b", "b", "piece").distinct()), "needed-texts")
    # Always a shuffled join: whether the ids would fit into a broadcast changes as the collection grows.
    rows = needed.hint("merge").join(texts, "id").repartition("b", "piece").sortWithinPartitions("b", "piece", F.col("id") != F.col("b")) \
        .select("id", "b", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple = ()
        for batch in batches:
            found = []
            for a, b, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_counts(batch.column(2))):
                if a == b:
                    current = counts
                elif similarity(counts, current, shared.value) >= threshold:
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int64()), pa.array([x for _, x in found], pa.int64())], ["a", "b"])

    return saved(rows.mapInArrow(compare, "a long, b long"), "verified-pairs")


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id (``a``, ``b``) is connected with, as (id, class).

    Large-star and small-star steps in turn: each moves links toward the smallest
    neighbour, until every id is linked to the smallest of its component only.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        edges = saved(edges, "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("class"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document: its key and ``class_id``, the smallest key of its group of near copies.

    Exact copies are grouped first and stand for one text. Texts that share a
    band are compared with the band's smallest key. Where a band then still holds
    several groups, all its texts are compared with those of other groups, but for
    pairs that their samples rule out.
    Groups are what such links connect. Texts without words, and rows without a
    key, stand alone; repeated rows with one key share a class.
    """
    idf = shingle_idf(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def sample(texts: pa.Array) -> pa.Array:
        sizes, found = [], []
        for shingles, counts in shingle_counts(texts):
            sizes.append(len(shingles))
            found.append(weighted_samples(shingles, weights(shingles, counts, shared.value)) if len(shingles) else None)
        return pa.StructArray.from_arrays([
            pa.array([None if x is None else band_keys(x).view(np.int64) for x in found], pa.list_(pa.int64())),
            pa.array([None if x is None else x.astype(np.uint8).view(np.int8) for x in found], pa.list_(pa.int8())), pa.array(sizes, pa.int64())],
            ["bands", "samples", "size"])

    sampled = docs.select(F.col(key).alias("id"), F.md5(text).alias("same"),
                          F.arrow_udf(sample, "bands array<long>, samples array<tinyint>, size long").asNondeterministic()(F.col(text)).alias("s"))
    sampled = saved(sampled.select("id", "same", "s.bands", "s.samples", "s.size"), "samples")
    keyed = sampled.where("bands IS NOT NULL AND id IS NOT NULL")
    originals = saved(keyed.groupBy("same").agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("samples").alias("samples"), F.first("size").alias("size")), "originals")
    samples = originals.groupBy("id").agg(F.first("samples").alias("samples"))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    bands = originals.select("id", F.explode("bands").alias("key"))
    classes = connected(_verified(_star_pairs(bands, samples), texts, idf, threshold))
    links = _links_under_keys(originals, classes, texts, idf, threshold)
    classes = connected(classes.toDF("a", "b").union(links))
    named = originals.join(classes, "id", "left").select("same", F.coalesce("class", "id").alias("class_id"))
    copies = join_hot(keyed.select("id", "same"), named, "same").select(F.col("id").alias(key), "class_id")
    return copies.union(sampled.where("bands IS NULL OR id IS NULL").select("id", F.col("id").alias("class_id")))
