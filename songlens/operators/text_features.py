"""Lyric features of the clean catalog: token sets, n-gram vocabulary, count and TF-IDF postings.

Sparse vectors are kept as one row per catalog row, with lists of term ids and
values, or as postings tables ``(row_idx, term_id, value)``. Both are made where
the text is, without a shuffle: a row's counts and its length need only its own
terms. The vocabulary is capped at ``max_features`` terms, so every task can hold it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.functions.text import ngram_tokens, space_tokens

MAX_FEATURES = 50_000
MIN_DF = 2


def token_sets(clean: DataFrame, text_col: str = "lyrics_clean", key: str = "row_idx") -> DataFrame:
    """Distinct space-separated words of each row, sorted by code point, with the set size."""
    tokens = F.array_sort(F.array_distinct(space_tokens(F.col(text_col))))
    return (clean.select(key, tokens.alias("tokens"))
            .withColumn("n_tokens", F.size("tokens").cast("int")))


def _lists(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.ListArray:
    """The values of each row as a list; ``rows`` tells whose each is, in ascending order."""
    ends = np.cumsum(np.bincount(rows, minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row of each list entry, and the entries."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()), lists.flatten()


def _count_terms(batches):
    for batch in batches:
        rows, words = _flat(batch.column(1))
        coded = words.dictionary_encode()
        one, size = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary) + 1
        # A term is a word and the one after it, counted from 1, or 0 for the word alone.
        next_in_row = np.flatnonzero(rows[1:] == rows[:-1])
        terms = np.concatenate([(rows * size + one) * size, (rows[next_in_row] * size + one[next_in_row]) * size + one[next_in_row + 1] + 1])
        terms, times = np.unique(terms, return_counts=True)
        rows, one, other = terms // size // size, terms // size % size, terms % size
        second = coded.dictionary.take(pa.array(other - 1, mask=other == 0))
        names = pc.binary_join_element_wise(coded.dictionary.take(pa.array(one)), second, " ", null_handling="skip")
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(rows, len(batch), names), _lists(rows, len(batch), pa.array(times, pa.int64()))],
                                         ["key", "terms", "counts"])


def row_term_counts(clean: DataFrame, text_col: str = "lyrics_clean", key: str = "row_idx") -> DataFrame:
    """``(key, terms, counts)``: the distinct unigrams and bigrams of each row, and how often each occurs in it."""
    words = clean.select(F.col(key).alias("key"), ngram_tokens(F.col(text_col)).alias("words"))
    kind = words.schema["key"].dataType.simpleString()
    return words.mapInArrow(_count_terms, f"key {kind}, terms array<string>, counts array<bigint>").withColumnRenamed("key", key)


def ngram_vocabulary(term_counts: DataFrame, n_rows: int, max_features: int = MAX_FEATURES,
                     min_df: int = MIN_DF) -> DataFrame:
    """Terms in at least ``min_df`` rows, the ``max_features`` most frequent, with smoothed idf.

    ``term_id`` numbers kept terms in code-point order;
    ``idf = ln((1 + N) / (1 + df)) + 1``.
    """
    stats = (term_counts.select(F.inline(F.arrays_zip("terms", "counts"))).groupBy(F.col("terms").alias("term"))
             .agg(F.count(F.lit(1)).alias("df"), F.sum("counts").alias("cf"))
             .filter(F.col("df") >= min_df))
    top = top_terms(stats, max_features)
    # At most max_features rows: one ordered window over them is bounded.
    numbered = top.withColumn("term_id", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    idf = F.log((F.lit(1.0) + F.lit(float(n_rows))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return numbered.select("term", "term_id", F.col("df").cast("long"), F.col("cf").cast("long"),
                           idf.alias("idf"))


def top_terms(stats: DataFrame, k: int, accuracy: int = 10_000) -> DataFrame:
    """The k terms with the largest ``cf`` (ties by term), without merging every partition's top k.

    A quantile sketch of ``cf`` gives a threshold that keeps a little more than
    k terms; only those are sorted exactly. When the sketch keeps too few (many
    ties at the threshold), the plain top-k is used.
    """
    stats = stats.checkpoint(eager=True)
    n = stats.count()
    if n <= 4 * k:
        return stats.orderBy(F.col("cf").desc(), F.col("term").asc()).limit(k)
    fraction = min(1.0, 2.0 * k / n + 2.0 / accuracy)
    threshold = stats.agg(F.percentile_approx("cf", 1.0 - fraction, accuracy)).first()[0]
    kept = stats.where(F.col("cf") >= threshold)
    if kept.count() < k:
        kept = stats
    return kept.orderBy(F.col("cf").desc(), F.col("term").asc()).limit(k)


def _vocabulary_rows(term_counts: DataFrame, vocabulary: DataFrame, key: str, weighted: bool) -> DataFrame:
    known = vocabulary.select("term", "term_id", "idf").toPandas()  # at most max_features rows
    words, ids, idf = pa.array(known["term"], pa.string()), known["term_id"].to_numpy(np.int64), known["idf"].to_numpy(np.float64)

    def weigh(batches):
        for batch in batches:
            rows, terms = _flat(batch.column(1))
            at = pc.index_in(terms, value_set=words)
            kept = at.is_valid().to_numpy(zero_copy_only=False)
            at, rows, values = at.drop_null().to_numpy(), rows[kept], batch.column(2).flatten().to_numpy()[kept].astype(np.float64)
            order = np.lexsort((ids[at], rows))
            at, rows, values = at[order], rows[order], values[order]
            if weighted:
                values *= idf[at]
                values /= np.sqrt(np.bincount(rows, values * values, minlength=len(batch)))[rows]
            norm = np.sqrt(np.bincount(rows, values * values, minlength=len(batch)))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(rows, len(batch), pa.array(ids[at], pa.int32())),
                                              _lists(rows, len(batch), pa.array(values)), pa.array(norm)], [key, "term_ids", "values", "norm"])

    kind = term_counts.schema[key].dataType.simpleString()
    return term_counts.select(key, "terms", "counts").mapInArrow(weigh, f"`{key}` {kind}, term_ids array<int>, values array<double>, norm double")


def bow_rows(term_counts: DataFrame, vocabulary: DataFrame, key: str = "row_idx") -> DataFrame:
    """Raw counts of vocabulary terms, one row for every key in the form of ``sparse_rows``; terms outside the vocabulary are ignored."""
    return _vocabulary_rows(term_counts, vocabulary, key, False)


def tfidf_rows(term_counts: DataFrame, vocabulary: DataFrame, key: str = "row_idx") -> DataFrame:
    """Unit-length TF-IDF weights, count x idf over the row's Euclidean length, one row for every key in the form of ``sparse_rows``."""
    return _vocabulary_rows(term_counts, vocabulary, key, True)


def _postings(rows: DataFrame, key: str, value: str, kind: str) -> DataFrame:
    return (rows.select(key, F.inline(F.arrays_zip("term_ids", "values")))
            .select(key, F.col("term_ids").alias("term_id"), F.col("values").cast(kind).alias(value)))


def bow_postings(term_counts: DataFrame, vocabulary: DataFrame, key: str = "row_idx") -> DataFrame:
    """Raw counts of vocabulary terms per row; terms outside the vocabulary are ignored."""
    return _postings(bow_rows(term_counts, vocabulary, key), key, "count", "long")


def tfidf_postings(term_counts: DataFrame, vocabulary: DataFrame, key: str = "row_idx") -> DataFrame:
    """Unit-length TF-IDF weights per row: count x idf over the row's Euclidean length."""
    return _postings(tfidf_rows(term_counts, vocabulary, key), key, "weight", "double")


def sparse_rows(postings: DataFrame, value_col: str, key: str = "row_idx") -> DataFrame:
    """Postings folded to one row per key: sorted term ids, their values and the vector norm.

    A row's list is bounded by its own distinct terms.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("term_id"), F.col(value_col).cast("double").alias("v"))))
    return (postings.groupBy(key).agg(entries.alias("_e"))
            .select(key,
                    F.col("_e.term_id").alias("term_ids"),
                    F.col("_e.v").alias("values"),
                    F.sqrt(F.aggregate("_e", F.lit(0.0), lambda acc, e: acc + e["v"] * e["v"])).alias("norm")))
