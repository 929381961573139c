"""Request tables: de-duplication, seed resolution, rejects and per-request profiles.

A request table holds many requests; every operator here answers all of them in
one plan, keyed by ``query_id``. A request's seed list is small (a handful of
labels), so per-request lists built here are bounded by that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.functions.text import (BLANK_RE, clean_lyrics, lookup_key_of, ngram_tokens, space_tokens,
                                     whitespace_words, with_bigrams)
from songlens.functions.vectors import norm, sum_arrays, unit

SEED_QUERY_COLUMNS = ["query_id", "selected_genre", "seeds"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``query_id``: rows sharing an id are copies of one request."""
    return requests.dropDuplicates(["query_id"])


def resolve_seeds(requests: DataFrame, track_keys: DataFrame) -> DataFrame:
    """``(query_id, seed_pos, seed, row_idx)`` for every seed that names a clean row.

    A seed is trimmed and lower-cased and matched exactly against lookup keys;
    it resolves to the smallest ``row_idx`` with that key. Unknown, null and
    empty seeds give no row; a repeated seed gives one row per occurrence.
    """
    first_row = (track_keys.where(F.col("lookup_key").isNotNull())
                 .groupBy("lookup_key").agg(F.min("row_idx").alias("row_idx")))
    seeds = (distinct_requests(requests)
             .select("query_id", F.posexplode("seeds").alias("seed_pos", "seed"))
             .where(F.col("seed").isNotNull())
             .withColumn("lookup_key", lookup_key_of(F.col("seed"))))
    return (seeds.join(first_row, "lookup_key")
            .select("query_id", F.col("seed_pos").cast("int"), "seed", "row_idx"))


def seed_request_rejects(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    ids = distinct_requests(requests).select("query_id")
    answered = resolved.select("query_id").distinct()
    return (ids.join(answered, "query_id", "left_anti")
            .select("query_id", F.lit("seed").alias("kind"), F.lit("no_valid_seed").alias("reason")))


def prompt_request_rejects(prompts: DataFrame) -> DataFrame:
    p = distinct_requests(prompts)
    blank = F.col("query_text").isNull() | F.col("query_text").rlike(BLANK_RE)
    return p.where(blank).select("query_id", F.lit("prompt").alias("kind"), F.lit("empty_prompt").alias("reason"))


def valid_prompts(prompts: DataFrame) -> DataFrame:
    p = distinct_requests(prompts)
    return p.where(F.col("query_text").isNotNull() & ~F.col("query_text").rlike(BLANK_RE))


def seed_counts(resolved: DataFrame) -> DataFrame:
    return resolved.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_seeds"))


def sparse_seed_profiles(resolved: DataFrame, postings: DataFrame, value_col: str) -> DataFrame:
    """Mean of the seeds' sparse vectors (repeats counted), not renormalized.

    ``postings`` is either a postings table ``(row_idx, term_id, value_col)`` or
    its per-row form ``(row_idx, term_ids, values)``; the per-row form lets the
    seed rows be picked with a join on one row per catalog row.
    """
    n = seed_counts(resolved)
    rows = resolved.select("query_id", "row_idx").join(postings, "row_idx")
    if "term_ids" in postings.columns:
        rows = (rows.select("query_id", F.explode(F.arrays_zip("term_ids", "values")).alias("_e"))
                .select("query_id", F.col("_e.term_ids").alias("term_id"), F.col("_e.values").alias(value_col)))
    summed = (rows.groupBy("query_id", "term_id").agg(F.sum(F.col(value_col).cast("double")).alias("_s")))
    return (summed.join(n, "query_id")
            .select("query_id", "term_id", (F.col("_s") / F.col("n_seeds")).alias("weight"))
            .where(F.col("weight") != 0))


def dense_seed_profile(resolved: DataFrame, vectors: DataFrame, vec_col: str, dim: int,
                       out_col: str) -> DataFrame:
    """Element-wise mean of the seeds' vectors (repeats counted), one row per request."""
    rows = resolved.select("query_id", "row_idx").join(vectors.select("row_idx", vec_col), "row_idx")
    grouped = rows.groupBy("query_id").agg(F.collect_list(vec_col).alias("_v"), F.count(F.lit(1)).alias("n_seeds"))
    return grouped.select("query_id", "n_seeds",
                          F.transform(sum_arrays(F.col("_v"), dim), lambda x: x / F.col("n_seeds")).alias(out_col))


def seed_dense_profiles(resolved: DataFrame, lyric_vectors: DataFrame, audio: DataFrame) -> DataFrame:
    text = dense_seed_profile(resolved, lyric_vectors, "embedding", 64, "text_profile")
    aud = dense_seed_profile(resolved, audio, "audio", 11, "audio_profile").drop("n_seeds")
    return text.join(aud, "query_id").select("query_id", F.col("n_seeds").cast("int"), "text_profile",
                                             "audio_profile")


def seed_token_union(resolved: DataFrame, token_sets: DataFrame) -> DataFrame:
    rows = resolved.select("query_id", "row_idx").join(token_sets.select("row_idx", "tokens"), "row_idx")
    union = F.array_sort(F.array_distinct(F.flatten(F.collect_list("tokens"))))
    return (rows.groupBy("query_id").agg(union.alias("tokens"))
            .withColumn("n_tokens", F.size("tokens").cast("int")))


def auto_alpha(resolved: DataFrame, lyric_vectors: DataFrame, audio: DataFrame,
               default: float = 0.8, low: float = 0.2, high: float = 0.9) -> DataFrame:
    """Text weight from seed coherence.

    The mean of a full seed-by-seed cosine matrix (diagonal included) equals the
    squared length of the mean unit vector, so no seed self join is needed.
    """
    rows = (resolved.select("query_id", "row_idx")
            .join(lyric_vectors.select("row_idx", "embedding"), "row_idx")
            .join(audio.select("row_idx", "audio"), "row_idx"))
    g = rows.groupBy("query_id").agg(
        F.collect_list(unit(F.col("embedding"))).alias("_t"),
        F.collect_list(unit(F.col("audio"))).alias("_a"),
        F.count(F.lit(1)).alias("n"))
    t_mean = F.transform(sum_arrays(F.col("_t"), 64), lambda x: x / F.col("n"))
    a_mean = F.transform(sum_arrays(F.col("_a"), 11), lambda x: x / F.col("n"))
    g = g.select("query_id", "n", (norm(t_mean) ** 2).alias("text_coherence"),
                 (norm(a_mean) ** 2).alias("audio_coherence"))
    total = F.col("text_coherence") + F.col("audio_coherence")
    alpha = (F.when((F.col("n") < 2) | (total <= 0), F.lit(default))
             .otherwise(F.least(F.lit(high), F.greatest(F.lit(low), F.col("text_coherence") / total))))
    return g.select("query_id", alpha.alias("alpha"), "text_coherence", "audio_coherence")


def majority_cluster(resolved: DataFrame, clusters: DataFrame) -> DataFrame:
    """Most common cluster among the seed occurrences; the smallest cluster wins ties."""
    rows = resolved.select("query_id", "row_idx").join(clusters.select("row_idx", "cluster"), "row_idx")
    counts = rows.groupBy("query_id", "cluster").agg(F.count(F.lit(1)).alias("_n"))
    best = F.sort_array(F.collect_list(F.struct((-F.col("_n")).alias("neg"), F.col("cluster"))))[0]
    return counts.groupBy("query_id").agg(best["cluster"].cast("int").alias("majority_cluster"))


def seed_association_scores(resolved: DataFrame, catalog_ids: DataFrame, rules: DataFrame) -> DataFrame:
    """Strongest rule confidence from any seed's track to each co-track."""
    seeds = (resolved.select("query_id", "row_idx").join(catalog_ids.select("row_idx", "track_id"), "row_idx")
             .where(F.col("track_id").isNotNull()).select("query_id", "track_id").distinct())
    return (seeds.join(rules.select("track_id", "co_track_id", "confidence"), "track_id")
            .groupBy("query_id", "co_track_id").agg(F.max("confidence").alias("confidence")))


def route_prompts(prompts: DataFrame, long_prompt_words: int = 20) -> DataFrame:
    """TF-IDF for lyric searches and prompts of 20 or more raw words, else sentence vectors."""
    p = valid_prompts(prompts).withColumn("n_words", F.size(whitespace_words(F.col("query_text"))).cast("int"))
    model = F.when(F.col("lyrics_mode") | (F.col("n_words") >= long_prompt_words),
                   F.lit("TFIDF_COSINE")).otherwise(F.lit("SBERT_COSINE"))
    return p.select("query_id", "n_words", model.alias("model"))


def cleaned_prompts(prompts: DataFrame, stop_words: list[str]) -> DataFrame:
    """Valid prompts with cleaned text and its distinct space-separated tokens."""
    p = valid_prompts(prompts).withColumn("prompt_clean", clean_lyrics(F.col("query_text"), stop_words))
    return p.withColumn("prompt_tokens", F.array_sort(F.array_distinct(space_tokens(F.col("prompt_clean")))))


def prompt_term_counts(cleaned: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(query_id, term_id, idf, count)`` of each prompt's terms in the catalog's fitted vocabulary."""
    terms = cleaned.select("query_id", F.explode(with_bigrams(ngram_tokens(F.col("prompt_clean")))).alias("term"))
    counts = terms.groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("count"))
    vocab = F.broadcast(vocabulary.select("term", "term_id", "idf"))
    return counts.join(vocab, "term").select("query_id", "term_id", "idf", "count")


def prompt_tfidf_vectors(cleaned: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each prompt's unit-length TF-IDF weights over the catalog's fitted vocabulary."""
    from pyspark.sql import Window
    raw = prompt_term_counts(cleaned, vocabulary).withColumn("raw", F.col("count") * F.col("idf"))
    n = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("query_id")))
    return raw.select("query_id", "term_id", (F.col("raw") / n).alias("weight"))
