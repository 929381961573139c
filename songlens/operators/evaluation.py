"""Offline evaluation set-up: eligible groups, seeded splits, query sampling, relevant rows, baselines.

Sampling is by seeded MD5 order, so every draw is reproducible and
independent of partitioning: a group or row is ranked by the lower-case hex
MD5 of ``'<seed>|<value>'``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.functions.text import unicode_trim
from songlens.operators.catalog import global_positions

GROUND_TRUTH_COLUMNS = ["playlist_id", "track_album_id", "track_artist", "playlist_genre", "playlist_subgenre"]
NORMALIZED_TRUTH = {"playlist_genre", "playlist_subgenre"}


def _check_column(column: str) -> None:
    if column not in GROUND_TRUTH_COLUMNS:
        raise ValueError(f"unknown ground-truth column {column!r}; expected one of {GROUND_TRUTH_COLUMNS}")


def seeded_md5(seed, value) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}|"), value.cast("string")))


def eligible_groups(clean: DataFrame, column: str = "playlist_id", size: int = 5) -> DataFrame:
    """Non-null values of ``column`` held by at least ``size`` clean rows."""
    _check_column(column)
    return (clean.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("group_value"))
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= size))


def split_groups(clean: DataFrame, column: str = "playlist_id", seed: int = 42, test: float = 0.2,
                 val: float = 0.1) -> DataFrame:
    """Groups of two or more rows, shuffled by seeded MD5: first 20% test, next 10% val, rest train."""
    groups = eligible_groups(clean, column, 2).select("group_value")
    n = groups.count()
    n_test, n_val = int(math.floor(n * test)), int(math.floor(n * val))
    ranked = global_positions(groups.withColumn("_h", seeded_md5(seed, F.col("group_value"))),
                              [F.col("_h").asc(), F.col("group_value").asc()], "_p")
    split = (F.when(F.col("_p") < n_test, F.lit("test")).when(F.col("_p") < n_test + n_val, F.lit("val"))
             .otherwise(F.lit("train")))
    return ranked.select("group_value", split.alias("split"))


def majority_label(clean: DataFrame, column: str = "playlist_id", label: str = "playlist_genre") -> DataFrame:
    """Most frequent ``label`` per group (ties to the smallest value; '' when all labels are null)."""
    counts = (clean.where(F.col(column).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(column).alias("group_value"), F.col(label).alias("_l"))
              .agg(F.count(F.lit(1)).alias("_n")))
    best = (counts.groupBy("group_value")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("_n")).alias("neg"), F.col("_l"))))[0]["_l"]
                 .alias("label")))
    groups = clean.where(F.col(column).isNotNull()).select(F.col(column).alias("group_value")).distinct()
    return groups.join(best, "group_value", "left").select("group_value", F.coalesce("label", F.lit("")).alias("label"))


def _first_rows_by_hash(rows: DataFrame, part_col: str, seed: int, limit: int, out: str) -> DataFrame:
    w = Window.partitionBy(part_col).orderBy(seeded_md5(seed, F.col("row_idx")), F.col("row_idx"))
    return rows.withColumn(out, F.row_number().over(w)).where(F.col(out) <= limit)


def group_queries(clean: DataFrame, labels: DataFrame, column: str = "playlist_id", n_queries: int | None = 8,
                  n_seeds: int = 4, seed: int = 42, splits: DataFrame | None = None,
                  row_seed: int = 49, genre: str = "playlist_genre") -> DataFrame:
    """Evaluation queries drawn from groups: seeded group choice, then seeded seed rows per group.

    ``labels`` is the track_keys table (row_idx, label). With ``splits`` only
    test groups are used; without ``n_queries`` all groups are. ``genre`` is the
    column whose majority label a query asks for.
    """
    _check_column(column)
    groups = eligible_groups(clean, column, n_seeds + 1).select("group_value")
    if splits is not None:
        groups = groups.join(splits.where(F.col("split") == "test").select("group_value"), "group_value", "left_semi")
    if n_queries is not None:
        groups = F.broadcast(groups.withColumn("_h", seeded_md5(seed, F.col("group_value")))
                             .orderBy("_h", "group_value").limit(n_queries).select("group_value"))
    rows = (clean.select(F.col(column).alias("group_value"), "row_idx")
            .join(groups, "group_value").join(labels.select("row_idx", "label"), "row_idx"))
    picked = _first_rows_by_hash(rows, "group_value", row_seed, n_seeds, "_k")
    seeds = (picked.groupBy("group_value")
             .agg(F.sort_array(F.collect_list(F.struct("_k", "label"))).alias("_s"))
             .select("group_value", F.col("_s.label").alias("seeds")))
    return (seeds.join(majority_label(clean, column, genre).withColumnRenamed("label", "selected_genre"), "group_value", "left")
            .select(F.concat(F.lit(f"Q_{column}_"), F.col("group_value")).alias("query_id"),
                    "selected_genre", "seeds", F.lit(column).alias("ground_truth"), "group_value"))


def genre_queries(clean: DataFrame, labels: DataFrame, column: str = "playlist_genre", n_queries: int = 8,
                  n_seeds: int = 4, seed: int = 42, pool: int = 50, row_seed: int = 49) -> DataFrame:
    """One query per largest genre: a seeded pool of 50 rows, then the seeds from the pool."""
    _check_column(column)
    top = (clean.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("group_value"))
           .agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col("group_value")).limit(n_queries)
           .where(F.col("_n") >= n_seeds).select("group_value"))
    rows = (clean.select(F.col(column).alias("group_value"), "row_idx").join(F.broadcast(top), "group_value")
            .join(labels.select("row_idx", "label"), "row_idx"))
    pooled = _first_rows_by_hash(rows, "group_value", seed, pool, "_p")
    picked = _first_rows_by_hash(pooled, "group_value", row_seed, n_seeds, "_k")
    seeds = (picked.groupBy("group_value").agg(F.sort_array(F.collect_list(F.struct("_k", "label"))).alias("_s"))
             .select("group_value", F.col("_s.label").alias("seeds")))
    return seeds.select(F.concat(F.lit("Q_"), F.col("group_value")).alias("query_id"),
                        F.col("group_value").alias("selected_genre"), "seeds",
                        F.lit(column).alias("ground_truth"), "group_value")


def _comparable() -> F.Column:
    value = F.col("group_value")
    return F.when(F.col("ground_truth").isin(*NORMALIZED_TRUTH), F.lower(unicode_trim(value))).otherwise(value)


def relevant_items(queries: DataFrame, resolved: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows of each query's group, minus its resolved seed rows; none for unresolved queries.

    Genre and subgenre groups compare trimmed and lower-cased; other groups exactly.
    """
    answered = resolved.select("query_id").distinct()
    q = queries.join(answered, "query_id", "left_semi").where(F.col("ground_truth").isin(*GROUND_TRUTH_COLUMNS))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("ground_truth"), F.col(c).alias("group_value")) for c in GROUND_TRUTH_COLUMNS]))
    rows = clean.select("row_idx", values.alias("_s")).select("row_idx", "_s.*")
    rel = (q.select("query_id", "ground_truth", _comparable().alias("_v"))
           .join(rows.select("row_idx", "ground_truth", _comparable().alias("_v")), ["ground_truth", "_v"]).select("query_id", "row_idx"))
    return rel.join(resolved.select("query_id", "row_idx"), ["query_id", "row_idx"], "left_anti")


# -- baselines ------------------------------------------------------------------

def _popularity(attrs: DataFrame) -> DataFrame:
    return attrs.select("row_idx", F.coalesce("track_popularity", F.lit(0.0)).alias("_pop"))


def _rank_lists(rows: DataFrame, name: str, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("_pop").desc(), F.col("row_idx").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", F.lit(name).alias("baseline"), F.col("rank").cast("int"), "row_idx"))


def _max_seeds(resolved: DataFrame) -> int:
    row = resolved.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()
    return int(row[0] or 0)


def baseline_popular(queries: DataFrame, resolved: DataFrame, attrs: DataFrame, k: int = 10) -> DataFrame:
    """The K most popular rows other than the query's seed rows (no de-duplication)."""
    limit = k + _max_seeds(resolved)
    top = _popularity(attrs).orderBy(F.col("_pop").desc(), F.col("row_idx")).limit(limit)
    # At most K + (largest seed count) rows: a bounded list every query receives.
    top_rows = [(r.row_idx, r._pop) for r in top.collect()]
    q = resolved.select("query_id").distinct()
    cand = q.select("query_id", F.explode(F.array(*[F.struct(F.lit(i).cast("long").alias("row_idx"),
                                                             F.lit(p).cast("double").alias("_pop"))
                                                    for i, p in top_rows]) if top_rows else
                                          F.array().cast("array<struct<row_idx:bigint,_pop:double>>")).alias("c"))
    cand = cand.select("query_id", "c.row_idx", "c._pop")
    cand = cand.join(resolved.select("query_id", "row_idx"), ["query_id", "row_idx"], "left_anti")
    return _rank_lists(cand, "popular", k)


def _grouped_top(rows: DataFrame, key: str, limit: int) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col("_pop").desc(), F.col("row_idx").asc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= limit).drop("_r")


def baseline_same_genre(queries: DataFrame, resolved: DataFrame, attrs: DataFrame, k: int = 10) -> DataFrame:
    """The K most popular non-seed rows of the query's selected genre (trimmed, lower-cased)."""
    limit = k + _max_seeds(resolved)
    rows = (attrs.select("row_idx", F.lower(unicode_trim(F.col("playlist_genre"))).alias("_g"))
            .where(F.col("_g").isNotNull()).join(_popularity(attrs), "row_idx"))
    top = _grouped_top(rows, "_g", limit)
    q = (queries.join(resolved.select("query_id").distinct(), "query_id", "left_semi")
         .select("query_id", F.lower(unicode_trim(F.col("selected_genre"))).alias("_g")).where(F.col("_g").isNotNull()))
    cand = q.join(top, "_g").join(resolved.select("query_id", "row_idx"), ["query_id", "row_idx"], "left_anti")
    return _rank_lists(cand, "same_genre", k)


def baseline_same_artist(queries: DataFrame, resolved: DataFrame, attrs: DataFrame, k: int = 10) -> DataFrame:
    """The K most popular non-seed rows by any of the query's seed artists (exact, non-null)."""
    limit = k + _max_seeds(resolved)
    rows = attrs.select("row_idx", "track_artist").where(F.col("track_artist").isNotNull()).join(_popularity(attrs), "row_idx")
    top = _grouped_top(rows, "track_artist", limit)
    seed_artists = (resolved.select("query_id", "row_idx").join(attrs.select("row_idx", "track_artist"), "row_idx")
                    .where(F.col("track_artist").isNotNull()).select("query_id", "track_artist").distinct())
    cand = (seed_artists.join(top, "track_artist").select("query_id", "row_idx", "_pop")
            .join(resolved.select("query_id", "row_idx"), ["query_id", "row_idx"], "left_anti"))
    return _rank_lists(cand, "same_artist", k)


def baseline_random(queries: DataFrame, resolved: DataFrame, attrs: DataFrame, k: int = 10, seed: int = 42,
                    items_per_chunk: int = 50_000, queries_per_block: int = 64) -> DataFrame:
    """K non-seed rows per query in the order of MD5('<seed>|<query_id>|<row_idx>').

    The hash is per (query, row), so queries and rows meet in blocks. Only rows
    whose hash lies below a cut-off, a few more than K per query, are sorted; the
    rare query that it leaves with fewer than K is answered without one.
    """
    q = resolved.groupBy("query_id").agg(F.collect_set("row_idx").alias("exclude"))
    items = attrs.select("row_idx")
    n_items, n_q, seeds = items.count(), q.count(), _max_seeds(resolved)
    chunks = max(1, math.ceil(n_items / items_per_chunk))
    blocks = max(1, math.ceil(n_q / queries_per_block))
    it = (items.withColumn("_chunk", F.pmod(F.xxhash64("row_idx"), F.lit(chunks)))
          .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    w = Window.partitionBy("query_id").orderBy("_h", "row_idx")

    def first_rows(asked: DataFrame, below: str) -> DataFrame:
        qs = (asked.withColumn("_block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
        hashed = F.md5(F.concat_ws("|", F.lit(str(seed)), "query_id", F.col("row_idx").cast("string")).cast("binary"))
        return (it.join(qs, ["_chunk", "_block"]).withColumn("_h", hashed)
                .where((F.col("_h") < below) & ~F.array_contains("exclude", F.col("row_idx")))
                .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("query_id", F.lit("random").alias("baseline"), F.col("rank").cast("int"), "row_idx"))

    wanted = k + seeds
    share = (wanted + 6 * math.sqrt(wanted)) / max(n_items, 1)
    if share >= 1:
        return first_rows(q, "g")  # above every hexadecimal digit
    found = first_rows(q, f"{int(share * 16 ** 12):012x}").checkpoint()
    full = found.where(F.col("rank") == k).select("query_id")
    return found.join(full, "query_id", "left_semi").unionByName(first_rows(q.join(full, "query_id", "left_anti"), "g"))
