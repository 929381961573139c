"""Per-list quality measures: normalized scores, playlist relevance, ranking metrics, diversity, novelty.

Every measure is one grouped aggregate per list key (``query_id`` plus any model
or variant columns), so many lists are measured in one pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def minmax_normalize(results: DataFrame, keys: list[str]) -> DataFrame:
    """``norm_score`` = (score - min) / (max - min) within each list; 0.5 when constant."""
    w = Window.partitionBy(*keys)
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    return results.withColumn("norm_score", F.when(hi == lo, F.lit(0.5)).otherwise((F.col("score") - lo) / (hi - lo)))


def playlist_relevance(results: DataFrame, resolved: DataFrame, attrs: DataFrame, keys: list[str]) -> DataFrame:
    """Share of a list's rows whose playlist holds one of the request's seed rows.

    ``results`` needs ``keys`` and ``row_idx``; lists with no rows are not in it.
    """
    seed_playlists = (resolved.select("query_id", "row_idx").join(attrs.select("row_idx", "playlist_id"), "row_idx")
                      .where(F.col("playlist_id").isNotNull()).select("query_id", "playlist_id").distinct()
                      .withColumn("_hit", F.lit(True)))
    rows = (results.select(*keys, "row_idx").join(attrs.select("row_idx", "playlist_id"), "row_idx")
            .join(seed_playlists, ["query_id", "playlist_id"], "left"))
    agg = rows.groupBy(*keys).agg(F.count_if(F.col("_hit").isNotNull()).alias("hits"),
                                  F.count(F.lit(1)).alias("_n"))
    return agg.select(*keys, "hits",
                      F.when(F.col("_n") > 0, F.col("hits") / F.col("_n")).otherwise(0.0).alias("precision"),
                      F.when(F.col("hits") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("hit_rate"))


def ideal_dcg(n: F.Column, k: int) -> F.Column:
    """Sum of 1 / log2(r + 1) for r = 1 .. min(n, k) (a literal table of k values)."""
    prefix = [0.0]
    for r in range(1, k + 1):
        prefix.append(prefix[-1] + 1.0 / math.log2(r + 1))
    return F.element_at(F.array(*[F.lit(v) for v in prefix]), F.least(n, F.lit(k)).cast("int") + 1)


def ranking_metrics(results: DataFrame, relevant: DataFrame, lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Precision, recall, hit rate and NDCG at K for every list in ``lists``.

    ``lists`` has one row per list key (lists may be empty); ``results`` has
    ``keys``, ``rank`` and ``row_idx``; ``relevant`` has ``query_id, row_idx``.
    """
    n_rel = relevant.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    hits = (results.where(F.col("rank") <= k).select(*keys, "rank", "row_idx")
            .join(relevant.withColumn("_rel", F.lit(True)), ["query_id", "row_idx"], "left")
            .groupBy(*keys).agg(
                F.count_if(F.col("_rel").isNotNull()).alias("_hits"),
                F.sum(F.when(F.col("_rel").isNotNull(), 1.0 / F.log2(F.col("rank") + 1)).otherwise(0.0)).alias("_dcg")))
    df = (lists.select(*keys).join(hits, keys, "left").join(n_rel, "query_id", "left")
          .fillna({"_hits": 0, "_dcg": 0.0, "n_relevant": 0}))
    has_rel = F.col("n_relevant") > 0
    return df.select(
        *keys, F.col("n_relevant").cast("long"),
        (F.col("_hits") / F.lit(float(k))).alias("precision"),
        F.when(has_rel, F.col("_hits") / F.col("n_relevant")).otherwise(0.0).alias("recall"),
        F.when(F.col("_hits") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("hit_rate"),
        F.when(has_rel, F.col("_dcg") / ideal_dcg(F.col("n_relevant"), k)).otherwise(0.0).alias("ndcg"))


def list_diversity(results: DataFrame, lists: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct artists and distinct genres over list length (null counts as one value); 0 if empty."""
    agg = results.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(F.coalesce(F.col("track_artist"), F.lit("\u0000null"))).alias("_a"),
        F.count_distinct(F.coalesce(F.col("playlist_genre"), F.lit("\u0000null"))).alias("_g"))
    df = lists.select(*keys).join(agg, keys, "left")
    return df.select(*keys,
                     F.coalesce(F.col("_a") / F.col("_n"), F.lit(0.0)).alias("artist_diversity"),
                     F.coalesce(F.col("_g") / F.col("_n"), F.lit(0.0)).alias("genre_diversity"))


def novelty(results: DataFrame, lists: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of 1 - popularity / 100 (missing popularity as 0); 0 for an empty list."""
    agg = results.groupBy(*keys).agg(
        F.avg(F.lit(1.0) - F.coalesce(F.col("track_popularity"), F.lit(0.0)) / 100.0).alias("novelty"))
    return lists.select(*keys).join(agg, keys, "left").fillna({"novelty": 0.0})
