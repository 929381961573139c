"""Offline evaluation jobs: model lists for evaluation queries, metrics, summaries, baselines, ablations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.config import MODELS, RecConfig
from songlens.operators import evaluation as ev
from songlens.operators import metrics, ranking
from songlens.operators import requests as rq
from songlens.plans import recommend as rec
from songlens.plans.store import FeatureStore

METRIC_COLUMNS = ["query_id", "group_value", "ground_truth", "model_type", "K", "n_relevant", "precision",
                  "recall", "ndcg", "hit_rate", "artist_diversity", "genre_diversity", "novelty"]
SUMMARY_METRICS = ["precision", "recall", "ndcg", "hit_rate", "artist_diversity", "genre_diversity", "novelty"]

# Ablation variants: each switches one scoring feature off.
ABLATIONS = {
    "base": {},
    "no_text": {"alpha": 0.0},
    "no_audio": {"alpha": 1.0},
    "no_genre_bonus": {"genre_bonus": 0.0},
    "no_diversity": {"max_per_artist": 999},
    "no_clusters": {"use_clusters": False},
    "no_assoc": {"use_assoc": False},
}


def default_queries(store: FeatureStore, column: str = "playlist_id", n_queries: int = 8, n_seeds: int = 4,
                    seed: int = 42, use_split: bool = False) -> DataFrame:
    clean = store.clean_catalog()
    splits = ev.split_groups(clean, column, seed) if use_split else None
    if column in ev.NORMALIZED_TRUTH:
        return ev.genre_queries(clean, store.track_keys(), column, n_queries, n_seeds, seed)
    return ev.group_queries(clean, store.track_keys(), column, n_queries, n_seeds, seed, splits)


def model_lists(store: FeatureStore, queries: DataFrame, models: rec.Models, model_names=MODELS,
                cfg: RecConfig = RecConfig()) -> DataFrame:
    """Result lists of each model for every query, with ``model_type``."""
    return rec.multi_model_lists(store, queries, cfg, models, list(model_names), model_col="model_type")


def _list_metrics(store, queries, lists, list_key, k, resolved, attrs, answered, names=None):
    keys = ["query_id", list_key]
    if names is None:
        names_list = [r[0] for r in lists.select(list_key).distinct().collect()]
    else:
        names_list = names
    all_lists = answered.select("query_id", F.explode(F.array(*[F.lit(n) for n in names_list])).alias(list_key)) \
        if names_list else answered.select("query_id", F.lit(None).cast("string").alias(list_key)).where(F.lit(False))
    rel = ev.relevant_items(queries, resolved, store.clean_catalog())
    rows = lists.select(*keys, "rank", "row_idx").join(
        attrs.select("row_idx", "track_artist", "playlist_genre", "track_popularity"), "row_idx")
    rk = metrics.ranking_metrics(rows, rel, all_lists, keys, k)
    dv = metrics.list_diversity(rows, all_lists, keys)
    nv = metrics.novelty(rows, all_lists, keys)
    q = queries.select("query_id", "group_value", "ground_truth").dropDuplicates(["query_id"])
    out = rk.join(dv, keys).join(nv, keys).join(q, "query_id", "left")
    return out.select("query_id", "group_value", "ground_truth", F.col(list_key).alias("model_type"),
                      F.lit(k).cast("int").alias("K"), "n_relevant", "precision", "recall", "ndcg", "hit_rate",
                      "artist_diversity", "genre_diversity", "novelty")


def evaluate_lists(store: FeatureStore, queries: DataFrame, lists: DataFrame, names: list[str],
                   list_key: str = "model_type", k: int = 10) -> DataFrame:
    resolved = rec.materialize(rq.resolve_seeds(queries, store.track_keys()))
    answered = resolved.select("query_id").distinct()
    return _list_metrics(store, queries, lists, list_key, k, resolved, store.item_attributes(), answered, names)


def evaluate_queries(store: FeatureStore, queries: DataFrame, models: rec.Models, model_names=MODELS,
                     cfg: RecConfig = RecConfig()) -> tuple[DataFrame, DataFrame]:
    """(per-query metrics, the lists behind them) for every model."""
    lists = model_lists(store, queries, models, model_names, cfg)
    return evaluate_lists(store, queries, lists, list(model_names), "model_type", cfg.k), lists


def catalog_coverage(store: FeatureStore, lists: DataFrame, names: list[str], list_key: str = "model_type") -> DataFrame:
    n = store.n_rows()
    cov = lists.groupBy(list_key).agg(F.count_distinct("row_idx").alias("coverage"))
    base = lists.sparkSession.createDataFrame([(m,) for m in names], f"{list_key} string")
    return (base.join(cov, list_key, "left").fillna({"coverage": 0})
            .select(F.col(list_key).alias("model_type"), F.col("coverage").cast("long"),
                    (F.col("coverage") / F.lit(float(n))).alias("coverage_ratio")))


def model_summary(per_query: DataFrame, coverage: DataFrame) -> DataFrame:
    """Mean of seven metrics per model with coverage; position by mean NDCG, ties by name."""
    means = per_query.groupBy("model_type").agg(*[F.avg(c).alias(c) for c in SUMMARY_METRICS])
    df = coverage.join(means, "model_type", "left")
    w = Window.orderBy(F.col("ndcg").desc_nulls_last(), F.col("model_type").asc())
    # One row per model: a small, bounded window.
    return df.select("model_type", F.row_number().over(w).cast("int").alias("position"), *SUMMARY_METRICS,
                     "coverage", "coverage_ratio")


def failure_cases(per_query: DataFrame, n: int = 20) -> DataFrame:
    return per_query.orderBy(F.col("ndcg").asc(), F.col("model_type").asc(), F.col("query_id").asc()).limit(n)


def baseline_lists(store: FeatureStore, queries: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    resolved = rq.resolve_seeds(queries, store.track_keys())
    attrs = store.item_attributes()
    parts = [ev.baseline_random(queries, resolved, attrs, k, seed), ev.baseline_popular(queries, resolved, attrs, k),
             ev.baseline_same_genre(queries, resolved, attrs, k), ev.baseline_same_artist(queries, resolved, attrs, k)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BASELINE_NAMES = ["random", "popular", "same_genre", "same_artist"]


def evaluate_baselines(store: FeatureStore, queries: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    lists = baseline_lists(store, queries, k, seed).withColumn("model_type", F.concat(F.lit("baseline_"), F.col("baseline")))
    return evaluate_lists(store, queries, lists, ["baseline_" + b for b in BASELINE_NAMES], "model_type", k)


def compare_genre_labels(store: FeatureStore, models: rec.Models, cfg: RecConfig = RecConfig(use_clusters=False)) -> DataFrame:
    """Ranking metrics of every playlist's query, aimed once at its main genre and once at its main subgenre.

    Both labels share the seeds, the retrieved candidates and the relevant rows.
    """
    clean, keys = store.clean_catalog(), store.track_keys()
    queries = {label: rec.materialize(ev.group_queries(clean, keys, n_queries=None, genre=column))
               for label, column in (("genre", "playlist_genre"), ("subgenre", "playlist_subgenre"))}
    resolved = rec.materialize(rq.resolve_seeds(queries["genre"], keys))
    candidates = rec.materialize(rec.seed_candidates(store, resolved, cfg.model_type, cfg.top_n_candidates))
    relevant = rec.materialize(ev.relevant_items(queries["genre"], resolved, clean))
    parts = []
    for label, asked in queries.items():
        lists = rec.recommend_from_seeds(store, asked, cfg.with_(use_subgenre=label == "subgenre"), models, resolved, candidates)
        found = metrics.ranking_metrics(lists, relevant, resolved.select("query_id").distinct(), ["query_id"], cfg.k)
        parts.append(found.join(asked, "query_id").select(
            F.col("group_value").alias("playlist_id"), F.lit(label).alias("label"), F.col("selected_genre").alias("selected"),
            "n_relevant", "precision", "recall", "hit_rate", "ndcg"))
    return parts[0].union(parts[1])


def ablation_lists(store: FeatureStore, queries: DataFrame, models: rec.Models, base: RecConfig = RecConfig(),
                   variants: dict = ABLATIONS) -> DataFrame:
    """Lists of every variant; candidates are retrieved once and shared by all variants."""
    resolved = rec.materialize(rq.resolve_seeds(queries, store.track_keys()))
    candidates = rec.materialize(rec.seed_candidates(store, resolved, base.model_type, base.top_n_candidates))
    out = None
    for name, change in variants.items():
        cfg = base.with_(**change)
        lst = rec.recommend_from_seeds(store, queries, cfg, models, resolved=resolved, candidates=candidates) \
            .withColumn("model_type", F.lit(name))
        out = lst if out is None else out.unionByName(lst)
    return rec.materialize(out)


def ablation_study(store: FeatureStore, queries: DataFrame, models: rec.Models, base: RecConfig = RecConfig(),
                   variants: dict = ABLATIONS) -> tuple[DataFrame, DataFrame]:
    """(summary per variant, per-query metrics per variant)."""
    lists = ablation_lists(store, queries, models, base, variants)
    names = list(variants)
    per_query = evaluate_lists(store, queries, lists, names, "model_type", base.k)
    return model_summary(per_query, catalog_coverage(store, lists, names)), per_query
