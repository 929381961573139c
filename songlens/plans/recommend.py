"""Recommendation jobs: whole tables of seed or free-text requests answered in one plan.

Models are passed in as tables: ``clusters`` (row_idx, cluster), ``outliers``
(row_idx, outlier_score, outlier_flag) and ``rules`` (track_id, co_track_id,
confidence). The library's own jobs use the models trained by the feature
store; callers may pass any other tables of the same shape.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.config import EMBEDDING_DIM, MODELS, PROMPT_ENCODER, RecConfig, canonical_model
from songlens.functions.vectors import cosine, zeros
from songlens.operators import ranking, requests as rq, retrieval
from songlens.plans.store import FeatureStore

RESULT_COLUMNS = ["query_id", "rank", "track_name", "artist", "track_artist", "genre", "playlist_genre",
                  "playlist_subgenre", "score", "text_sim", "audio_sim", "genre_bonus", "cluster_bonus",
                  "assoc_bonus", "cluster", "outlier_flag", "outlier_score", "track_id", "row_idx"]



def word_ids(words: str) -> F.Column:
    """A list of words as 64-bit hashes, which compare faster than strings."""
    return F.transform(words, lambda word: F.xxhash64(word))


def _empty(element: str):
    return F.array().cast(f"array<{element}>")


class Models:
    """The cluster, outlier and rule tables a recommendation run uses."""

    def __init__(self, clusters: DataFrame | None = None, outliers: DataFrame | None = None,
                 rules: DataFrame | None = None):
        self.clusters = clusters
        self.outliers = outliers
        self.rules = rules

    @classmethod
    def trained(cls, store: FeatureStore) -> "Models":
        return cls(store.clusters(), store.outliers(), store.rules())


def _answered(resolved: DataFrame) -> DataFrame:
    return resolved.select("query_id").distinct()


def seed_queries(store: FeatureStore, resolved: DataFrame, model: str) -> tuple[DataFrame, DataFrame, str]:
    """(items, queries, kind) of a model's exact search for seed requests."""
    model = canonical_model(model)
    answered = _answered(resolved)
    if model in ("SBERT_COSINE", "SBERT_EUCLIDEAN"):
        items = store.lyric_vectors().select("row_idx", F.col("embedding").alias("vector"))
        prof = rq.dense_seed_profile(resolved, store.lyric_vectors(), "embedding", 64, "profile")
        kind = "dense_cosine" if model == "SBERT_COSINE" else "dense_euclidean"
        return items, prof.select("query_id", "profile"), kind
    if model == "W2V_COSINE":
        items = store.doc_word_vectors().select("row_idx", "vector")
        prof = rq.dense_seed_profile(resolved, store.doc_word_vectors(), "vector", 100, "profile")
        return items, prof.select("query_id", "profile"), "dense_cosine"
    if model in ("TFIDF_COSINE", "BOW_COSINE"):
        rows, col = (store.tfidf_rows(), "weight") if model == "TFIDF_COSINE" else (store.bow_rows(), "count")
        items = sparse_items(rows)
        prof = rq.sparse_seed_profiles(resolved, rows, col)
        return items, sparse_queries(answered, prof), "sparse_cosine"
    if model == "JACCARD":
        items = store.token_sets().select("row_idx", word_ids("tokens").alias("tokens"))
        union = rq.seed_token_union(resolved, store.token_sets())
        queries = answered.join(union, "query_id", "left").select(
            "query_id", F.coalesce(word_ids("tokens"), _empty("bigint")).alias("tokens"))
        return items, queries, "jaccard"
    raise ValueError(model)


def sparse_items(rows: DataFrame) -> DataFrame:
    """Every clean row with its sparse vector; rows with no vocabulary term have empty arrays."""
    return rows.select("row_idx", "term_ids", "values")


def sparse_queries(ids: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per request id with its sparse profile folded to arrays (empty when none)."""
    entries = F.array_sort(F.collect_list(F.struct("term_id", F.col("weight").cast("double").alias("v"))))
    folded = profile.groupBy("query_id").agg(entries.alias("_e"))
    return (ids.join(folded, "query_id", "left")
            .select("query_id", F.coalesce(F.col("_e.term_id"), _empty("int")).alias("term_ids"),
                    F.coalesce(F.col("_e.v"), _empty("double")).alias("values")))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a table that several branches of a plan read (to the checkpoint folder)."""
    return df.checkpoint(eager=True)


def seed_candidates(store: FeatureStore, resolved: DataFrame, model: str,
                    n: int = retrieval.TOP_N) -> DataFrame:
    """Exact top-N rows of a model per request."""
    items, queries, kind = seed_queries(store, resolved, model)
    return retrieval.blocked_top_n(items, queries, kind, n, n_items=store.n_rows())


def search_models(store: FeatureStore, searches: dict[str, tuple[DataFrame, DataFrame, str]], n: int, model_col: str) -> DataFrame:
    """Top-N rows of several models' exact searches, with the model's name; they run side by side to keep all cores busy."""
    def search(model):
        found = retrieval.blocked_top_n(*searches[model], n, n_items=store.n_rows())
        return materialize(found.withColumn(model_col, F.lit(model)))

    with ThreadPoolExecutor(max_workers=len(searches)) as pool:
        return reduce(DataFrame.unionByName, pool.map(search, searches))


def audio_similarity(store: FeatureStore, candidates: DataFrame, resolved: DataFrame) -> DataFrame:
    """Cosine of each candidate's audio z-scores with its request's mean seed audio vector."""
    prof = rq.dense_seed_profile(resolved, store.audio_zscores(), "audio", 11, "audio_profile")
    return (candidates.select("query_id", "row_idx").distinct()
            .join(prof.select("query_id", "audio_profile"), "query_id")
            .join(store.audio_zscores(), "row_idx")
            .select("query_id", "row_idx", cosine(F.col("audio_profile"), F.col("audio")).alias("audio_sim")))


def score_seed_candidates(store: FeatureStore, requests: DataFrame, resolved: DataFrame, candidates: DataFrame,
                          cfg: RecConfig, models: Models) -> DataFrame:
    """Seed exclusion, optional outlier filter, then the blended score of every candidate."""
    attrs = store.item_attributes()
    cands = ranking.exclude_seeds(candidates, resolved, attrs)
    if cfg.filter_outliers and models.outliers is not None:
        cands = cands.join(models.outliers.where(F.col("outlier_flag") == -1).select("row_idx"), "row_idx",
                           "left_anti")
    audio_sim = audio_similarity(store, cands, resolved)
    alpha = rq.auto_alpha(resolved, store.lyric_vectors(), store.audio_zscores()) if cfg.auto_alpha else None
    majority = (rq.majority_cluster(resolved, models.clusters)
                if cfg.use_clusters and models.clusters is not None else None)
    assoc = (rq.seed_association_scores(resolved, attrs, models.rules)
             if cfg.use_assoc and models.rules is not None else None)
    return ranking.hybrid_score(cands, rq.distinct_requests(requests), attrs, audio_sim, cfg, alpha=alpha,
                                clusters=models.clusters, majority=majority, assoc=assoc)


def result_rows(store: FeatureStore, picked: DataFrame, scored: DataFrame, models: Models,
                cfg: RecConfig, keys: list[str] = ("query_id",)) -> DataFrame:
    """Picked rows with score parts, catalog columns and model outputs, in the result layout."""
    keys = list(keys)
    genre_col = "playlist_subgenre" if cfg.use_subgenre else "playlist_genre"
    attrs = store.item_attributes()
    df = (picked.select(*keys, "rank", "row_idx")
          .join(scored.drop("in_genre"), keys + ["row_idx"])
          .join(attrs.select("row_idx", "track_name", "track_artist", "playlist_genre", "playlist_subgenre",
                             "track_id"), "row_idx"))
    if models.clusters is not None:
        df = df.join(models.clusters.select("row_idx", "cluster"), "row_idx", "left")
    else:
        df = df.withColumn("cluster", F.lit(None).cast("int"))
    if models.outliers is not None:
        df = df.join(models.outliers.select("row_idx", "outlier_flag", "outlier_score"), "row_idx", "left")
    else:
        df = df.withColumn("outlier_flag", F.lit(None).cast("int")).withColumn("outlier_score",
                                                                              F.lit(None).cast("double"))
    df = df.withColumn("artist", F.col("track_artist")).withColumn("genre", F.col(genre_col))
    extra = [k for k in keys if k != "query_id"]
    return df.select(*[F.col(c) for c in RESULT_COLUMNS], *extra) \
        .withColumn("cluster", F.col("cluster").cast("int")).withColumn("outlier_flag", F.col("outlier_flag").cast("int"))


def recommend_from_seeds(store: FeatureStore, requests: DataFrame, cfg: RecConfig = RecConfig(),
                         models: Models | None = None, resolved: DataFrame | None = None,
                         candidates: DataFrame | None = None) -> DataFrame:
    """K tracks per seed request: retrieve by text, exclude seeds, blend, pick diverse rows, top up."""
    models = models or Models()
    resolved = resolved if resolved is not None else materialize(rq.resolve_seeds(requests, store.track_keys()))
    if candidates is None:
        candidates = materialize(seed_candidates(store, resolved, cfg.model_type, cfg.top_n_candidates))
    scored = materialize(score_seed_candidates(store, requests, resolved, candidates, cfg, models))
    picked = ranking.diversified_top_k(scored, store.item_attributes(), cfg, fill=True)
    return result_rows(store, picked, scored, models, cfg)


def request_rejects(store: FeatureStore, seed_requests: DataFrame | None,
                    prompt_requests: DataFrame | None) -> DataFrame:
    parts = []
    if seed_requests is not None:
        parts.append(rq.seed_request_rejects(seed_requests, rq.resolve_seeds(seed_requests, store.track_keys())))
    if prompt_requests is not None:
        parts.append(rq.prompt_request_rejects(prompt_requests))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- free-text requests -------------------------------------------------------

def prompt_queries(store: FeatureStore, prompts: DataFrame, model: str,
                   encoder: str = PROMPT_ENCODER) -> tuple[DataFrame, DataFrame, str]:
    """(items, queries, kind) of a model's exact search for free-text requests.

    Prompts are cleaned and represented as lyrics are. The sentence models compare
    only vectors of the named ``encoder``, and a missing vector is like nothing.
    """
    from songlens.operators.embeddings import encoder_vectors
    from songlens.operators.models import doc_word_vectors
    model = canonical_model(model)
    cleaned = rq.cleaned_prompts(prompts, store.stop_words())
    ids = cleaned.select("query_id")
    if model == "TFIDF_COSINE":
        weights = rq.prompt_tfidf_vectors(cleaned, store.vocabulary())
        return sparse_items(store.tfidf_rows()), sparse_queries(ids, weights), "sparse_cosine"
    if model == "BOW_COSINE":
        counts = rq.prompt_term_counts(cleaned, store.vocabulary()).withColumnRenamed("count", "weight")
        return sparse_items(store.bow_rows()), sparse_queries(ids, counts), "sparse_cosine"
    if model == "W2V_COSINE":
        profiles = doc_word_vectors(cleaned, store.word_vectors(), key="query_id", text_col="prompt_clean")
        return store.doc_word_vectors().select("row_idx", "vector"), profiles.select("query_id", F.col("vector").alias("profile")), "dense_cosine"
    if model == "JACCARD":
        return (store.token_sets().select("row_idx", word_ids("tokens").alias("tokens")),
                cleaned.select("query_id", word_ids("prompt_tokens").alias("tokens")), "jaccard")
    vectors = encoder_vectors(store.raw("prompt_embeddings"), "query_id", encoder)
    profiles = ids.join(vectors, "query_id", "left").select("query_id", F.coalesce("vector", zeros(EMBEDDING_DIM)).alias("profile"))
    return store.encoder_vectors(encoder), profiles, "dense_cosine" if model == "SBERT_COSINE" else "unit_euclidean"


def prompt_tfidf_candidates(store: FeatureStore, prompts: DataFrame, n: int = retrieval.TOP_N) -> DataFrame:
    return retrieval.blocked_top_n(*prompt_queries(store, prompts, "TFIDF_COSINE"), n, n_items=store.n_rows())


def score_prompt_candidates(store: FeatureStore, prompts: DataFrame, candidates: DataFrame, cfg: RecConfig,
                            models: Models, use_overlap: F.Column | None = None) -> DataFrame:
    cands = candidates
    if cfg.filter_outliers and models.outliers is not None:
        cands = cands.join(models.outliers.where(F.col("outlier_flag") == -1).select("row_idx"), "row_idx",
                           "left_anti")
    cleaned = rq.cleaned_prompts(prompts, store.stop_words())
    return ranking.prompt_score(cands, cleaned, store.item_attributes(), store.token_sets(), cfg,
                                use_overlap=use_overlap)


def recommend_from_text(store: FeatureStore, prompts: DataFrame, cfg: RecConfig, models: Models | None = None,
                        model: str | list[str] | None = "TFIDF_COSINE", encoder: str = PROMPT_ENCODER) -> DataFrame:
    """K tracks per free-text request by one model, by each of a list of models, or routed when ``model`` is None.

    Routing sends lyric searches and prompts of 20 or more words to TF-IDF and
    the rest to sentence vectors. Only the first selection pass runs. Unless one
    model is given, a ``model`` column tells whose list a row is in.
    """
    models = models or Models()
    valid = rq.valid_prompts(prompts)
    if model is None:
        routed = rq.route_prompts(prompts)
        asked = {m: valid.join(routed.where(F.col("model") == m).select("query_id"), "query_id", "left_semi")
                 for m in ("TFIDF_COSINE", "SBERT_COSINE")}
    else:
        asked = {canonical_model(m): valid for m in ([model] if isinstance(model, str) else model)}
    searches = {m: prompt_queries(store, own, m, encoder) for m, own in asked.items()}
    candidates = search_models(store, searches, cfg.top_n_candidates, "model")
    # For word sets the overlap is the text similarity itself and isn't counted twice.
    scored = materialize(score_prompt_candidates(store, valid, candidates, cfg, models, F.col("model") != "JACCARD"))
    keys = ["query_id", "model"]
    picked = ranking.diversified_top_k(scored, store.item_attributes(), cfg, fill=False, keys=tuple(keys))
    found = result_rows(store, picked, scored, models, cfg, keys=keys)
    return found.drop("model") if isinstance(model, str) else found


# -- tournament ---------------------------------------------------------------

def multi_model_lists(store: FeatureStore, requests: DataFrame, cfg: RecConfig, models: Models,
                      model_names: list[str] = MODELS, resolved: DataFrame | None = None,
                      model_col: str = "model") -> DataFrame:
    """Result lists of several retrieval models for every request, keyed by ``(query_id, model_col)``.

    Each model runs its own exact search; the candidates of all models are then
    excluded, scored and selected in one plan (scoring does not depend on the
    model beyond ``text_sim``), so adding a model adds one search, not a
    whole pipeline.
    """
    resolved = resolved if resolved is not None else materialize(rq.resolve_seeds(requests, store.track_keys()))
    cands = search_models(store, {m: seed_queries(store, resolved, m) for m in model_names}, cfg.top_n_candidates, model_col)
    keys = ["query_id", model_col]
    scored = materialize(score_seed_candidates(store, requests, resolved, cands, cfg, models))
    picked = ranking.diversified_top_k(scored, store.item_attributes(), cfg, fill=True, keys=tuple(keys))
    return materialize(result_rows(store, picked, scored, models, cfg, keys=keys))


def tournament_lists(store: FeatureStore, requests: DataFrame, cfg: RecConfig, models: Models,
                     model_names: list[str] = MODELS) -> DataFrame:
    """Result lists of every model for every request, with a ``model`` column."""
    return multi_model_lists(store, requests, cfg, models, model_names)


def composite_score() -> F.Column:
    """What a model's list is worth in the tournament."""
    return (0.45 * F.col("norm_mean_score") + 0.35 * F.col("playlist_precision") + 0.10 * F.col("diversity")
            + 0.10 * F.col("novelty"))


def tournament_scoreboard(store: FeatureStore, requests: DataFrame, lists: DataFrame,
                          model_names: list[str] = MODELS) -> DataFrame:
    """Per request and model: composite of normalized score, playlist precision, diversity, novelty."""
    from pyspark.sql import Window

    from songlens.operators import metrics
    resolved = rq.resolve_seeds(requests, store.track_keys())
    attrs = store.item_attributes()
    keys = ["query_id", "model"]
    board = _answered(resolved).select(
        "query_id", F.posexplode(F.array(*[F.lit(m) for m in model_names])).alias("_order", "model"))
    normed = metrics.minmax_normalize(lists, keys)
    with_pop = normed.join(attrs.select("row_idx", "track_popularity"), "row_idx")
    per_list = with_pop.groupBy(*keys).agg(
        F.avg("norm_score").alias("norm_mean_score"),
        (F.count_distinct(F.coalesce(F.col("track_artist"), F.lit("\u0000null"))) / F.count(F.lit(1))).alias("diversity"),
        F.avg(F.lit(1.0) - F.coalesce(F.col("track_popularity"), F.lit(0.0)) / 100.0).alias("novelty"),
        F.avg("score").alias("mean_score_raw"))
    rel = metrics.playlist_relevance(lists, resolved, attrs, keys)
    df = (board.join(per_list, keys, "left").join(rel.select(*keys, F.col("precision").alias("playlist_precision"),
                                                            F.col("hit_rate").alias("playlist_hit_rate")), keys, "left")
          .fillna(0.0, ["norm_mean_score", "diversity", "novelty", "mean_score_raw", "playlist_precision",
                        "playlist_hit_rate"]))
    df = df.withColumn("composite", composite_score())
    w = Window.partitionBy("query_id").orderBy(F.col("composite").desc(), F.col("_order").asc())
    return df.select("query_id", "model", F.row_number().over(w).cast("int").alias("model_rank"), "composite",
                     "norm_mean_score", "playlist_precision", "playlist_hit_rate", "diversity", "novelty",
                     "mean_score_raw")


def tournament_winner(scoreboard: DataFrame, lists: DataFrame) -> DataFrame:
    winners = scoreboard.where(F.col("model_rank") == 1).select("query_id", "model")
    return lists.join(winners, ["query_id", "model"], "left_semi").select(*RESULT_COLUMNS, "model")


# -- batch answers with saved outputs -------------------------------------------------

def answer_seed_requests(store: FeatureStore, requests: DataFrame, cfg: RecConfig = RecConfig(),
                         models: Models | None = None, name: str = "seed_results") -> DataFrame:
    """Validate a batch of seed requests, save the rejects, answer the rest in one plan and save the results.

    Rejected requests (no seed names a catalog row) go to ``<name>_rejects`` so
    the rest of the batch proceeds; results are saved keyed by query_id and rank.
    """
    from songlens.plans.outputs import save_table
    resolved = materialize(rq.resolve_seeds(requests, store.track_keys()))
    save_table(store, rq.seed_request_rejects(requests, resolved), name + "_rejects")
    results = recommend_from_seeds(store, requests, cfg, models, resolved=resolved)
    return save_table(store, results.repartition("query_id").sortWithinPartitions("query_id", "rank"), name)


def answer_prompt_requests(store: FeatureStore, prompts: DataFrame, cfg: RecConfig, models: Models | None = None,
                           model: str | list[str] | None = "TFIDF_COSINE", name: str = "prompt_results",
                           encoder: str = PROMPT_ENCODER) -> DataFrame:
    """Validate free-text requests, save the rejects (blank prompts), answer the rest and save the results."""
    from songlens.plans.outputs import save_table
    save_table(store, rq.prompt_request_rejects(prompts), name + "_rejects")
    results = recommend_from_text(store, prompts, cfg, models, model, encoder)
    order = [c for c in ("query_id", "model", "rank") if c in results.columns]
    return save_table(store, results.repartition("query_id").sortWithinPartitions(*order), name)
