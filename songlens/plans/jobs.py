"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Input tables are Parquet files named ``<table>.parquet`` in ``data_dir``:
``song_catalog``, ``stop_words``, ``seed_requests``, ``prompt_requests``,
``track_feedback``, ``lyric_embeddings`` and ``prompt_embeddings``. Jobs that recommend use the models
trained by the feature store (k-means clusters, isolation-forest outliers and
association rules); the functions in :mod:`songlens.plans.recommend` and
:mod:`songlens.plans.evaluate` accept any other model tables.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.config import AUDIO_COLUMNS, EMBEDDING_DIM, MODELS, PROMPT_CONFIG, PROMPT_ENCODER, TOURNAMENT_CONFIG, RecConfig
from songlens.functions.vectors import unit
from songlens.operators import audio as audio_ops
from songlens.operators import evaluation as ev
from songlens.operators import feedback as fb
from songlens.operators import ranking, reports, retrieval
from songlens.operators import requests as rq
from songlens.operators import rules as rules_ops
from songlens.plans import evaluate as evp
from songlens.plans import recommend as rec
from songlens.plans.outputs import save_csv, save_report, save_table
from songlens.plans.store import FeatureStore


def _store(spark: SparkSession, data_dir: str) -> FeatureStore:
    return FeatureStore.open(spark, data_dir)


# -- catalog and text features ----------------------------------------------------

def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean English catalog with cleaned lyrics and row_idx, saved as a table."""
    return _store(spark, data_dir).clean_catalog()


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    from songlens.operators.catalog import language_filter as keep_english
    return keep_english(_store(spark, data_dir).raw("song_catalog"))


def clean_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from songlens.operators.catalog import cleaned_lyrics_table
    st = _store(spark, data_dir)
    return cleaned_lyrics_table(st.raw("song_catalog"), st.stop_words())


def track_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).track_keys()


def token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).token_sets()


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).vocabulary()


def bow_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).bow()


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).tfidf()


def export_clean_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean catalog as headed CSV and return the files read back as text."""
    from songlens.sources.csv_io import read_catalog_csv_as_text
    st = _store(spark, data_dir)
    return read_catalog_csv_as_text(spark, save_csv(st, st.clean_catalog(), "clean_catalog"))


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every per-row feature table once; returns one row per table with its row count."""
    st = _store(spark, data_dir)
    tables = {
        "clean_catalog": st.clean_catalog, "track_keys": st.track_keys, "token_sets": st.token_sets,
        "vocabulary": st.vocabulary, "bow": st.bow, "tfidf": st.tfidf, "audio_medians": st.audio_medians,
        "audio_zscores": st.audio_zscores, "lyric_vectors": st.lyric_vectors,
        "lyric_vector_rejects": st.lyric_vector_rejects, "word_vectors": st.word_vectors,
        "doc_word_vectors": st.doc_word_vectors, "audio_clusters": st.clusters,
        "isolation_outliers": st.outliers, "cooccurrence": st.cooccurrence, "association_rules": st.rules,
    }
    rows = [(name, build().count()) for name, build in tables.items()]
    return (st.manifest().where("up_to_date").join(spark.createDataFrame(rows, "table string, n_rows long"), "table")
            .select("table", "path", F.map_keys("inputs").alias("made_of"), "n_rows"))


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved feature tables, the input tables each was made of, and whether these have changed since."""
    return _store(spark, data_dir).manifest()


# -- audio -----------------------------------------------------------------------

def audio_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).audio_medians()


def approx_audio_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return audio_ops.approx_medians(_store(spark, data_dir).clean_catalog())


def audio_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).audio_zscores()


# -- vectors and models -------------------------------------------------------------

def current_lyric_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).lyric_vectors()


def lyric_vector_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).lyric_vector_rejects()


def sentence_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lyrics encoded with the built-in hashing encoder (swap in any encoder)."""
    from songlens.operators.embeddings import HashingTextEncoder
    return _store(spark, data_dir).sentence_vectors(HashingTextEncoder)


def encode_missing_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sentence vector for every lyric and prompt that has none, from how words shape the vectors of the others.

    The learned word weights are saved with the catalog's features, so later
    prompts are encoded without learning again.
    """
    from songlens.operators.embeddings import encoder_vectors
    from songlens.operators.text_encoder import encode_texts
    from songlens.operators.text_features import sparse_rows
    st = _store(spark, data_dir)
    known = F.when(F.exists("vector", lambda x: x != 0), F.col("vector")).alias("vector")
    lyrics = (st.clean_catalog().select("row_idx").join(st.tfidf_rows(), "row_idx", "left").join(st.encoder_vectors(PROMPT_ENCODER), "row_idx", "left")
              .select(F.lit("lyrics").alias("kind"), F.col("row_idx").cast("string").alias("id"), "term_ids", "values", known))
    prompts = rq.cleaned_prompts(st.raw("prompt_requests"), st.stop_words())
    prompts = (prompts.select("query_id").join(sparse_rows(rq.prompt_tfidf_vectors(prompts, st.vocabulary()), "weight", "query_id"), "query_id", "left")
               .join(encoder_vectors(st.raw("prompt_embeddings"), "query_id", PROMPT_ENCODER), "query_id", "left")
               .select(F.lit("prompt").alias("kind"), F.col("query_id").alias("id"), "term_ids", "values", known))
    texts = rec.materialize(lyrics.unionByName(prompts).withColumns({
        "term_ids": F.coalesce("term_ids", F.expr("CAST(array() AS array<int>)")), "values": F.coalesce("values", F.expr("CAST(array() AS array<double>)"))}))
    saved = st.word_weights(texts.where("vector IS NOT NULL")).orderBy("term_id").select("weights").collect()
    weights = np.array([row["weights"] for row in saved]).reshape(-1, EMBEDDING_DIM)
    return encode_texts(texts.where("vector IS NULL"), weights).select("kind", "id", "embedding")


def word_vectors_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).word_vectors()


def doc_word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).doc_word_vectors()


def audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).clusters()


def isolation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).outliers()


def cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).cooccurrence()


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).rules()


# -- requests ----------------------------------------------------------------------

def _seeds(st: FeatureStore) -> DataFrame:
    return st.raw("seed_requests")


def _resolved(st: FeatureStore) -> DataFrame:
    return rq.resolve_seeds(_seeds(st), st.track_keys())


def resolve_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolved(_store(spark, data_dir))


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rec.request_rejects(st, st.raw("seed_requests"), st.raw("prompt_requests"))


def seed_tfidf_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rq.sparse_seed_profiles(_resolved(st), st.tfidf_rows(), "weight")


def seed_dense_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rq.seed_dense_profiles(_resolved(st), st.lyric_vectors(), st.audio_zscores())


def seed_token_union(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rq.seed_token_union(_resolved(st), st.token_sets())


def auto_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rq.auto_alpha(_resolved(st), st.lyric_vectors(), st.audio_zscores())


def majority_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rq.majority_cluster(_resolved(st), st.clusters())


def seed_association_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rq.seed_association_scores(_resolved(st), st.item_attributes(), st.rules())


def route_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.route_prompts(_store(spark, data_dir).raw("prompt_requests"))


def prompt_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rq.prompt_tfidf_vectors(rq.cleaned_prompts(st.raw("prompt_requests"), st.stop_words()), st.vocabulary())


# -- retrieval ------------------------------------------------------------------------

def _knn(spark, data_dir, model):
    st = _store(spark, data_dir)
    return rec.seed_candidates(st, _resolved(st), model)


def knn_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn(spark, data_dir, "TFIDF_COSINE")


def knn_bow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn(spark, data_dir, "BOW_COSINE")


def knn_dense_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn(spark, data_dir, "SBERT_COSINE")


def knn_dense_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn(spark, data_dir, "SBERT_EUCLIDEAN")


def knn_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn(spark, data_dir, "JACCARD")


def knn_word_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn(spark, data_dir, "W2V_COSINE")


def approx_knn_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    from songlens.operators.approx import approx_top_n
    st = _store(spark, data_dir)
    items, queries, _ = rec.seed_queries(st, _resolved(st), "SBERT_COSINE")
    return approx_top_n(items, queries, retrieval.TOP_N)


def audio_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    resolved = _resolved(st)
    return rec.audio_similarity(st, rec.seed_candidates(st, resolved, "SBERT_COSINE"), resolved)


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    from songlens.operators.pairs import seed_pair_similarity
    st = _store(spark, data_dir)
    return seed_pair_similarity(_resolved(st), st.tfidf_rows(), st.token_sets())


def exclude_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    resolved = _resolved(st)
    return ranking.exclude_seeds(rec.seed_candidates(st, resolved, "SBERT_COSINE"), resolved, st.item_attributes())


# -- recommendation with trained models -----------------------------------------------

def _trained(st: FeatureStore) -> rec.Models:
    return rec.Models.trained(st)


def hybrid_score(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    resolved = _resolved(st)
    cands = rec.seed_candidates(st, resolved, "SBERT_COSINE")
    return rec.score_seed_candidates(st, _seeds(st), resolved, cands, RecConfig(), _trained(st))


def recommend_from_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rec.answer_seed_requests(st, _seeds(st), RecConfig(), _trained(st))


def recommend_from_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed requests answered from saved features, learned clusters and outlier scores.

    What an earlier session saved for the same input files is read, not built again.
    """
    st = FeatureStore(spark, data_dir)
    return rec.answer_seed_requests(st, _seeds(st), RecConfig(), rec.Models(st.clusters(), st.outliers()))


def recommend_from_text_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return rec.answer_prompt_requests(st, st.raw("prompt_requests"), PROMPT_CONFIG, _trained(st), "TFIDF_COSINE")


def recommend_from_text_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompts answered by sentence vectors, from the encoder that made those of the lyrics."""
    st = _store(spark, data_dir)
    return rec.answer_prompt_requests(st, st.raw("prompt_requests"), PROMPT_CONFIG, rec.Models(st.clusters(), st.outliers()), "SBERT_COSINE")


def recommend_from_text_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prompt answered by each of the six text models, for choosing between them."""
    st = _store(spark, data_dir)
    found = rec.answer_prompt_requests(st, st.raw("prompt_requests"), PROMPT_CONFIG, rec.Models(st.clusters(), st.outliers()), MODELS)
    return found.select("query_id", "model", *rec.RESULT_COLUMNS[1:])


def recommend_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompts routed per request: TF-IDF for lyric searches and long prompts, else sentence vectors."""
    st = _store(spark, data_dir)
    return rec.recommend_from_text(st, st.raw("prompt_requests"), PROMPT_CONFIG, _trained(st), None)


def seed_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    lists = rec.tournament_lists(st, _seeds(st), TOURNAMENT_CONFIG, _trained(st))
    save_table(st, lists.repartition("query_id").sortWithinPartitions("query_id", "model", "rank"), "seed_tournament_lists")
    board = rec.tournament_scoreboard(st, _seeds(st), lists)
    return save_table(st, board.repartition("query_id").sortWithinPartitions("query_id", "model_rank"),
                      "seed_tournament")


def track_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 songs most like each track: 0.8 x lyric similarity + 0.2 x audio similarity."""
    from songlens.operators.neighbors import nearest_songs
    st = _store(spark, data_dir)

    def weighted(vector, share):
        return F.transform(unit(F.col(vector)), lambda x: x * math.sqrt(share))

    # The dot product of two such vectors is the weighted sum of both cosines.
    tracks = (st.clean_catalog().where("track_id IS NOT NULL").groupBy("track_id").agg(F.min("row_idx").alias("row_idx"))
              .join(st.lyric_vectors().where("has_vector"), "row_idx").join(st.audio_zscores(), "row_idx").join(st.track_keys(), "row_idx")
              .select("track_id", "canonical_key", F.concat(weighted("embedding", 0.8), weighted("audio", 0.2)).alias("vector")))
    found = nearest_songs(tracks)
    return save_table(st, found.repartition("track_id").sortWithinPartitions("track_id", "neighbor_rank"), "track_neighbors")


def compare_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of every playlist's query by genre and by subgenre, saved as CSV with their means per label."""
    st = _store(spark, data_dir)
    found = save_report(st, evp.compare_genre_labels(st, rec.Models()), "genre_label_metrics")
    save_report(st, found.groupBy("label").agg(*[F.avg(c).alias(c) for c in ("precision", "recall", "hit_rate", "ndcg")]), "genre_label_means")
    return found


def offline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, sample queries, evaluate six models, baselines and ablations; export every report.

    Returns the model summary; each CSV report replaces the one before, under the
    store's ``outputs`` folder.
    """
    st = _store(spark, data_dir)
    models = _trained(st)
    queries = evp.default_queries(st, use_split=True)
    per_query, lists = evp.evaluate_queries(st, queries, models)
    summary = evp.model_summary(per_query, evp.catalog_coverage(st, lists, MODELS))
    baselines = evp.evaluate_baselines(st, queries)
    abl_summary, abl_per_query = evp.ablation_study(st, queries, models)
    for name, df in [("queries", queries.withColumn("seeds", F.array_join("seeds", " | "))),
                     ("per_query_metrics", per_query), ("model_summary", summary),
                     ("baseline_metrics", baselines), ("ablation_summary", abl_summary),
                     ("ablation_per_query", abl_per_query), ("failure_cases", evp.failure_cases(per_query))]:
        save_csv(st, df, f"offline_{name}")
    return summary


# -- feedback --------------------------------------------------------------------------

def latest_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.latest_votes(_store(spark, data_dir).raw("track_feedback"))


def votes_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current likes and dislikes of each catalog track over all requests."""
    st = _store(spark, data_dir)
    return fb.votes_per_track(fb.votes_with_track(fb.latest_votes(st.raw("track_feedback")), st.raw("song_catalog")))


def votes_without_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current votes whose key names no catalog track."""
    st = _store(spark, data_dir)
    votes = fb.votes_with_track(fb.latest_votes(st.raw("track_feedback")), st.raw("song_catalog"))
    return votes.where("track_id IS NULL").select("query_id", "track_key", "vote", "ts", "event_id")


def feedback_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.feedback_rejects(_store(spark, data_dir).raw("track_feedback"))


def feedback_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.success_rate(fb.latest_votes(_store(spark, data_dir).raw("track_feedback")))


# -- reports ------------------------------------------------------------------------------

def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return save_report(st, reports.top_outliers(st.clean_catalog(), st.outliers()), "top_outliers")


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return save_report(st, reports.cluster_assignments(st.clean_catalog(), st.clusters()), "cluster_assignments")


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return save_report(st, reports.top_rules(st.rules()), "top_rules")


def genre_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_catalog(_store(spark, data_dir).clean_catalog())


def popular_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.popular_per_genre(_store(spark, data_dir).clean_catalog())


def feature_status(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return reports.feature_status(st.rules(), st.outliers(), st.n_rows())


def eligible_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.eligible_groups(_store(spark, data_dir).clean_catalog())


def split_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.split_groups(_store(spark, data_dir).clean_catalog())


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.majority_label(_store(spark, data_dir).clean_catalog())


def group_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return ev.group_queries(st.clean_catalog(), st.track_keys())


def genre_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return ev.genre_queries(st.clean_catalog(), st.track_keys())


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    q = ev.group_queries(st.clean_catalog(), st.track_keys())
    return ev.relevant_items(q, rq.resolve_seeds(q, st.track_keys()), st.clean_catalog())


def _baseline(spark, data_dir, fn):
    st = _store(spark, data_dir)
    q = ev.group_queries(st.clean_catalog(), st.track_keys())
    return fn(q, rq.resolve_seeds(q, st.track_keys()), st.item_attributes())


def baseline_random(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baseline(spark, data_dir, ev.baseline_random)


def baseline_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baseline(spark, data_dir, ev.baseline_popular)


def baseline_same_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baseline(spark, data_dir, ev.baseline_same_genre)


def baseline_same_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baseline(spark, data_dir, ev.baseline_same_artist)


def evaluate_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    return save_report(st, evp.evaluate_baselines(st, ev.group_queries(st.clean_catalog(), st.track_keys())),
                       "baseline_metrics")


# -- streams -------------------------------------------------------------------------------

def feedback_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current votes maintained from the feedback stream (runs over everything available)."""
    from songlens.streaming.feedback_stream import run_upsert
    return run_upsert(_store(spark, data_dir), data_dir)[0]


def daily_feedback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day likes, dislikes and voting requests from the feedback stream."""
    from songlens.streaming.feedback_stream import run_daily_counts
    return run_daily_counts(_store(spark, data_dir), data_dir)


def seed_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed requests answered as they arrive, with the trained models."""
    from songlens.streaming.requests_stream import answer_seed_stream
    return answer_seed_stream(_store(spark, data_dir), data_dir)


# -- evaluation with trained models ------------------------------------------------------

def _evaluation(st: FeatureStore):
    def run():
        per_query, lists = evp.evaluate_queries(st, ev.group_queries(st.clean_catalog(), st.track_keys()),
                                                _trained(st))
        return rec.materialize(per_query), lists
    return st.value("trained_evaluation", run)


def evaluate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-query metrics of six models (trained clusters), saved as CSV without the lists."""
    st = _store(spark, data_dir)
    return save_report(st, _evaluation(st)[0], "per_query_metrics")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _store(spark, data_dir)
    per_query, lists = _evaluation(st)
    return save_report(st, evp.model_summary(per_query, evp.catalog_coverage(st, lists, MODELS)), "model_summary")


def catalog_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog exported as CSV, read back with typed columns (a CSV-to-Spark import)."""
    from songlens.sources.csv_io import catalog_csv_scan as scan
    st = _store(spark, data_dir)
    return scan(spark, save_csv(st, st.clean_catalog(), "clean_catalog_scan"))


def import_catalog(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Load raw catalog exports from ``path`` as the new version of a saved table; broken records are saved beside it."""
    from songlens.sources.csv_io import import_catalog_csv
    st = _store(spark, data_dir)
    rows, rejected = import_catalog_csv(spark, path)
    save_table(st, rejected, "imported_catalog_rejects")
    return save_table(st, rows, "imported_catalog")
