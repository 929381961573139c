"""Free-text requests by every model, against sums written out in Python."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from songlens.config import MODELS, PROMPT_CONFIG
from songlens.operators import requests as rq
from songlens.operators import retrieval
from songlens.plans import recommend as rec
from songlens.plans.store import FeatureStore


@pytest.fixture(scope="module")
def store(spark, sf001):
    return FeatureStore.open(spark, sf001)


def _cosine(a, b):
    lengths = np.linalg.norm(a) * np.linalg.norm(b)
    return float(a @ b / lengths) if lengths else 0.0


def _encoded(path, key):
    """Valid vectors of the prompts' encoder by key, straight from the file."""
    rows = pd.read_parquet(path)
    rows = rows[(rows.encoder == "text-enc-a") & rows.embedding.notna()]
    found = {k: np.asarray(v, float) for k, v in zip(rows[key], rows.embedding)}
    return {k: v for k, v in found.items() if len(v) == 64 and np.isfinite(v).all() and v.any()}


def _similarities(store, folder, model, prompts):
    """text_sim of every prompt with every catalog row."""
    clean = store.clean_catalog().select("row_idx", "track_id", "lyrics_clean").toPandas()
    if model.startswith("SBERT"):
        asked, held = _encoded(f"{folder}/prompt_embeddings.parquet", "query_id"), _encoded(f"{folder}/lyric_embeddings.parquet", "track_id")

        def compare(query_id, _, row):
            a, b = asked.get(query_id), held.get(row.track_id)
            if a is None or b is None:
                return 0.0
            return _cosine(a, b) if model == "SBERT_COSINE" else 1 / (1 + float(np.linalg.norm(a / np.linalg.norm(a) - b / np.linalg.norm(b))))
    elif model == "JACCARD":
        def compare(_, text, row):
            a, b = set(text.split()), set(row.lyrics_clean.split())
            return len(a & b) / len(a | b) if a | b else 0.0
    elif model == "W2V_COSINE":
        words = {r.word: np.array(r.vector, float) for r in store.word_vectors().collect()}

        def mean(text):
            return sum((words[w] for w in text.split() if w in words), np.zeros(100))

        rows = {r.row_idx: mean(r.lyrics_clean) for r in clean.itertuples()}

        def compare(_, text, row):
            return _cosine(mean(text), rows[row.row_idx])
    else:
        terms = {r.term: (r.term_id, r.idf if model == "TFIDF_COSINE" else 1.0) for r in store.vocabulary().collect()}

        def weigh(text):
            out = np.zeros(len(terms))
            tokens = [w for part in text.split() for w in part.replace("'", " ").split() if len(w) > 1]
            for term in tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]:
                if term in terms:
                    out[terms[term][0]] += terms[term][1]
            return out

        rows = {r.row_idx: weigh(r.lyrics_clean) for r in clean.itertuples()}

        def compare(_, text, row):
            return _cosine(weigh(text), rows[row.row_idx])
    return {q: {row.row_idx: compare(q, text, row) for row in clean.itertuples()} for q, text in prompts.items()}


@pytest.mark.parametrize("model", MODELS)
def test_candidates_match_bruteforce(store, sf001, model):
    prompts = store.raw("prompt_requests")
    cleaned = {r.query_id: r.prompt_clean for r in rq.cleaned_prompts(prompts, store.stop_words()).collect()}
    expected = _similarities(store, sf001, model, cleaned)
    got = retrieval.blocked_top_n(*rec.prompt_queries(store, prompts, model), 20).toPandas()
    assert set(got.query_id) == set(expected)
    for query_id, own in got.sort_values("cand_rank").groupby("query_id"):
        sims = expected[query_id]
        best = sorted(sims, key=lambda r: (-round(sims[r], 9), r))[:20]
        assert np.allclose(own.text_sim, [sims[r] for r in best], atol=1e-6)
        assert np.allclose(own.text_sim, [sims[r] for r in own.row_idx], atol=1e-6)


def test_lyrics_as_prompt_find_their_track_in_any_case(spark, store):
    rows = store.clean_catalog().where(F.size(F.split("lyrics_clean", " ")) > 30).orderBy("row_idx").limit(3).collect()
    prompts = spark.createDataFrame([(f"{r.row_idx}-{case}", None, getattr(r.lyrics_clean, case)(), True) for r in rows for case in ("lower", "upper")],
                                    "query_id string, selected_genre string, query_text string, lyrics_mode boolean")
    for model in ("TFIDF_COSINE", "BOW_COSINE", "W2V_COSINE", "JACCARD"):
        top = retrieval.blocked_top_n(*rec.prompt_queries(store, prompts, model), 1).collect()
        assert len(top) == 6 and all(r.text_sim == pytest.approx(1, abs=1e-6) for r in top)


def test_scores_of_all_models(store):
    """Scores follow the similarity, the genre terms and, except for word sets, the shared words."""
    prompts = store.raw("prompt_requests")
    outliers = store.clean_catalog().select("row_idx", F.lit(0.0).alias("outlier_score"), F.when(F.col("row_idx") % 5 == 0, -1).otherwise(1).alias("outlier_flag"))
    got = rec.recommend_from_text(store, prompts, PROMPT_CONFIG, rec.Models(None, outliers), MODELS).toPandas()
    words = {r.row_idx: set(r.tokens) for r in store.token_sets().collect()}
    asked = {r.query_id: r for r in rq.cleaned_prompts(prompts, store.stop_words()).collect()}
    assert set(got.model) == set(MODELS) and (got.row_idx % 5 != 0).all()
    for r in got.itertuples():
        own = set(asked[r.query_id].prompt_tokens)
        overlap = len(own & words[r.row_idx]) / len(own | words[r.row_idx]) if own and r.model != "JACCARD" else 0.0
        chosen = asked[r.query_id].selected_genre
        in_genre = chosen is not None and r.playlist_genre.strip().lower() == chosen.strip().lower()
        assert math.isclose(r.score, r.text_sim + (0.025 if in_genre else -0.03) + 0.1 * overlap, abs_tol=1e-9)
    assert got.groupby(["query_id", "model"])["rank"].apply(lambda x: sorted(x) == list(range(1, len(x) + 1))).all()


def test_requests_share_copies_of_the_catalog():
    chunks, blocks = retrieval.cell_grid(n_items=1_000_000, n_queries=10_000, cores=8)
    assert (chunks, blocks) == (50, 3)
