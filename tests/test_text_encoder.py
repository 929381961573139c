"""The learned text encoder against a direct solution, and against the word hash on texts that it never saw."""

import numpy as np
from pyspark.sql import functions as F

from songlens.config import EMBEDDING_DIM, PROMPT_ENCODER
from songlens.operators import text_encoder
from songlens.operators.embeddings import HashingTextEncoder, encoder_vectors
from songlens.operators.requests import valid_prompts
from songlens.operators.text_encoder import encode_texts, learn_word_weights
from songlens.plans import jobs
from songlens.plans.store import FeatureStore

SCHEMA = "term_ids array<int>, values array<double>, vector array<double>"


def _unit(rows):
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def test_weights_solve_the_least_squares_problem(spark):
    pick = np.random.default_rng(1)
    n, terms = 700, 90
    x = _unit(np.where(pick.random((n, terms)) < 0.1, pick.random((n, terms)), 0))
    x[5] = 0
    v = _unit(x @ pick.normal(size=(terms, EMBEDDING_DIM)) + 0.1 * pick.normal(size=(n, EMBEDDING_DIM)))
    rows = [(np.flatnonzero(a).tolist(), a[a != 0].tolist(), b.tolist()) for a, b in zip(x, v)]
    texts = spark.createDataFrame(rows, SCHEMA).repartition(3)
    weights = learn_word_weights(texts, terms)
    exact = np.linalg.solve(x.T @ x + np.eye(terms), x.T @ v)
    assert np.allclose(weights, exact, atol=1e-5)
    got = encode_texts(spark.createDataFrame(rows[:20], SCHEMA).coalesce(1), weights).toPandas()
    assert np.allclose(np.vstack(got["embedding"]), _unit(x[:20] @ exact), atol=1e-5)


def test_all_vector_elements_are_solved_for_in_few_passes(spark, monkeypatch):
    pick = np.random.default_rng(3)
    n, terms = 3000, 800
    x = np.where(pick.random((n, terms)) < 0.1, pick.random((n, terms)), 0)
    v = pick.normal(size=(n, EMBEDDING_DIM))
    texts = spark.createDataFrame([(np.flatnonzero(a).tolist(), a[a != 0].tolist(), b.tolist()) for a, b in zip(x, v)], SCHEMA)
    passes, add_up = [], text_encoder._term_sums
    monkeypatch.setattr(text_encoder, "_term_sums", lambda *given: passes.append(1) or add_up(*given))
    weights = learn_word_weights(texts, terms)
    assert np.allclose(weights, np.linalg.solve(x.T @ x + np.eye(terms), x.T @ v), atol=1e-5)
    assert len(passes) <= 15


def test_held_out_texts_are_found_by_their_predicted_vectors(spark):
    """Made-up texts whose vectors follow their words: the true vector is the nearest of all for nearly every text."""
    pick = np.random.default_rng(2)
    n, terms = 900, 120
    counts = pick.poisson(0.08, (n, terms)).astype(float)
    counts[:, 0] += 1
    x = _unit(counts)
    v = _unit(counts @ pick.normal(size=(terms, EMBEDDING_DIM)) + 0.5 * pick.normal(size=(n, EMBEDDING_DIM)))
    texts = spark.createDataFrame([(np.flatnonzero(a).tolist(), a[a != 0].tolist(), b.tolist()) for a, b in zip(x, v)], SCHEMA).coalesce(1)
    weights = learn_word_weights(texts.limit(600), terms)
    hashed = HashingTextEncoder().encode([" ".join(f"w{t}" for t in np.repeat(np.arange(terms), row.astype(int))) for row in counts])[600:]
    predicted = np.vstack(encode_texts(texts, weights).toPandas()["embedding"])[600:]
    found = [(np.argmax(_unit(own) @ v[600:].T, 1) == np.arange(300)).mean() for own in (predicted, hashed)]
    assert found[0] > 0.9 > 0.1 > found[1]


def test_exactly_the_texts_without_a_vector_get_one(spark, data_root):
    folder = f"{data_root}/odd"
    store = FeatureStore.open(spark, folder)
    found = jobs.encode_missing_texts(spark, folder).toPandas()
    lyrics, prompts = found[found.kind == "lyrics"], found[found.kind == "prompt"]
    missing = store.encoder_vectors(PROMPT_ENCODER).where(F.forall("vector", lambda x: x == 0)).count()
    assert len(lyrics) == lyrics.id.nunique() == missing > 0
    known = encoder_vectors(store.raw("prompt_embeddings"), "query_id", PROMPT_ENCODER)
    asked = valid_prompts(store.raw("prompt_requests"))
    assert sorted(prompts.id) == sorted(r.query_id for r in asked.join(known, "query_id", "left_anti").collect())
    length = np.linalg.norm(np.vstack(found.embedding), axis=1)
    assert ((np.abs(length - 1) < 1e-5) | (length == 0)).all()


def test_word_weights_are_saved_by_a_session_without_arrow(spark, sf001, tmp_tables):
    store = FeatureStore(spark, sf001, location=f"{tmp_tables}/store")
    texts = spark.createDataFrame([([0, 1], [0.6, 0.8], [1.0] * EMBEDDING_DIM)], SCHEMA)
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        weights = store.word_weights(texts).orderBy("term_id").select("weights").collect()
    finally:
        spark.conf.set(setting, before)
    assert np.allclose([w.weights for w in weights[:3]], np.outer([0.3, 0.4, 0], np.ones(EMBEDDING_DIM)))
