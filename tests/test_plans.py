"""Physical plans: pruned scans, pushed filters, bounded ranking windows, no Cartesian products."""

import pytest
from pyspark.sql import functions as F

from songlens.operators import requests as rq
from songlens.plans import recommend as rec
from songlens.plans.store import FeatureStore


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark, sf01):
    return FeatureStore.open(spark, sf01)


def test_language_filter_pushes_null_check_and_prunes(store):
    from songlens.operators.catalog import language_filter
    plan = _plan(language_filter(store.raw("song_catalog")).select("track_id"))
    assert "PushedFilters: [IsNotNull(language), IsNotNull(lyrics)]" in plan
    assert "ReadSchema: struct<track_id:string,lyrics:string,language:string>" in plan


def test_candidate_ranking_uses_partial_limit(store):
    from songlens.operators import retrieval
    resolved = rq.resolve_seeds(store.raw("seed_requests"), store.track_keys())
    items, queries, kind = rec.seed_queries(store, resolved, "SBERT_COSINE")
    plan = _plan(retrieval.blocked_top_n(items, queries, kind, 200))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_recommendation_plan_has_no_cartesian_or_row_udf(store):
    resolved = rq.resolve_seeds(store.raw("seed_requests"), store.track_keys())
    cands = rec.seed_candidates(store, resolved, "SBERT_COSINE")
    scored = rec.score_seed_candidates(store, store.raw("seed_requests"), resolved, cands, rec.RecConfig(),
                                       rec.Models())
    plan = _plan(scored)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_lyrics_are_cleaned_once(store):
    from songlens.operators.catalog import clean_rows, language_filter
    from songlens.functions.text import clean_lyrics
    raw = store.raw("song_catalog")
    once = language_filter(raw).select(clean_lyrics(F.col("lyrics"), ["the"]).alias("cleaned"))
    count = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(")
    assert count(clean_rows(raw, ["the"])) == count(once)


def _shuffled(plan):
    """Rows written to shuffles by an executed plan."""
    name, metrics = plan.nodeName(), plan.metrics()
    if name.startswith("AdaptiveSparkPlan"):
        return _shuffled(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _shuffled(plan.plan())
    own = metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") else 0
    children = plan.children()
    return own + sum(_shuffled(children.apply(i)) for i in range(children.size()))


def test_pairs_within_one_playlist_are_not_shuffled(spark):
    from songlens.operators import rules
    clean = spark.createDataFrame([("p", f"t{i}") for i in range(300)], "playlist_id string, track_id string")
    pairs = rules.cooccurrence_counts(clean)
    assert len(pairs.collect()) == 300 * 299
    assert _shuffled(pairs._jdf.queryExecution().executedPlan()) < 10_000


def test_rules_count_few_partners_of_a_single_playlist(spark):
    from songlens.operators import rules
    shared = [(p, f"s{i}") for p in "pq" for i in range(40)]
    clean = spark.createDataFrame(shared + [(p, f"{p}{i}") for p in "pq" for i in range(300)], "playlist_id string, track_id string")
    found = rules.association_rules(clean)
    assert len(found.collect()) == 640 * 50
    assert _shuffled(found._jdf.queryExecution().executedPlan()) < 45_000


def test_word_means_and_term_counts_stay_with_their_rows(spark):
    """Only single words leave the JVM, and no row is shuffled."""
    from songlens.operators import models, text_features
    clean = spark.createDataFrame([(0, "red blue red"), (1, None), (2, "x red")], "row_idx long, lyrics_clean string")
    words = spark.createDataFrame([("red", [1.0, 2.0]), ("blue", [4.0, 2.0])], "word string, vector array<float>")
    means, counts = models.doc_word_vectors(clean, words, dim=2), text_features.row_term_counts(clean)
    assert "Exchange" not in _plan(means) and "zip_with" not in _plan(counts)
    assert {(r.row_idx, r.n_known, *r.vector) for r in means.collect()} == {(0, 3, 2.0, 2.0), (1, 0, 0.0, 0.0), (2, 1, 1.0, 2.0)}
    assert {r.row_idx: dict(zip(r.terms, r.counts)) for r in counts.collect()} == {
        0: {"red": 2, "blue": 1, "red blue": 1, "blue red": 1}, 1: {}, 2: {"red": 1}}
