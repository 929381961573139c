"""Ranking metrics, auto alpha, majority cluster and the tournament composite on hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from songlens.operators import metrics
from songlens.operators import requests as rq
from songlens.plans.recommend import composite_score


def test_ranking_metrics_example(spark):
    results = spark.createDataFrame([("q", 1, 1), ("q", 2, 2), ("q", 3, 3)], "query_id string, rank int, row_idx long")
    relevant = spark.createDataFrame([("q", 2), ("q", 9)], "query_id string, row_idx long")
    lists = spark.createDataFrame([("q",), ("empty",)], "query_id string")
    got = {r.query_id: r for r in metrics.ranking_metrics(results, relevant, lists, ["query_id"], 5).collect()}
    q = got["q"]
    assert (q.precision, q.recall, q.hit_rate) == (0.2, 0.5, 1.0)
    assert q.ndcg == pytest.approx(0.386853, abs=1e-6)
    e = got["empty"]
    assert (e.precision, e.recall, e.hit_rate, e.ndcg, e.n_relevant) == (0.0, 0.0, 0.0, 0.0, 0)


def test_minmax_constant_list(spark):
    df = spark.createDataFrame([("q", 1, 0.3), ("q", 2, 0.3), ("r", 1, 1.0), ("r", 2, 0.0)],
                               "query_id string, rank int, score double")
    got = {(r.query_id, r.rank): r.norm_score for r in metrics.minmax_normalize(df, ["query_id"]).collect()}
    assert got == {("q", 1): 0.5, ("q", 2): 0.5, ("r", 1): 1.0, ("r", 2): 0.0}


def _vectors(spark, text, audio):
    resolved = spark.createDataFrame([("q", i, "s", i) for i in range(len(text))],
                                     "query_id string, seed_pos int, seed string, row_idx long")
    lv = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(text)], "row_idx long, embedding array<double>")
    au = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(audio)], "row_idx long, audio array<double>")
    pad = lambda c, n: F.concat(F.col(c), F.array_repeat(F.lit(0.0), n))
    return resolved, lv.select("row_idx", pad("embedding", 62).alias("embedding")), au.select("row_idx", pad("audio", 9).alias("audio"))


def test_auto_alpha_examples(spark):
    r, lv, au = _vectors(spark, [(1, 0), (0, 1)], [(1, 0), (1, 0)])
    assert rq.auto_alpha(r, lv, au).first().alpha == pytest.approx(1 / 3)
    r, lv, au = _vectors(spark, [(1, 0), (1, 0)], [(1, 0), (-1, 0)])
    assert rq.auto_alpha(r, lv, au).first().alpha == pytest.approx(0.9)
    r, lv, au = _vectors(spark, [(1, 0)], [(1, 0)])
    assert rq.auto_alpha(r, lv, au).first().alpha == pytest.approx(0.8)


def test_majority_cluster_ties_to_smallest(spark):
    clusters = [5, 2, 5, 2, 9]
    resolved = spark.createDataFrame([("q", i, "s", i) for i in range(5)], "query_id string, seed_pos int, seed string, row_idx long")
    cl = spark.createDataFrame([(i, c) for i, c in enumerate(clusters)], "row_idx long, cluster int")
    assert rq.majority_cluster(resolved, cl).first().majority_cluster == 2


def test_composite_example(spark):
    # Scores 3, 2, 1 normalize to a mean of 0.5; one playlist hit of three; three artists; popularity 50.
    row = spark.createDataFrame([(0.5, 1 / 3, 1.0, 0.5)], "norm_mean_score double, playlist_precision double, diversity double, novelty double")
    assert row.select(composite_score()).first()[0] == pytest.approx(0.491667, abs=1e-6)
