"""Feature operators on small tables built by the tests, checked against hand-worked values."""

import math

import pytest
from pyspark.sql import functions as F

from songlens.operators import audio, rules, text_features


def test_tfidf_example(spark):
    clean = spark.createDataFrame([(0, "red sky"), (1, "red sea"), (2, "red sky sky"), (3, "blue")],
                                  "row_idx long, lyrics_clean string")
    counts = text_features.row_term_counts(clean)
    vocab = text_features.ngram_vocabulary(counts, 4).orderBy("term_id").collect()
    assert [r.term for r in vocab] == ["red", "red sky", "sky"]
    idf = {r.term: r.idf for r in vocab}
    assert idf["red"] == pytest.approx(1.223144, abs=1e-6)
    assert idf["sky"] == pytest.approx(1.510826, abs=1e-6)
    assert idf["red sky"] == pytest.approx(1.510826, abs=1e-6)
    weights = {(r.row_idx, r.term_id): r.weight for r in text_features.tfidf_postings(counts, text_features.ngram_vocabulary(counts, 4)).collect()}
    ids = {r.term: r.term_id for r in vocab}
    assert weights[(0, ids["red"])] == pytest.approx(0.496816, abs=1e-6)
    assert weights[(0, ids["sky"])] == pytest.approx(0.613667, abs=1e-6)
    assert weights[(0, ids["red sky"])] == pytest.approx(0.613667, abs=1e-6)
    assert not any(r == 3 for r, _ in weights)


def test_vocabulary_cap_keeps_most_frequent(spark):
    clean = spark.createDataFrame([(i, "aa bb cc aa") for i in range(3)], "row_idx long, lyrics_clean string")
    vocab = text_features.ngram_vocabulary(text_features.row_term_counts(clean), 3, max_features=2).collect()
    assert {r.term for r in vocab} == {"aa", "aa bb"} or {r.term for r in vocab} == {"aa", "bb"}
    assert {r.term for r in vocab} == {"aa", "aa bb"}  # cf ties broken by term ascending


def test_exact_median_even_count_and_nan(spark):
    rows = [(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None, float("nan")])]
    df = spark.createDataFrame(rows, "row_idx long, danceability double")
    med = audio.exact_medians(df, ["danceability"]).first()
    assert med.median == 2.5


def test_exact_median_matches_sorting(spark):
    import random
    rng = random.Random(7)
    values = [rng.choice([rng.random(), 0.5, 0.25]) for _ in range(5001)]
    df = spark.createDataFrame(list(enumerate(values)), "row_idx long, energy double")
    got = audio.exact_medians(df, ["energy"], accuracy=50).first().median
    s = sorted(values)
    assert got == s[len(s) // 2]


def test_zscores(spark):
    df = spark.createDataFrame([(0, 1.0, 5.0), (1, 3.0, 5.0)], "row_idx long, energy double, tempo double")
    z, stats = audio.fill_and_standardize(df, {"energy": 2.0, "tempo": 5.0}, columns=["energy", "tempo"])
    got = {r.row_idx: r.audio for r in z.collect()}
    assert got[0] == [-1.0, 0.0] and got[1] == [1.0, 0.0]


def test_rules_example(spark):
    clean = spark.createDataFrame([("p1", "a"), ("p1", "b"), ("p1", "b"), ("p2", "a"), ("p2", "c"), ("p3", "a"),
                                   (None, "a"), ("p4", None)], "playlist_id string, track_id string")
    counts = {(r.track_id, r.co_track_id): (r.pair_count, r.track_support)
              for r in rules.cooccurrence_counts(clean).collect()}
    assert counts == {("a", "b"): (1, 3), ("b", "a"): (1, 1), ("a", "c"): (1, 3), ("c", "a"): (1, 1)}
    got = {(r.track_id, r.co_track_id): (r.confidence, r.rule_rank)
           for r in rules.association_rules(clean).collect()}
    assert got[("a", "b")] == (pytest.approx(1 / 3), 1) and got[("a", "c")] == (pytest.approx(1 / 3), 2)
    assert got[("b", "a")] == (1.0, 1) and got[("c", "a")] == (1.0, 1)


def test_rules_cap_at_fifty(spark):
    rows = [("p", f"t{i:03d}") for i in range(60)]
    clean = spark.createDataFrame(rows, "playlist_id string, track_id string")
    r = rules.association_rules(clean)
    per = r.groupBy("track_id").agg(F.count("*").alias("n"), F.max("rule_rank").alias("m")).collect()
    assert all(x.n == 50 and x.m == 50 for x in per)
    first = r.where(F.col("track_id") == "t000").orderBy("rule_rank").first()
    assert first.co_track_id == "t001"
    assert math.isclose(first.confidence, 1.0)


def test_top_terms_sketch_path_matches_sort(spark):
    import random
    rng = random.Random(11)
    rows = [(f"t{i:04d}", 2, rng.choice([rng.randint(1, 500), 7, 7, 300])) for i in range(2000)]
    stats = spark.createDataFrame(rows, "term string, df long, cf long")
    got = [r.term for r in text_features.top_terms(stats, 25).collect()]
    expected = [t for t, _, _ in sorted(rows, key=lambda r: (-r[2], r[0]))[:25]]
    assert sorted(got) == sorted(expected)


def test_row_vectors_are_made_where_the_text_is(spark):
    clean = spark.createDataFrame([(0, "red sky red"), (1, "red sea"), (2, None), (3, "blue"), (4, "red sky sky")], "row_idx long, lyrics_clean string")
    counts = text_features.row_term_counts(clean)
    vocabulary = text_features.ngram_vocabulary(counts, 5).checkpoint()
    assert [(r.term, r.df, r.cf) for r in vocabulary.orderBy("term_id").collect()] == [("red", 3, 4), ("red sky", 2, 2), ("sky", 2, 3)]
    bow = text_features.bow_rows(counts, vocabulary)
    assert {r.row_idx: (r.term_ids, r["values"]) for r in bow.collect()} == {0: ([0, 1, 2], [2, 1, 1]), 1: ([0], [1]), 2: ([], []), 3: ([], []), 4: ([0, 1, 2], [1, 1, 2])}
    for made in (bow, text_features.tfidf_rows(counts, vocabulary), text_features.tfidf_postings(counts, vocabulary)):
        assert "Exchange" not in made._jdf.queryExecution().executedPlan().toString()
