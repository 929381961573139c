"""Greedy diversified selection: the hand-worked walk and a property test against a plain model."""
from hypothesis import strategies as st

from songlens.config import RecConfig
from songlens.operators.ranking import diversified_top_k

SCORED = "query_id string, row_idx long, score double, text_sim double, in_genre boolean"
ATTRS = "row_idx long, dedupe_key string, track_artist string"


def _run(spark, rows, k, cap, ratio, fill):
    scored = spark.createDataFrame([("q", r["row_idx"], r["score"], r["text_sim"], r["in_genre"]) for r in rows], SCORED)
    attrs = spark.createDataFrame([(r["row_idx"], r["dkey"], r["artist"]) for r in rows], ATTRS)
    cfg = RecConfig(k=k, max_per_artist=cap, out_of_genre_ratio=ratio)
    out = diversified_top_k(scored, attrs, cfg, fill=fill).orderBy("rank").collect()
    return [r.row_idx for r in out]


def _walk_rows():
    table = [(1, "A", "a", True), (2, "A", "b", True), (3, "A", "c", False), (4, "B", "d", False),
             (5, "C", "e", False), (6, "C", "f", True), (7, "C", "f", True), (8, "C", "g", True),
             (9, "C", "h", True), (10, "D", "i", True)]
    return [{"row_idx": r, "artist": a, "dkey": k, "in_genre": g, "score": 1.0 - r / 100, "text_sim": 0.5}
            for r, a, k, g in table]


def test_hand_worked_walk(spark):
    rows = _walk_rows()
    assert _run(spark, rows, 7, 2, 0.2, False) == [1, 2, 4, 6, 8, 10]
    assert _run(spark, rows, 7, 2, 0.2, True) == [1, 2, 4, 6, 8, 10, 9]
    assert _run(spark, rows, 9, 2, 0.2, True) == [1, 2, 4, 6, 8, 10, 9]


row_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", None]), st.sampled_from(["k1", "k2", "k3", "k4", None]),
              st.booleans(), st.integers(0, 5), st.integers(0, 3)),
    min_size=0, max_size=25)
