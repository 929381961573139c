"""Hard negatives against a search of all pairs, on made-up vectors with ties, repeats and broken rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from songlens.llm import hard_negatives


def all_pairs(rows):
    """Every anchor's negatives by comparing all rows; rows are (id, label, vector)."""
    kept = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and all(x is not None and math.isfinite(x) and abs(x * 256) < 1 << 26 for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            kept[key] = min(kept.get(key, row), row)
    found = []
    for a, (label, vector) in kept.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), key, own == label) for key, (own, other) in kept.items() if key != a)
        for score, p, _ in [row for row in scored if row[2]][:5]:
            inside = [(-s, n) for s, n, same in scored if not same and 80 * -score <= 100 * -s <= 100 * -score]
            found += [(a, p, rank, n, -score, s) for rank, (s, n) in enumerate(inside[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1, 50_000])
def test_negatives_match_a_search_of_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)
    pick = np.random.default_rng(2)
    centre = pick.normal(size=(6, 8))
    rows = [(i, i % 3, [float(np.float32(scale * x)) for x in centre[pick.integers(6)] + 0.3 * pick.normal(size=8)]) for i in range(300)]
    rows += [(1000 + i, i % 4, rows[5][2]) for i in range(12)] + [(1100, 1, [0.0] * 8), (-5, 2, rows[3][2]), (1105, 9, rows[8][2][:3])]
    rows += [rows[10], (10, 2, rows[11][2]), (None, 1, rows[0][2]), (1200, None, rows[0][2]), (1201, 1, None), (1202, 1, [None] * 8), (1203, 1, [math.nan] * 8), (1204, 1, [3e38] * 8)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<float>").withColumn("score", F.lit("extra"))
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_lists_are_left_once_no_unread_row_can_be_better():
    pick = np.random.default_rng(3)
    rows = np.floor(100 * pick.normal(size=(4000, 3)))
    anchors = rows[:4]
    scores = hard_negatives.SortedLists(rows).search(anchors, np.ones((4, 4000), bool), np.full((4, 1), -np.inf), np.full((4, 1), np.inf), 5)
    exact = anchors @ rows.T
    assert (np.sort(scores)[:, -5:] == np.sort(exact)[:, -5:]).all()
    assert np.isinf(scores).mean() > 0.5


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).collect() == []
