"""Tournament scores, genre labels, rules of large playlists and medians, recomputed in Python."""

from collections import defaultdict

import numpy as np
import pytest

from songlens.operators import audio, rules
from songlens.operators import requests as rq
from songlens.plans import evaluate as evp
from songlens.plans import recommend as rec
from songlens.plans.store import FeatureStore


def test_tournament_scoreboard(spark, sf001):
    store = FeatureStore.open(spark, sf001)
    seeds = store.raw("seed_requests")
    resolved = defaultdict(list)
    for r in rq.resolve_seeds(seeds, store.track_keys()).collect():
        resolved[r.query_id].append(r.row_idx)
    rows = {r.row_idx: r for r in store.item_attributes().collect()}
    rng = np.random.default_rng(5)
    lists = {(q, m): [(int(i), float(s)) for i, s in zip(rng.choice(len(rows), 6, replace=False), rng.random(6))] for q in resolved for m in ("A", "B")}
    table = spark.createDataFrame([(q, m, i, s, rows[i].track_artist) for (q, m), own in lists.items() for i, s in own],
                                  "query_id string, model string, row_idx long, score double, track_artist string")
    got = rec.tournament_scoreboard(store, seeds, table, ["A", "B", "C"]).toPandas()
    assert len(got) == 3 * len(resolved)
    for r in got.itertuples():
        own = lists.get((r.query_id, r.model), [])
        if not own:
            assert (r.model_rank, r.composite, r.mean_score_raw) == (3, 0, 0)
            continue
        scores = np.array([s for _, s in own])
        near = {rows[i].playlist_id for i in resolved[r.query_id]} - {None}
        hits = np.mean([rows[i].playlist_id in near for i, _ in own])
        artists = len({rows[i].track_artist for i, _ in own}) / 6
        new = np.mean([1 - (rows[i].track_popularity or 0) / 100 for i, _ in own])
        normed = ((scores - scores.min()) / (scores.max() - scores.min())).mean()
        assert (r.norm_mean_score, r.playlist_precision, r.diversity, r.novelty) == pytest.approx((normed, hits, artists, new))
        assert r.playlist_hit_rate == float(hits > 0)
        assert r.composite == pytest.approx(0.45 * normed + 0.35 * hits + 0.1 * artists + 0.1 * new)
    assert got.sort_values(["query_id", "model_rank"]).groupby("query_id").composite.apply(lambda x: x.is_monotonic_decreasing).all()


def test_playlists_by_genre_and_subgenre(spark, sf001):
    store = FeatureStore.open(spark, sf001)
    got = evp.compare_genre_labels(store, rec.Models()).toPandas()
    clean = store.clean_catalog().toPandas()
    sizes = clean.playlist_id.value_counts()
    assert set(got.playlist_id) <= set(sizes[sizes >= 5].index)
    assert (got.groupby("playlist_id").label.apply(sorted).map(tuple) == ("genre", "subgenre")).all()
    assert (got.groupby("playlist_id").n_relevant.nunique() == 1).all()
    for r in got.itertuples():
        counts = clean[clean.playlist_id == r.playlist_id][f"playlist_{r.label}"].value_counts()
        assert r.selected == min(counts[counts == counts.max()].index)
        assert sizes[r.playlist_id] - 4 <= r.n_relevant < sizes[r.playlist_id]


def test_rules_of_large_playlists(spark, monkeypatch):
    monkeypatch.setattr(rules, "TRACKS_PER_BLOCK", 7)
    rng = np.random.default_rng(3)
    held = {"big": {f"t{i:03d}" for i in range(90)}} | {f"p{k}": {f"t{i:03d}" for i in rng.choice(120, 8)} for k in range(12)}
    clean = spark.createDataFrame([(p, t) for p, own in held.items() for t in own] + [("big", "t001"), (None, "t001"), ("p1", None)], "playlist_id string, track_id string")
    support, pairs = defaultdict(int), defaultdict(int)
    for own in held.values():
        for a in own:
            support[a] += 1
            for b in own - {a}:
                pairs[a, b] += 1
    assert {(r.track_id, r.co_track_id): (r.pair_count, r.track_support) for r in rules.cooccurrence_counts(clean).collect()} == {
        (a, b): (n, support[a]) for (a, b), n in pairs.items()}
    expected = {(a, b, rank) for a in support for rank, (_, b) in enumerate(sorted((-n / support[a], b) for (x, b), n in pairs.items() if x == a)[:50], 1)}
    assert {(r.track_id, r.co_track_id, r.rule_rank) for r in rules.association_rules(clean).collect()} == expected


@pytest.mark.parametrize("values, median", [([0.0] * 500 + [1.0] * 500, 0.5), ([0.0] * 499 + [1.0] * 501, 1.0), ([None, float("nan"), 3.0], 3.0)])
def test_median_of_repeated_values(spark, values, median):
    df = spark.createDataFrame([(v,) for v in values], "mode double")
    got = {r.feature: r.median for r in audio.exact_medians(df, ["mode"]).collect()}
    assert got == {"mode": median}
