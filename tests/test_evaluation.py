"""Evaluation set-up, baselines and catalog reports against plain pandas models of their rules."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from songlens.operators import evaluation as ev
from songlens.operators import requests as rq
from songlens.plans.store import FeatureStore

SEP = " — "


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, data_root):
    store = FeatureStore.open(spark, os.path.join(data_root, request.param))
    clean = store.clean_catalog().toPandas().sort_values("row_idx").reset_index(drop=True)
    labels = store.track_keys().toPandas().set_index("row_idx")
    return store, clean, labels


def test_split_groups(ctx):
    store, clean, _ = ctx
    sizes = clean.playlist_id.dropna().value_counts()
    groups = sorted(sizes[sizes >= 2].index, key=lambda g: (md5(f"42|{g}"), g))
    n = len(groups)
    t, v = math.floor(n * 0.2), math.floor(n * 0.1)
    expected = {g: ("test" if i < t else "val" if i < t + v else "train") for i, g in enumerate(groups)}
    got = {r.group_value: r.split for r in ev.split_groups(store.clean_catalog()).collect()}
    assert got == expected


def test_group_queries(ctx):
    store, clean, labels = ctx
    sizes = clean.playlist_id.dropna().value_counts()
    chosen = sorted(sizes[sizes >= 5].index, key=lambda g: (md5(f"42|{g}"), g))[:8]
    got = {r.query_id: r for r in ev.group_queries(store.clean_catalog(), store.track_keys()).collect()}
    assert set(got) == {f"Q_playlist_id_{g}" for g in chosen}
    for g in chosen:
        rows = clean[clean.playlist_id == g].row_idx.tolist()
        seeds = sorted(rows, key=lambda r: (md5(f"49|{r}"), r))[:4]
        q = got[f"Q_playlist_id_{g}"]
        assert q.seeds == [labels.label.get(r) for r in seeds]
        genres = clean[clean.playlist_id == g].playlist_genre.dropna().value_counts()
        top = sorted(genres.items(), key=lambda kv: (-kv[1], kv[0]))
        assert q.selected_genre == (top[0][0] if top else "")


def _resolved_pd(queries, clean):
    key = {}
    for r in clean.itertuples():
        if r.track_name is not None and r.track_artist is not None:
            key.setdefault(r.track_name.strip().lower() + SEP + r.track_artist.strip().lower(), r.row_idx)
    out = {}
    for q in queries:
        rows = [key[s.strip().lower()] for s in (q.seeds or []) if s is not None and s.strip().lower() in key]
        if rows:
            out[q.query_id] = rows
    return out


def test_baselines(ctx):
    store, clean, _ = ctx
    qdf = ev.group_queries(store.clean_catalog(), store.track_keys())
    queries = qdf.collect()
    resolved_pd = _resolved_pd(queries, clean)
    resolved = rq.resolve_seeds(qdf, store.track_keys())
    attrs = store.item_attributes()
    pop = clean.track_popularity.fillna(0.0).to_numpy()
    order = sorted(range(len(clean)), key=lambda i: (-pop[i], i))
    got = {}
    for fn in (ev.baseline_popular, ev.baseline_same_genre, ev.baseline_same_artist, ev.baseline_random):
        for r in fn(qdf, resolved, attrs).collect():
            got.setdefault((r.query_id, r.baseline), []).append((r.rank, r.row_idx))
    norm = lambda s: s.strip().lower() if isinstance(s, str) else None
    for q in queries:
        if q.query_id not in resolved_pd:
            continue
        seeds = set(resolved_pd[q.query_id])
        pool = [i for i in order if i not in seeds]
        exp = {
            "popular": pool[:10],
            "same_genre": [i for i in pool if norm(clean.playlist_genre[i]) is not None
                           and norm(clean.playlist_genre[i]) == norm(q.selected_genre)][:10],
            "same_artist": [i for i in pool if clean.track_artist[i] is not None
                            and clean.track_artist[i] in {clean.track_artist[s] for s in seeds}][:10],
            "random": sorted([i for i in range(len(clean)) if i not in seeds],
                             key=lambda i: (md5(f"42|{q.query_id}|{i}"), i))[:10],
        }
        for name, rows in exp.items():
            mine = [r for _, r in sorted(got.get((q.query_id, name), []))]
            assert mine == rows, name
