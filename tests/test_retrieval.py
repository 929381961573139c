"""Blocked exact search against brute force, with cell sizes small enough to use many cells."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from songlens.operators import retrieval
from songlens.operators import requests as rq
from songlens.plans import recommend as rec
from songlens.plans.store import FeatureStore


def _brute_top(sims: dict, n: int):
    order = sorted(sims, key=lambda r: (-round(sims[r], 12), r))[:n]
    return [(r, sims[r]) for r in order]


@pytest.mark.parametrize("model", ["SBERT_COSINE", "SBERT_EUCLIDEAN", "TFIDF_COSINE", "BOW_COSINE", "JACCARD"])
def test_blocked_search_matches_bruteforce(spark, sf01, model, monkeypatch):
    monkeypatch.setattr(retrieval, "ITEMS_PER_CHUNK", 150)
    monkeypatch.setattr(retrieval, "QUERIES_PER_BLOCK", 5)
    store = FeatureStore.open(spark, sf01)
    resolved = rq.resolve_seeds(store.raw("seed_requests"), store.track_keys())
    items, queries, kind = rec.seed_queries(store, resolved, model)
    got = retrieval.blocked_top_n(items, queries, kind, 50, items_per_chunk=150, queries_per_block=5).toPandas()
    item_rows = items.toPandas()
    for q in queries.toPandas().itertuples(index=False):
        sims = {}
        for it in item_rows.itertuples(index=False):
            if kind == "dense_cosine" or kind == "dense_euclidean":
                a, b = np.asarray(q.profile, float), np.asarray(it.vector, float)
                if kind == "dense_cosine":
                    na, nb = np.linalg.norm(a), np.linalg.norm(b)
                    s = 0.0 if na == 0 or nb == 0 else float(a @ b / (na * nb))
                else:
                    s = 1.0 / (1.0 + float(np.sqrt(np.sum((a - b) ** 2))))
            elif kind == "sparse_cosine":
                qa = dict(zip(q.term_ids, q.values))
                ia = dict(zip(it.term_ids, it.values))
                dot = sum(v * ia.get(t, 0.0) for t, v in qa.items())
                nq = np.sqrt(sum(v * v for v in qa.values()))
                ni = np.sqrt(sum(v * v for v in ia.values()))
                s = 0.0 if nq == 0 or ni == 0 else dot / (nq * ni)
            else:
                u, r = set(q.tokens), set(it.tokens)
                s = 0.0 if not (u | r) else len(u & r) / len(u | r)
            sims[int(it.row_idx)] = s
        expected = _brute_top(sims, 50)
        mine = got[got.query_id == q.query_id].sort_values("cand_rank")
        assert list(mine.row_idx) == [r for r, _ in expected]
        assert np.allclose(mine.text_sim.to_numpy(), [s for _, s in expected], atol=1e-9)
        assert list(mine.cand_rank) == list(range(1, len(expected) + 1))


def test_clean_catalog_row_order(spark, sf01):
    import pandas as pd
    store = FeatureStore.open(spark, sf01)
    clean = store.clean_catalog().toPandas().sort_values("row_idx")
    assert list(clean.row_idx) == list(range(len(clean)))
    raw = pd.read_parquet(f"{sf01}/song_catalog.parquet")
    # Rows must appear in ascending order of the raw columns (nulls first, NaN last).
    keys = clean.merge(raw[["track_id", "lyrics", "playlist_id", "track_popularity"]].drop_duplicates(),
                       on=["track_id", "lyrics", "playlist_id"], how="left", suffixes=("", "_raw"))
    def key(row):
        out = []
        for c in ["track_id", "track_name", "track_artist"]:
            v = row[c]
            out.append((0, "") if v is None or (isinstance(v, float) and np.isnan(v)) else (1, v))
        return out
    ks = [key(r) for _, r in clean.iterrows()]
    assert all(ks[i] <= ks[i + 1] for i in range(len(ks) - 1))


@pytest.mark.parametrize("kind", ["dense_cosine", "dense_euclidean", "unit_euclidean"])
def test_only_rows_near_the_best_are_compared_in_full(kind, monkeypatch):
    """Made-up vectors with copies and missing ones; the rows and their order are those of a full comparison."""
    pick = np.random.default_rng(6)
    rows = pick.normal(size=(3000, 8))
    rows[::4], rows[5:90] = 0, rows[5]
    asked = np.vstack([rows[5:8], pick.normal(size=(4, 8)), np.zeros((1, 8))])
    if kind == "unit_euclidean":
        rows, asked = (x / np.where(x.any(1), np.linalg.norm(x, axis=1), 1)[:, None] for x in (rows, asked))
    ids, compared = pick.permutation(3000), []
    for name in ("_cosines", "_euclidean_similarity"):
        full = getattr(retrieval, name)
        monkeypatch.setattr(retrieval, name, lambda profile, near, full=full: compared.append(len(near)) or full(profile, near))
    items = pd.DataFrame({"row_idx": ids, "vector": list(rows)})
    found = retrieval._cell_function(kind, 20)(items, pd.DataFrame({"query_id": range(8), "profile": list(asked)}))
    for i, profile in enumerate(asked):
        lengths = np.linalg.norm(rows, axis=1) * np.linalg.norm(profile)
        sims = (np.divide(rows @ profile, lengths, out=np.zeros(3000), where=lengths > 0) if kind == "dense_cosine"
                else 1 / (1 + np.linalg.norm(rows - profile, axis=1)))
        if kind == "unit_euclidean":
            sims = sims * rows.any(1) * profile.any()
        assert list(found[found.query_id == i].row_idx) == list(ids[np.lexsort((ids, -np.round(sims, 12)))[:20]])
    assert max(compared[3:7]) < 300
