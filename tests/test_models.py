"""Learned models checked by their laws, and approximate search by its recall."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from songlens.operators import approx, models, retrieval
from songlens.operators import requests as rq
from songlens.operators.approx import approx_top_n
from songlens.plans import recommend as rec
from songlens.plans.store import FeatureStore


@pytest.fixture(scope="module")
def store(spark, sf01):
    return FeatureStore.open(spark, sf01)


def test_kmeans_laws(store):
    clusters = store.clusters().toPandas().sort_values("row_idx")
    audio = store.audio_zscores().toPandas().sort_values("row_idx")
    x = np.vstack(audio.audio.to_numpy())
    labels = clusters.cluster.to_numpy()
    assert len(set(labels)) <= 20 and labels.min() >= 0 and labels.max() <= 19
    means = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    keys = sorted(means)
    centers = np.vstack([means[c] for c in keys])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), [keys.index(c) for c in labels]]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    # Identical vectors share a cluster.
    seen = {}
    for v, c in zip(map(tuple, x), labels):
        assert seen.setdefault(v, c) == c


def test_kmeans_starts_share_their_passes(spark):
    """Ten starts need as many passes over the points as the slowest one, not as all together."""
    points = np.random.default_rng(5).normal(size=(3000, 11))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "row_idx long, audio array<double>")

    def jobs_so_far():
        spark.range(1).collect()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    before = jobs_so_far()
    assigned, centers = models.audio_clusters(df)
    assert jobs_so_far() - before < 400
    labels = assigned.toPandas().sort_values("row_idx").cluster.to_numpy()
    assert np.allclose(centers, [points[labels == c].mean(axis=0) for c in range(20)])


def test_kmeans_of_fewer_points_than_clusters(spark):
    df = spark.createDataFrame([(i, [float(i % 3)] * 11) for i in range(12)], "row_idx long, audio array<double>")
    found = models.audio_clusters(df)[0].collect()
    assert len({r.cluster for r in found}) == 3 and len({(r.row_idx % 3, r.cluster) for r in found}) == 3


def test_isolation_forest_laws(store):
    out = store.outliers().toPandas()
    share = (out.outlier_flag == -1).mean()
    assert 0.01 <= share <= 0.03
    assert out.outlier_score.between(-1, 1).all()
    assert ((out.outlier_score < 0) == (out.outlier_flag == -1)).all()


def test_isolation_forest_finds_planted_outliers(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(600, 11))
    pts[:6] += 12.0  # planted far-away rows
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(pts)], "row_idx long, audio array<double>")
    out = models.isolation_forest(df).toPandas().sort_values("outlier_score")
    assert set(range(6)) <= set(out.row_idx.head(12))


def test_word_vectors_laws(store):
    wv = store.word_vectors().toPandas()
    assert wv.vector.map(len).eq(100).all()
    assert np.isfinite(np.vstack(wv.vector.to_numpy())).all()
    counts = {}
    for r in store.clean_catalog().select("lyrics_clean").collect():
        for w in r.lyrics_clean.split(" "):
            counts[w] = counts.get(w, 0) + 1
    expected = {w: c for w, c in counts.items() if c >= 2}
    assert dict(zip(wv.word, wv["count"])) == expected


def test_words_that_share_contexts_are_closer_however_often_the_lyrics_repeat(spark):
    """Made-up lyrics on 6 subjects with 10 words each: vectors follow the subjects, and the same lyrics three times over give the same vectors."""
    pick = np.random.default_rng(7)
    texts = [" ".join(f"w{subject}x{word}" for word in pick.integers(0, 10, 30)) for subject in range(6) for _ in range(20)]
    once = spark.createDataFrame([(text,) for text in texts], "lyrics_clean string")
    found = [models.word_vectors_fit(rows, dim=8).toPandas().sort_values("word") for rows in (once, once.union(once).union(once))]
    assert list(found[0].word) == list(found[1].word) and (3 * found[0]["count"].to_numpy() == found[1]["count"].to_numpy()).all()
    vectors, again = (np.vstack(f.vector).astype(float) for f in found)
    assert np.allclose(vectors, again, atol=1e-2)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    subject = found[0].word.str[:2].to_numpy()
    same = subject[:, None] == subject
    assert (vectors @ vectors.T)[same].mean() > 0.5 + (vectors @ vectors.T)[~same].mean()


def test_nearer_words_weigh_more(spark, monkeypatch):
    monkeypatch.setattr(models, "WORDS_PAIRED_AT_ONCE", 2)
    rows = spark.createDataFrame([(["a", "?", "b", "a", "c"],), (["c"],), ([],), (["c", "b"],)], "tokens array<string>").coalesce(1)
    weights = {}
    for batch in models._count_pairs(pa.array(["a", "b", "c"]), 2)(iter(rows.toArrow().to_batches())):
        for pair, weight in zip(*(column.to_pylist() for column in batch.columns)):
            weights[divmod(pair, 3)] = weights.get(divmod(pair, 3), 0) + weight
    assert weights == {(0, 1): 4, (0, 0): 1, (0, 2): 2, (1, 2): 3}


@pytest.mark.parametrize("limits", [{}, {"words_per_block": 2, "tokens_per_chunk": 10_000}])
def test_mean_word_vectors_in_any_number_of_blocks(spark, limits):
    vectors = {"a": [1.0, 0.0], "b": [0.0, 2.0], "c": [-3.0, 1.0], "d": [5.0, 5.0], "e": [0.5, 0.25]}
    texts = {"1": "a b b x", "2": "c", "3": "", "4": None, "5": "x y", "6": "a b c d e e", "7": "d " * 40_000}
    rows = spark.createDataFrame([*texts.items(), (None, "a")], "query_id string, prompt string")
    words = spark.createDataFrame(list(vectors.items()), "word string, vector array<float>")
    found = {r.query_id: r for r in models.doc_word_vectors(rows, words, dim=2, key="query_id", text_col="prompt", **limits).collect()}
    assert set(found) == {*texts, None}
    for key, text in texts.items():
        known = [vectors[w] for w in (text or "").split() if w in vectors]
        assert found[key].n_known == len(known)
        assert np.allclose(found[key].vector, np.mean(known, axis=0) if known else [0, 0])
    empty = models.doc_word_vectors(rows, words.limit(0), dim=2, key="query_id", text_col="prompt", **limits)
    assert all(r.vector == [0, 0] for r in empty.collect())


def test_doc_word_vectors_are_means(store):
    wv = {w: np.asarray(v, float) for w, v in store.word_vectors().toPandas()[["word", "vector"]].itertuples(index=False)}
    docs = store.doc_word_vectors().toPandas().set_index("row_idx")
    for r in store.clean_catalog().select("row_idx", "lyrics_clean").limit(40).collect():
        known = [wv[w] for w in r.lyrics_clean.split(" ") if w in wv]
        row = docs.loc[r.row_idx]
        assert row.n_known == len(known)
        expected = np.mean(known, axis=0) if known else np.zeros(100)
        assert np.allclose(np.asarray(row.vector), expected, atol=1e-6)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    pts = rng.normal(size=(9, 64))
    df = spark.createDataFrame([("q", i + 1, "p", i, [float(v) for v in p]) for i, p in enumerate(pts)],
                               "query_id string, pt int, label string, row_idx long, embedding array<double>")
    got = models.pca_projection(df).toPandas().sort_values("pt")
    centered = pts - pts.mean(axis=0)
    _, _, vt = np.linalg.svd(centered, full_matrices=False)
    for j, col in enumerate(["x", "y"]):
        v = vt[j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(got[col].to_numpy(), centered @ v, atol=1e-8)


def test_approx_search_recall(store):
    resolved = rq.resolve_seeds(store.raw("seed_requests"), store.track_keys())
    items, queries, kind = rec.seed_queries(store, resolved, "SBERT_COSINE")
    exact = retrieval.blocked_top_n(items, queries, kind, 200).toPandas()
    approx = approx_top_n(items, queries, 200).toPandas()
    recalls = []
    for q, g in exact.groupby("query_id"):
        a = approx[approx.query_id == q]
        assert len(a) == len(g) and a.row_idx.is_unique
        cutoff = g.text_sim.min()
        hit = set(a.row_idx) & set(g.row_idx)
        tied = set(a[np.isclose(a.text_sim, cutoff, atol=1e-12)].row_idx)
        recalls.append(min(1.0, (len(hit) + len(tied - hit)) / len(g)))
    assert np.mean(recalls) >= 0.9


def test_approximate_search_over_more_rows_than_its_centers_are_found_from(spark, monkeypatch):
    """Made-up vectors around 40 directions, a third of them missing: most true neighbours are found, each by its exact cosine."""
    monkeypatch.setattr(approx, "ROWS_PER_CELL", 5)
    pick = np.random.default_rng(4)
    around = pick.normal(size=(40, 16))
    rows = around[pick.integers(0, 40, 3000)] + 0.4 * pick.normal(size=(3000, 16))
    rows[::3] = 0
    asked = np.vstack([rows[1:60:3], np.zeros((1, 16))])
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "row_idx long, vector array<double>")
    queries = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(asked)], "query_id string, profile array<double>")
    assert "SortMergeJoin" not in approx_top_n(items, queries, 50)._jdf.queryExecution().executedPlan().toString()
    found = approx_top_n(items, queries, 50).toPandas()
    lengths = np.outer(np.linalg.norm(asked, axis=1), np.linalg.norm(rows, axis=1))
    exact = np.divide(asked @ rows.T, lengths, out=np.zeros_like(lengths), where=lengths > 0)
    assert np.allclose(found.text_sim, exact[found.query_id.astype(int), found.row_idx])
    hits = 0
    for i, own in found.groupby(found.query_id.astype(int)):
        assert len(own) == own.row_idx.nunique() == 50
        hits += (own.text_sim >= np.sort(exact[i])[-50] - 1e-12).sum()
    assert hits >= 0.9 * 50 * len(asked)
