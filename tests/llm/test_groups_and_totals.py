"""Near-duplicate groups, token totals and the whole pipeline, on rows made up for the tests."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from songlens.llm import near_duplicates
from songlens.llm.near_duplicates import connected, near_duplicate_classes, shingle_counts, shingle_idf, similarity
from songlens.llm.token_rollups import TokenRollups

CHANGES = "doc_id long, revision long, source string, lang string, tokenizer string, n_tokens long"


def text(seed: int, n: int = 300) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(n)]


def classes(spark, rows) -> dict:
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("class_id", F.lit("extra")).repartition(4)
    found = near_duplicate_classes(table).collect()
    assert len(found) == len(rows)
    return {row.doc_id: row.class_id for row in found}


def test_copies_share_a_class_and_strangers_do_not(spark):
    rows, expected = [], {}
    passage = text(999, 60)
    for group in range(25):
        words = text(group) + passage  # every text holds this passage
        for copy in range(4):
            own = list(words)
            for k in range(copy):
                own[40 * k + 7] = f"edit{k}"
            key = 100 * group + copy
            rows.append((key, " ".join(own)))
            expected[key] = 100 * group
    rows += [(7001, None), (7002, ""), (7003, " "), (7004, "two words"), (7005, "Two words"), (None, "two words"), (0, rows[0][1])]
    expected |= {7001: 7001, 7002: 7002, 7003: 7003, 7004: 7004, 7005: 7004, None: None}
    assert classes(spark, rows) == expected


def test_a_large_group_of_near_copies_is_one_class(spark):
    words, rows = text(5), []
    for i in range(400):
        own = list(words)
        own[i % 300] = f"edit{i}"
        rows.append((i, " ".join(own)))
    assert set(classes(spark, rows).values()) == {0}


@pytest.mark.parametrize("part", [2048, 30])
def test_classes_match_a_comparison_of_all_pairs(spark, monkeypatch, part):
    """Texts about 0.7 to 0.85 alike, so that links are few and no text is at the centre."""
    monkeypatch.setattr(near_duplicates, "PART", part)
    rows = []
    for i in range(150):
        own, pick = text(i // 75, 250), random.Random(i)
        for k in range(3 + i % 3):
            own[pick.randrange(250)] = f"edit{i}-{k}"
        rows.append((i, " ".join(own)))
    found = classes(spark, rows)
    idf = shingle_idf(spark.createDataFrame(rows, "doc_id long, text string"))
    counts = list(shingle_counts(pa.array([t for _, t in rows])))
    links = [(a, b) for a in range(150) for b in range(a) if similarity(counts[a], counts[b], idf) >= 0.8]
    assert len(links) > 50 and sum(found[a] == found[b] for a, b in links) >= 0.99 * len(links)
    exact = {i: i for i in range(150)}
    for a, b in links:
        low, high = sorted((exact[a], exact[b]))
        exact = {i: low if c == high else c for i, c in exact.items()}
    assert all(exact[i] == exact[c] for i, c in found.items())


def test_copies_of_an_original_with_a_middle_id_share_its_class(spark):
    """Each copy is about 0.85 like the original, and 0.73 like the other copies."""
    words, rows = text(6, 400), []
    for i in range(120):
        own, pick = list(words), random.Random(i)
        for k in range(6 if i != 60 else 0):
            own[66 * k + pick.randrange(60)] = f"edit{i}-{k}"
        rows.append((i, " ".join(own)))
    assert set(classes(spark, rows).values()) == {0}


def test_no_texts_give_no_classes(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_chains_and_stars_are_connected(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = {row.id: row["class"] for row in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_totals_follow_inserts_revisions_and_deletes_once(spark, tmp_tables):
    store = TokenRollups(spark, f"{tmp_tables}/store")
    first = [(1, 1, "a", "en", "v1", 10), (2, 1, "a", "en", "v1", 20), (3, 1, None, None, "v1", 5), (None, 1, "a", "en", "v1", 99), (2, 1, "a", "en", "v1", 20)]
    assert store.commit("one", spark.createDataFrame(first, CHANGES))
    assert not store.commit("one", spark.createDataFrame(first, CHANGES))
    totals = lambda s: {(r.source, r.lang, r.tokenizer): (r.n_docs, r.n_tokens) for r in s.totals().collect()}
    assert totals(store) == {("a", "en", "v1"): (2, 30), (None, None, "v1"): (1, 5)}
    second = [(1, 2, "a", "en", "v2", 8), (2, 2, "a", "en", "v1", None), (3, 0, "a", "en", "v1", 700), (4, 1, "a", "en", "v1", 1), (4, 2, "a", "en", "v1", 3)]
    assert store.commit("two", spark.createDataFrame(second, CHANGES))
    again = TokenRollups(spark, f"{tmp_tables}/store")
    assert not again.commit("two", spark.createDataFrame(second, CHANGES))
    assert totals(again) == {("a", "en", "v1"): (1, 3), ("a", "en", "v2"): (1, 8), (None, None, "v1"): (1, 5)}
    assert again.commit("three", spark.createDataFrame([(2, 3, "b", "en", "v1", 4)], CHANGES))
    assert totals(again)[("b", "en", "v1")] == (1, 4)


def test_writers_at_the_same_time_count_every_batch_once(spark, tmp_tables):
    rows = {"a": [(1, 1, "s", "en", "v", 10), (2, 1, "s", "en", "v", 1)], "b": [(1, 2, "s", "en", "v", 30)]}
    writers = [(TokenRollups(spark, f"{tmp_tables}/store"), batch) for batch in "aabb"]
    with ThreadPoolExecutor(4) as pool:
        done = list(pool.map(lambda w: w[0].commit(w[1], spark.createDataFrame(rows[w[1]], CHANGES)), writers))
    assert (sum(done[:2]), sum(done[2:])) == (1, 1)
    assert [tuple(r) for r in writers[0][0].totals().collect()] == [("s", "en", "v", 2, 31)]


def test_merged_batches_keep_counts_deletions_and_ids(spark, tmp_tables):
    store = TokenRollups(spark, f"{tmp_tables}/store", merge_after=2)
    for batch, row in enumerate([(1, 1, "s", "en", "v", 10), (2, 1, "s", "en", "v", 5), (1, 3, "s", "en", "v", None), (3, 1, "s", "en", "v", 1)]):
        assert store.commit(str(batch), spark.createDataFrame([row], CHANGES))
    assert [entry["merged"] for entry in store._log()[0]] == [False, False, True, False, False, True]
    assert not store.commit("0", spark.createDataFrame([(9, 9, "s", "en", "v", 9)], CHANGES))
    assert store.commit("late", spark.createDataFrame([(1, 2, "s", "en", "v", 70)], CHANGES))  # older than the deletion
    assert [tuple(r) for r in store.totals().collect()] == [("s", "en", "v", 2, 6)]


def test_different_texts_of_one_id_all_stay(spark):
    one, two = " ".join(text(1)), " ".join(text(2))
    docs = spark.createDataFrame([(1, one), (1, two), (1, one), (2, one)], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.near_dedup(spark, docs, "").collect())) == sorted([(1, one), (1, two)])


@pytest.mark.parametrize("rows", [0, 120])
def test_pipeline_keeps_one_clean_document_of_each_group(spark, tmp_tables, rows):
    item = " ".join(f"secret{i}" for i in range(15))
    docs = [(i, " ".join(text(i // 2, 80)), "en", "s", 1) for i in range(rows)]
    if rows:
        docs += [(900, None, None, None, None), (901, "", "en", "s", 0), (902, "same " * 60, "en", "s", 0), (903, " ".join(text(77, 50)) + f" {item} and after", None, "s", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_tables}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_tables}/benchmark.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, tmp_tables).collect()}
    assert set(found) == set(range(0, rows, 2)) | ({903} if rows else set())
    assert all(row.round_trip for row in found.values())
