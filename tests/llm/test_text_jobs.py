"""Text operators against plain Python versions, on rows made up for the tests."""

import base64
import collections
import hashlib
import math
import random
import zlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from songlens.llm import byte_bpe, decontamination, language_id, licenses, ngram_model, quality, queries, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string"
# Made-up odd texts: absent, empty, blank, without letters, broken lines, other scripts, one endless word.
ODD = [None, "", " \n\t ", "12 34 !?", "a", "\x0b\x0c\r\n", "café é́ \U0001F600 你好", "x" * 70_000, "<|endoftext|> it's \x85   end"]


def words_of(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    texts = ODD + [" ".join(words_of(i, 5 + 13 * i)) for i in range(40)]
    texts += ["same line\nsame line\n\nSame line\n" * 3, "one two three four five six seven eight " * 5, texts[20], texts[20]]
    return [(i, t, "en" if i % 3 else None, "s1" if i % 2 else None) for i, t in enumerate(texts)] + [(None, "no id", "en", "s1"), (3, "12 34 !?", "en", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("extra"), "n_words": F.lit("extra")}).repartition(3)


def test_quality_counts_match_plain_python(docs, rows):
    found = quality.judge_quality(docs).select("text", "quality", "base_failed", "kept").collect()
    assert len(found) == len(rows)
    for row in found:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.quality.n_words, row.quality.word_chars) == (len(words), sum(map(len, words)))
        assert row.quality.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.quality.n_dup_lines == len(lines) - len(set(lines))
        assert row.quality.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_limits_reject_what_is_odd_for_its_source(spark):
    clean = [(i, " ".join(words_of(i, 60)), "en", "plain") for i in range(150)]
    coded = [(1000 + i, " & ".join(words_of(i, 60)), "en", "coded") for i in range(150)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(clean + coded + [(5000, coded[0][1], "en", "plain")], SCHEMA)).where("kept").collect()}
    assert kept == {row[0] for row in clean + coded}


def test_quality_limits_follow_the_spread_of_a_source(spark):
    """The same share of symbols is usual where texts vary much and odd where they don't."""
    def row(i: int, symbols: int, source: str) -> tuple:
        return i, " ".join(words_of(i, 200) + ["#"] * symbols), "en", source

    rows = [row(i, i % 40, "varied") for i in range(400)] + [row(1000 + i, 4 + i % 2, "even") for i in range(400)]
    odd = [row(5000, 39, "varied"), row(5001, 39, "even")]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumns({"_lang": F.lit("extra"), "limits": F.lit("extra"), "row": F.lit("extra")})
    found = quality.judge_quality(table)
    assert found.columns == [*table.columns, "quality", "base_failed", "kept"]
    assert [r.doc_id for r in found.where("NOT kept").collect()] == [5001]


@pytest.mark.parametrize("n", [5, 99, 101, 400])
def test_small_sources_lean_on_their_language_at_every_size(spark, n):
    rows = [(i, " ".join(words_of(i, 60)), "en", "large") for i in range(1000)] + [(2000 + i, " ".join(words_of(i, 60)), "en", "small") for i in range(n)]
    noisy = [(9000, " & ".join(words_of(1, 60)), "en", "small")]
    assert [r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows + noisy, SCHEMA)).where("NOT kept").collect()] == [9000]


def test_benchmark_hits_match_plain_python(spark, docs, rows):
    items = [(1, " ".join(words_of(30, 25))), (2, rows[25][1].upper()), (3, "a"), (4, None), (5, "!?"), (None, "w1 w2"), (1, " ".join(words_of(30, 25))), (12, "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    windows = collections.defaultdict(set)
    for item, text in items:
        own = re.findall(pattern, (text or "").translate(lower))
        for i in range(max(1, len(own) - 9)) if own and item is not None else ():
            windows[tuple(own[i:i + 10])].add(str(item))
    marked = docs.withColumn("text", F.when(F.col("doc_id") == 9, F.concat(F.lit("w7 w7 W7, "), F.lit(rows[25][1]), F.lit(". Tail end"))).otherwise(F.col("text")))
    found = decontamination.find_benchmark_passages(marked, decontamination.benchmark_windows(benchmark)).collect()
    assert any(row.benchmark_hits.n_hit for row in found)
    for row in found:
        own = re.findall(pattern, (row.text or "").translate(lower))
        hit, ids = set(), set()
        for i in range(len(own)):
            for size in {len(w) for w in windows}:
                if i + size <= len(own) and tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids |= windows[tuple(own[i:i + size])]
        assert (row.benchmark_hits.n_words, row.benchmark_hits.n_hit) == (len(own), len(hit))
        assert row.benchmark_hits["items"] == sorted(ids)
        if row.doc_id == 9:
            assert row.benchmark_hits.clean_text == "w7 w7 W7, . Tail end"
    clean = decontamination.remove_benchmark_passages(marked, benchmark)
    assert clean.columns == marked.columns
    again = decontamination.find_benchmark_passages(clean, decontamination.benchmark_windows(benchmark))
    assert again.where("benchmark_hits.n_hit > 0").isEmpty()


def test_a_benchmark_beyond_the_bound_is_refused(spark):
    with pytest.raises(ValueError, match="in parts"):
        decontamination.benchmark_windows(spark.createDataFrame([(1, "abc")], "item_id long, text string"), max_chars=2)


def test_bpe_equals_tiktoken_and_decodes_to_the_text(docs):
    import tiktoken
    content = queries.tokenizer_ranks("byte_bpe_50k")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, content).withColumn("ids", F.col("tokens.ids"))
    for row in byte_bpe.decode_ids(encoded, content).collect():
        text = row.text or ""
        assert row.ids == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.tokens.ends == np.cumsum([len(other.decode_single_token_bytes(i)) for i in row.ids]).tolist()
        assert row.score == "extra"


def test_language_model_counts_and_chances(docs, rows):
    model = ngram_model.fit_ngram_model(docs)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    texts = [re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").translate(lower)) + [None] for row in rows]
    counts = collections.Counter(w for text in texts for w in text)
    total = sum(counts.values())
    assert (model.n_tokens, model.n_words) == (total, len(counts))
    scores = ngram_model.score_texts(docs, model).select("text", "lm").collect()
    assert len(scores) == len(rows)
    for row in scores:
        own = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").translate(lower)) + [None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.lm.n_tokens, row.lm.n_known) == (len(own), len(own))
        assert row.lm.base_score == pytest.approx(base)
    # What may follow a pair of words has chances that add up to one, but for rounding.
    hashes = {w: ngram_model.hash_words(np.frombuffer(w.encode(), np.uint8), np.array([0]), np.array([len(w)]))[0] if w else ngram_model.END for w in counts}
    first, second = texts[45][:2]
    every = [(hashes[first], hashes[second], h) for h in hashes.values()]
    _, _, p = model.probabilities(np.array(every, np.uint64).reshape(-1), np.repeat(np.arange(len(every)), 3))
    assert 0.9 < p[2::3].sum() < 1.02


def test_words_seen_together_once_are_likelier_together(spark):
    texts = spark.createDataFrame([(1, "red green blue"), (2, "one two three")], "doc_id long, text string")
    model = ngram_model.fit_ngram_model(texts)
    for row in ngram_model.score_texts(texts, model).collect():
        assert row.lm.score > row.lm.base_score + 1


def test_elias_fano_returns_its_values():
    pick = np.random.default_rng(5)
    for top in (1, 50, 10_000, 10**9):
        values = np.sort(pick.integers(0, top, 700))
        coded = ngram_model.elias_fano(values)
        assert (ngram_model.elias_fano_get(coded, np.arange(700)) == values).all()


def test_language_of_unseen_texts(spark, docs):
    alphabets = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrst"}

    def text(lang: str, seed: int) -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(alphabets[lang], k=5)) for _ in range(30))

    train = spark.createDataFrame([(i, text(lang, i), lang, "s") for i, lang in enumerate(["aa", "bb", "cc"] * 40)], SCHEMA)
    model = language_id.fit_language_model(train)
    test = spark.createDataFrame([(i, text(lang, 900 + i), lang, "s") for i, lang in enumerate(["aa", "bb", "cc"] * 10)], SCHEMA)
    found = language_id.identify_language(test, model).collect()
    assert all(row.language.lang_pred == row.lang and row.language.score > 0.8 for row in found)
    for row in language_id.identify_language(docs, model).collect():
        known = bool(re.search(r"[^\W\d_]", row.text or ""))
        assert (row.language.lang_pred == "und") != known and 0 <= row.language.score <= 1
    nothing = language_id.fit_language_model(train.withColumn("lang", F.lit(None).cast("string")))
    assert {row.language.lang_pred for row in language_id.identify_language(test, nothing).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark, docs):
    # The word that marks toxic texts here is invented.
    texts = [(i, " ".join(words_of(i, 80) + (["grumblefoo"] if i % 5 == 0 else [])), "en", "s") for i in range(600)]
    table = spark.createDataFrame(texts, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400)] + [(None, 1), (1, None), (2, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(table, labels)
    found = toxicity.score_toxicity(table.where("doc_id >= 400"), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in found)
    assert all(0 <= row.score < 0.5 for row in toxicity.score_toxicity(docs, model).collect())
    none = toxicity.fit_toxicity_model(table, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(table, none).where("score >= 0.5").isEmpty()


def test_long_clean_texts_are_not_taken_for_toxic(spark):
    """Words that are common in toxic texts are rare in others, but a long text holds many of them by chance."""
    def row(i: int, n: int, share: float) -> tuple:
        pick = random.Random(i)
        return i, " ".join(f"rude{pick.randrange(60)}" if pick.random() < share else f"w{pick.randrange(4000)}" for _ in range(n)), "en", "s"

    def length(i: int) -> int:
        return 1500 if i % 4 == 1 else 100

    train = [row(i, length(i), 0.3 if i % 5 == 0 else 0.01) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(5, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(spark.createDataFrame(train, SCHEMA), labels)
    clean = [model.score(row(9000 + i, 1500, 0.01)[1]) for i in range(60)]
    toxic = [model.score(row(9500 + i, 100, 0.3)[1]) for i in range(60)]
    assert np.mean(np.array(clean) >= 0.5) <= 0.05 and np.mean(np.array(toxic) >= 0.5) >= 0.9


def test_archives_round_trip(spark, tmp_tables):
    pages = [(5, "http://a.example/x y\r\nz", "same é"), (2, "http://a.example/", "same é"), (9, None, "same é"), (1, "u", None), (4, "u", ""),
             (7, "u", "text\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (8, "u", "y" * 600_000), (8, "u", "y" * 600_000), (None, "u", "alone"), (-3, "u", "z")]
    path = f"{tmp_tables}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("refers_to", F.lit("extra")), path, "2026-01-01T00:00:00Z")
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(pages)
    first = {"same é": 2, "": 1, "y" * 600_000: 8}
    texts = {page: html or "" for page, _, html in pages}
    for row in found:
        text = texts[row.page_id]
        assert row.payload_bytes == len(text.encode())
        assert row.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        revisit = first.get(text, row.page_id) != row.page_id
        assert (row.record_type, row.refers_to) == (("revisit", first[text]) if revisit else ("response", None))
        assert row.html == (None if revisit else text)


def test_every_archived_record_can_be_unpacked_alone(spark, tmp_path):
    texts = ["short", "é" * 9_000_000, "", "last"]  # the second makes a record of more than 16 MB
    pages = spark.createDataFrame([(i, "u", text) for i, text in enumerate(texts)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "archives"), "2026-01-01T00:00:00Z", file_bytes=1)
    files = sorted((tmp_path / "archives").rglob("part-*"))
    assert len(files) == len(texts)  # no file grows beyond its bound by a second record
    warc.write_archives(pages, str(tmp_path / "one"), "2026-01-01T00:00:00Z")
    found = []
    for file in (tmp_path / "one").rglob("part-*"):
        rest = file.read_bytes()
        while rest:
            unpacker = zlib.decompressobj(31)
            record = unpacker.decompress(rest)
            assert unpacker.eof
            rest = unpacker.unused_data
            if record:
                assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
                found.append(record[:-4].rpartition(b"\r\n\r\n")[2].decode())
    assert sorted(found) == sorted(texts)
    assert sorted(r.html for r in warc.read_archives(spark, str(tmp_path / "one")).collect()) == sorted(texts)


def test_small_payloads_are_never_revisits(spark, tmp_tables):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_tables}/archives", "2026-01-01T00:00:00Z", min_bytes=3)
    assert {(r.page_id, r.refers_to) for r in warc.read_archives(spark, f"{tmp_tables}/archives").collect()} == {(1, None), (2, None), (3, None), (4, 3)}


def test_licences_are_found_and_inherited(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("a/LICENSE", mit), ("a/b/c/x.txt", "prose\nmore"), ("a/b/LICENSE.md", apache), ("a/y.txt", None), ("top.txt", "license of the poet"),
             ("ab/x.txt", ""), ("a/b/own.txt", f"intro\n{mit.upper()}\nrest"), (None, mit), ("a/y.txt", None), ("a/notes", " ".join(words_of(1, 500)))]
    found = licenses.license_files(spark.createDataFrame(files, "path string, text string").withColumn("license", F.lit("extra"))).collect()
    assert len(found) == len(files)
    assert {(r.path, r.license, r.inherited_from) for r in found} == {
        ("a/LICENSE", "MIT", None), ("a/b/c/x.txt", "Apache-2.0", "a/b"), ("a/b/LICENSE.md", "Apache-2.0", None), ("a/y.txt", "MIT", "a"),
        ("top.txt", None, None), ("ab/x.txt", None, None), ("a/b/own.txt", "MIT", None), (None, None, None), ("a/notes", "MIT", "a")}


def test_licences_are_found_within_other_text(spark):
    prose = " ".join(words_of(2, 40))
    files = [("a", "Copyright 2021 The Foo Authors. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
             ("b", f"{prose} Licensed under the Apache License, Version 2.0. {prose}", "Apache-2.0"),
             ("c", f"{prose} released under\n# the MIT License. {prose}", "MIT"),
             ("d", "# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("e", f"// SPDX-License-Identifier: MIT\n{prose}", "MIT"),
             ("f", "/* SPDX-License-Identifier: ISC OR MIT */", "ISC OR MIT"), ("g", prose, None)]
    files += [(f"other{i}", " ".join(words_of(i, 30)), None) for i in range(30)]
    found = licenses.license_files(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {path: licence for path, _, licence in files}


def test_empty_tables_give_empty_results(spark, tmp_tables):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.judge_quality(none).isEmpty()
    assert language_id.identify_language(none, language_id.fit_language_model(none)).isEmpty()
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity_model(none, spark.createDataFrame([], "doc_id long, toxic int"))).isEmpty()
    assert ngram_model.score_texts(none, ngram_model.fit_ngram_model(none)).isEmpty()
    assert byte_bpe.encode_texts(none, queries.tokenizer_ranks("byte_bpe_50k")).isEmpty()
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_tables}/none", "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{tmp_tables}/none").isEmpty()
    assert licenses.license_files(spark.createDataFrame([], "path string, text string")).isEmpty()
