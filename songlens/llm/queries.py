"""Ready-to-run jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm import byte_bpe, decontamination, language_id, near_duplicates, ngram_model, private_terms, quality, token_rollups, toxicity, warc
from songlens.llm.tables import new_folder, read_table, saved


def fold(key: str, folds: int) -> Column:
    """The fold of a row: a checksum of its id, so that a row keeps its fold in every table."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model that never saw every fourth document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that lie in passages of benchmark items, and name the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    windows = decontamination.benchmark_windows(read_table(spark, folder, "benchmark"))
    hits = F.col("benchmark_hits")
    return decontamination.find_benchmark_passages(docs, windows).select(
        "doc_id", hits.n_words.alias("n_words"), hits.n_hit.alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), (hits.n_hit > 0).alias("contaminated"))


def tokenizer_ranks(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's rank file, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with byte-level BPE, decode it again, and give digests of both."""
    ranks = tokenizer_ranks("byte_bpe_50k")
    docs = byte_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = docs.select("doc_id", F.col("tokens.ids").alias("ids"))
    return byte_bpe.decode_ids(ids, ranks, "ids").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge each document by quality limits that follow its language and source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    counts = [f"quality.{c}" for c in quality.COUNTS if c != "n_lines"]
    measured = saved(quality.measure_text(docs).drop("text"), "quality-counts")
    return quality.judge_counts(measured).select("doc_id", *counts, "base_failed", "kept", "quality.n_lines")


def score_documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model that never saw the labels of every fifth document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = toxicity.fit_toxicity_model(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives that store each payload once, and list the records read back from them."""
    path = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, date=f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's personal data by kind, and list all spans to mask, those of revealing terms included."""
    found = private_terms.find_private(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = list(private_terms.PATTERNS)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("private", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *[F.size(F.col("personal")[kind]).cast("long").alias(f"n_{kind}") for kind in kinds],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("private")).alias("spans"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Give each document the smallest id of its group of exact and near copies."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))


def score_documents_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with an n-gram model of all documents but every tenth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    model = ngram_model.fit_ngram_model(docs.where(~held_out))
    return ngram_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lm.n_tokens", "lm.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "lm.base_score", "lm.score")


def roll_up_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals after three batches: all documents, those labelled as poor withdrawn, other languages counted anew.

    The third batch counts documents that are not English with the tokenizer for
    many languages, which moves them to that tokenizer's totals.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    poor = read_table(spark, folder, "labels").where("quality = 0").select("doc_id").distinct()

    def counted(rows: DataFrame, tokenizer: str, revision: int) -> DataFrame:
        return byte_bpe.count_tokens(rows, tokenizer_ranks(tokenizer)).select(
            "doc_id", F.lit(revision).alias("revision"), "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")

    store = token_rollups.TokenRollups(spark)
    store.commit("load", counted(docs, "byte_bpe_50k", 1))
    store.commit("withdraw", store.counts().join(poor, "doc_id", "left_semi").withColumns({"revision": F.lit(2), "n_tokens": F.lit(None).cast("long")}))
    current = store.counts().where("n_tokens IS NOT NULL").select("doc_id")
    store.commit("recount", counted(docs.where("lang <> 'en'"), "byte_bpe_multi_50k", 3).join(current, "doc_id", "left_semi"))
    return store.totals()
