"""Clean a document collection and encode it for training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm import byte_bpe, decontamination, language_id, near_duplicates, quality
from songlens.llm.queries import tokenizer_ranks
from songlens.llm.tables import read_table, saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.judge_quality(docs).where("kept").select(*docs.columns)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised, more likely so than not; a missing language is filled in."""
    found = language_id.identify_language(docs, language_id.fit_language_model(docs), into="_language")
    found = found.where((F.col("_language.lang_pred") != language_id.UNKNOWN) & (F.col("_language.score") >= 0.5))
    return found.withColumn("lang", F.coalesce("lang", "_language.lang_pred")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of copies; documents without an id stay.

    Rows with one id are one document: its different texts stay or go together.
    """
    classes = near_duplicates.near_duplicate_classes(docs.select("doc_id", "text"))
    first = docs.join(classes.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return first.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    clean = decontamination.remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    tokens = byte_bpe.encode_texts(docs.select("doc_id", "text", "lang", "source"), tokenizer_ranks("byte_bpe_50k"))
    return tokens.select("doc_id", "lang", "source", "tokens.ids", F.size("tokens.ids").alias("n_tokens"), "tokens.round_trip")


STAGES = [("quality_rules", quality_rules), ("language_id", language), ("near_dedup", near_dedup),
          ("decontamination", decontaminate), ("byte_bpe", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads the table that the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
