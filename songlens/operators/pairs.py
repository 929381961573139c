"""Similarity of seed pairs within each request: TF-IDF cosine and word-set Jaccard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seed_pairs(resolved: DataFrame) -> DataFrame:
    """Every pair of resolved seed positions ``pos_a < pos_b`` of one request (a short list)."""
    a = resolved.select("query_id", F.col("seed_pos").alias("pos_a"), F.col("row_idx").alias("row_a"))
    b = resolved.select("query_id", F.col("seed_pos").alias("pos_b"), F.col("row_idx").alias("row_b"))
    return a.join(b, "query_id").where(F.col("pos_a") < F.col("pos_b"))


def seed_pair_similarity(resolved: DataFrame, tfidf_rows: DataFrame, token_sets: DataFrame) -> DataFrame:
    pairs = seed_pairs(resolved)
    ta = tfidf_rows.select(F.col("row_idx").alias("row_a"), F.arrays_zip("term_ids", "values").alias("_a"),
                           F.col("norm").alias("_na"))
    tb = tfidf_rows.select(F.col("row_idx").alias("row_b"), F.arrays_zip("term_ids", "values").alias("_b"),
                           F.col("norm").alias("_nb"))
    sa = token_sets.select(F.col("row_idx").alias("row_a"), F.col("tokens").alias("_sa"))
    sb = token_sets.select(F.col("row_idx").alias("row_b"), F.col("tokens").alias("_sb"))
    df = pairs.join(ta, "row_a", "left").join(tb, "row_b", "left").join(sa, "row_a", "left").join(sb, "row_b", "left")
    # A term that both lists hold lies next to itself once they are sorted together.
    entries = "array<struct<term_ids:int,values:double>>"
    both = F.array_sort(F.concat(*[F.coalesce(F.col(c).cast(entries), F.array().cast(entries)) for c in ("_a", "_b")]))
    start = F.struct(F.lit(-1).alias("term"), F.lit(0.0).alias("value"), F.lit(0.0).alias("dot"))
    dot = F.aggregate(both, start, lambda s, e: F.struct(
        e["term_ids"].alias("term"), e["values"].alias("value"),
        (s["dot"] + F.when(s["term"] == e["term_ids"], s["value"] * e["values"]).otherwise(0.0)).alias("dot")), lambda s: s["dot"])
    denom = F.coalesce(F.col("_na"), F.lit(0.0)) * F.coalesce(F.col("_nb"), F.lit(0.0))
    empty = F.array().cast("array<string>")
    inter = F.size(F.array_intersect(F.coalesce("_sa", empty), F.coalesce("_sb", empty)))
    union = F.size(F.array_union(F.coalesce("_sa", empty), F.coalesce("_sb", empty)))
    return df.select("query_id", "pos_a", "pos_b", "row_a", "row_b",
                     F.when(denom > 0, dot / denom).otherwise(F.lit(0.0)).alias("tfidf_cosine"),
                     F.when(union > 0, inter / union).otherwise(F.lit(0.0)).alias("jaccard"))
