"""Candidate filtering, blended scoring and diversity-constrained top-K selection.

Selection is sequential: only accepted rows use up the genre quota and the
artist cap, so it cannot be written as chained ``row_number`` filters. Each
request's candidates (at most ``top_n_candidates`` rows, whatever the catalog
size) are folded once in score order with a JVM-side ``aggregate`` whose state
holds the accepted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.config import RecConfig
from songlens.functions.text import unicode_trim


def exclusion_keys(attrs: DataFrame) -> DataFrame:
    """``(row_idx, kind, value)``: the identities a row shares with its copies and versions."""
    tid = unicode_trim(F.col("track_id"))
    keyed = attrs.select("row_idx", F.explode(F.array(
        F.struct(F.lit("row").alias("kind"), F.col("row_idx").cast("string").alias("value")),
        F.struct(F.lit("lookup").alias("kind"), F.col("lookup_key").alias("value")),
        F.struct(F.lit("canonical").alias("kind"), F.col("canonical_key").alias("value")),
        F.struct(F.lit("track").alias("kind"), F.when(tid != "", tid).alias("value")),
    )).alias("k")).select("row_idx", "k.kind", "k.value")
    return keyed.where(F.col("value").isNotNull())


def exclude_seeds(candidates: DataFrame, resolved: DataFrame, attrs: DataFrame) -> DataFrame:
    """Drop candidates that are a seed or share its lookup key, canonical key or trimmed track id.

    Four equality conditions are one equi-join on ``(query_id, kind, value)``
    instead of a join with an OR condition.
    """
    keys = exclusion_keys(attrs)
    seed_keys = resolved.select("query_id", "row_idx").join(keys, "row_idx").select("query_id", "kind", "value")
    cand_keys = candidates.select("query_id", "row_idx").join(keys, "row_idx")
    dropped = cand_keys.join(seed_keys.distinct(), ["query_id", "kind", "value"], "left_semi") \
        .select("query_id", "row_idx").distinct()
    return candidates.join(dropped, ["query_id", "row_idx"], "left_anti")


def _norm_genre(col):
    return F.lower(unicode_trim(col))


def in_genre_flag(row_genre, selected_genre):
    """Row genre equals the selected genre, both trimmed and lower-cased; nulls never match."""
    return F.coalesce(_norm_genre(row_genre) == _norm_genre(selected_genre), F.lit(False))


def hybrid_score(candidates: DataFrame, requests: DataFrame, attrs: DataFrame, audio_sim: DataFrame,
                 cfg: RecConfig, alpha: DataFrame | None = None, clusters: DataFrame | None = None,
                 majority: DataFrame | None = None, assoc: DataFrame | None = None) -> DataFrame:
    """Blend text and audio similarity with genre, cluster and association terms.

    Columns of ``candidates`` other than the standard ones (such as a model
    name keying several lists per request) pass through. ``alpha`` (query_id,
    alpha) overrides ``cfg.alpha`` per request; ``clusters``
    and ``majority`` enable the cluster bonus, ``assoc`` (query_id, co_track_id,
    confidence) the association bonus, when the config switches them on.
    """
    genre_col = "playlist_subgenre" if cfg.use_subgenre else "playlist_genre"
    req = requests.select("query_id", "selected_genre")
    df = (candidates.join(audio_sim, ["query_id", "row_idx"], "left")
          .join(req, "query_id", "left")
          .join(attrs.select("row_idx", "track_id", F.col(genre_col).alias("_genre")), "row_idx"))
    df = df.withColumn("audio_sim", F.coalesce(F.col("audio_sim"), F.lit(0.0)))
    if alpha is not None and cfg.auto_alpha:
        df = df.join(alpha.select("query_id", F.col("alpha").alias("_alpha")), "query_id", "left") \
            .withColumn("_alpha", F.coalesce(F.col("_alpha"), F.lit(cfg.alpha)))
    else:
        df = df.withColumn("_alpha", F.lit(cfg.alpha))
    df = df.withColumn("in_genre", in_genre_flag(F.col("_genre"), F.col("selected_genre")))
    bonus = cfg.effective_genre_bonus
    df = df.withColumn("genre_bonus", F.when(F.col("in_genre"), F.lit(bonus)).otherwise(F.lit(0.0)))
    if cfg.use_clusters and clusters is not None and majority is not None:
        df = (df.join(clusters.select("row_idx", "cluster"), "row_idx", "left")
              .join(majority, "query_id", "left")
              .withColumn("cluster_bonus", F.when(F.col("cluster") == F.col("majority_cluster"),
                                                  F.lit(cfg.cluster_bonus)).otherwise(F.lit(0.0))))
    else:
        df = df.withColumn("cluster_bonus", F.lit(0.0))
    if cfg.use_assoc and assoc is not None:
        df = (df.join(assoc.select("query_id", F.col("co_track_id").alias("track_id"),
                                   F.col("confidence").alias("_conf")), ["query_id", "track_id"], "left")
              .withColumn("assoc_bonus", F.lit(cfg.assoc_bonus) * F.coalesce(F.col("_conf"), F.lit(0.0))))
    else:
        df = df.withColumn("assoc_bonus", F.lit(0.0))
    penalty = F.when(F.col("in_genre"), F.lit(0.0)).otherwise(F.lit(cfg.genre_penalty))
    score = (F.col("_alpha") * F.col("text_sim") + (F.lit(1.0) - F.col("_alpha")) * F.col("audio_sim")
             + F.col("genre_bonus") - penalty + F.col("cluster_bonus") + F.col("assoc_bonus"))
    extra = [c for c in candidates.columns if c not in ("query_id", "row_idx", "text_sim", "cand_rank")]
    return df.select("query_id", *extra, "row_idx", score.alias("score"), "text_sim", "audio_sim", "genre_bonus",
                     "cluster_bonus", "assoc_bonus", "in_genre")


def prompt_score(candidates: DataFrame, prompts: DataFrame, attrs: DataFrame, token_sets: DataFrame,
                 cfg: RecConfig, overlap_weight: float = 0.1, use_overlap: F.Column | None = None) -> DataFrame:
    """Text score of a free-text request plus genre terms and a word-overlap bonus.

    ``prompts`` carries ``query_id, selected_genre, prompt_tokens``; overlap is the
    Jaccard of the prompt's and the row's word sets (0 when the prompt has none),
    and counts only where ``use_overlap`` holds, if given. Other columns of
    ``candidates`` than the standard ones pass through.
    """
    genre_col = "playlist_subgenre" if cfg.use_subgenre else "playlist_genre"
    df = (candidates.join(prompts.select("query_id", "selected_genre", "prompt_tokens"), "query_id")
          .join(attrs.select("row_idx", F.col(genre_col).alias("_genre")), "row_idx")
          .join(token_sets.select("row_idx", "tokens"), "row_idx", "left"))
    inter = F.size(F.array_intersect("prompt_tokens", F.coalesce(F.col("tokens"), F.array().cast("array<string>"))))
    union = F.size(F.array_union("prompt_tokens", F.coalesce(F.col("tokens"), F.array().cast("array<string>"))))
    overlap = F.when((F.size("prompt_tokens") == 0) | (union == 0), F.lit(0.0)).otherwise(inter / union)
    df = df.withColumn("in_genre", in_genre_flag(F.col("_genre"), F.col("selected_genre")))
    bonus = cfg.effective_genre_bonus
    df = df.withColumn("genre_bonus", F.when(F.col("in_genre"), F.lit(bonus)).otherwise(F.lit(0.0)))
    penalty = F.when(F.col("in_genre"), F.lit(0.0)).otherwise(F.lit(cfg.genre_penalty))
    text_weight = max(cfg.alpha, 1.0)
    score = F.lit(text_weight) * F.col("text_sim") + F.col("genre_bonus") - penalty
    if use_overlap is not None:
        overlap = F.when(use_overlap, overlap).otherwise(0.0)
    score = score + F.lit(overlap_weight) * overlap
    extra = [c for c in candidates.columns if c not in ("query_id", "row_idx", "text_sim", "cand_rank")]
    return df.select("query_id", *extra, "row_idx", score.alias("score"), "text_sim", F.lit(0.0).alias("audio_sim"),
                     "genre_bonus", F.lit(0.0).alias("cluster_bonus"), F.lit(0.0).alias("assoc_bonus"), "in_genre")


_PICK = "struct<ns:double,nt:double,row_idx:bigint,dkey:string,artist:string,in_genre:boolean,score:double>"


def _first_pass(k: int, quota: int, cap: int) -> str:
    """SQL fold: accept rows in order under de-duplication, genre quota and artist cap."""
    return f"""
    aggregate(_cands,
      named_struct('keys', cast(array() as array<string>), 'artists', cast(array() as array<string>),
                   'n_out', 0, 'picks', cast(array() as array<{_PICK}>)),
      (s, c) -> CASE
        WHEN size(s.picks) >= {k} THEN s
        WHEN c.dkey IS NOT NULL AND array_contains(s.keys, c.dkey) THEN s
        WHEN NOT c.in_genre AND s.n_out >= {quota} THEN s
        WHEN size(filter(s.artists, a -> a <=> c.artist)) >= {cap} THEN s
        ELSE named_struct('keys', concat(s.keys, array(c.dkey)), 'artists', concat(s.artists, array(c.artist)),
                          'n_out', s.n_out + IF(c.in_genre, 0, 1), 'picks', concat(s.picks, array(c)))
      END)"""


def _second_pass(k: int, quota: int) -> str:
    """SQL fold: top up from the top without the artist cap, skipping accepted rows."""
    return f"""
    aggregate(_cands, _state,
      (s, c) -> CASE
        WHEN size(s.picks) >= {k} THEN s
        WHEN exists(s.picks, p -> p.row_idx = c.row_idx) THEN s
        WHEN c.dkey IS NOT NULL AND array_contains(s.keys, c.dkey) THEN s
        WHEN NOT c.in_genre AND s.n_out >= {quota} THEN s
        ELSE named_struct('keys', concat(s.keys, array(c.dkey)), 'artists', concat(s.artists, array(c.artist)),
                          'n_out', s.n_out + IF(c.in_genre, 0, 1), 'picks', concat(s.picks, array(c)))
      END)"""


def diversified_top_k(scored: DataFrame, attrs: DataFrame, cfg: RecConfig, fill: bool = True,
                      keys: tuple[str, ...] = ("query_id",)) -> DataFrame:
    """``(query_id, rank, row_idx, score)``: greedy pick, then (with ``fill``) the top-up pass.

    Each list (one per value of ``keys``) holds at most the candidate count of
    one request. Rows are walked by score, then text similarity, descending,
    then row_idx.
    The de-duplication key is the canonical key, else the trimmed non-empty
    track id, else none (the row is unique). Artists compare as raw strings,
    with nulls as one artist.
    """
    k, quota, cap = cfg.k, cfg.out_of_genre_quota, cfg.max_per_artist
    rows = scored.join(attrs.select("row_idx", "dedupe_key", "track_artist"), "row_idx")
    entry = F.struct((-F.col("score")).alias("ns"), (-F.col("text_sim")).alias("nt"), F.col("row_idx"),
                     F.col("dedupe_key").alias("dkey"), F.col("track_artist").alias("artist"),
                     F.col("in_genre"), F.col("score"))
    grouped = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_cands"))
    state = grouped.withColumn("_state", F.expr(_first_pass(k, quota, cap)))
    if fill:
        state = state.withColumn("_state", F.expr(_second_pass(k, quota)))
    picks = state.select(*keys, F.posexplode("_state.picks").alias("_pos", "p"))
    return picks.select(*keys, (F.col("_pos") + 1).cast("int").alias("rank"),
                        F.col("p.row_idx").alias("row_idx"), F.col("p.score").alias("score"))
