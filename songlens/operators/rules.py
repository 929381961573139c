"""Playlist co-occurrence counts and association rules.

Baskets are distinct (playlist, track) pairs. Tracks meet only within a
playlist, and a large playlist is dealt over many tasks: its pairs are made in
blocks of about ``TRACKS_PER_BLOCK`` by ``TRACKS_PER_BLOCK`` tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_RULES_PER_TRACK = 50
TRACKS_PER_BLOCK = 1000


def baskets(clean: DataFrame) -> DataFrame:
    return (clean.select("playlist_id", "track_id")
            .where(F.col("playlist_id").isNotNull() & F.col("track_id").isNotNull()).distinct())


def _with_support(b: DataFrame) -> DataFrame:
    """Baskets with the number of playlists that hold the track, saved as several branches read them."""
    return b.join(b.groupBy("track_id").agg(F.count(F.lit(1)).alias("track_support")), "track_id").checkpoint()


def _pairs(b: DataFrame) -> DataFrame:
    """Every ordered pair of different tracks in each playlist, with both supports."""
    blocks = b.groupBy("playlist_id").agg(F.ceil(F.count("*") / TRACKS_PER_BLOCK).cast("int").alias("n"))
    own, every = F.pmod(F.xxhash64("track_id"), F.col("n")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    dealt = b.join(blocks, "playlist_id")
    left = dealt.select("playlist_id", "track_id", "track_support", own.alias("_left"), every.alias("_right"))
    right = dealt.select("playlist_id", F.col("track_id").alias("co_track_id"), F.col("track_support").alias("co_support"),
                         own.alias("_right"), every.alias("_left"))
    return left.join(right, ["playlist_id", "_left", "_right"]).where("track_id <> co_track_id")


def _counted_pairs(b: DataFrame) -> DataFrame:
    """``(track_id, co_track_id, pair_count, track_support)`` of tracks that are both in several playlists.

    Each pair is counted in one direction and returned in both.
    """
    counts = (_pairs(b.where("track_support > 1")).where("track_id < co_track_id")
              .groupBy("track_id", "co_track_id").agg(F.count("*").alias("pair_count"), F.first("track_support").alias("track_support"),
                                                      F.first("co_support").alias("co_support")))
    one, other = (F.struct(F.col(x).alias("track_id"), F.col(y).alias("co_track_id"), "pair_count", F.col(n).alias("track_support"))
                  for x, y, n in (("track_id", "co_track_id", "track_support"), ("co_track_id", "track_id", "co_support")))
    return counts.select(F.inline(F.array(one, other)))


def cooccurrence_counts(clean: DataFrame) -> DataFrame:
    """Playlists shared by each ordered pair of different tracks, with the first track's support.

    A track in a single playlist shares just that one with its partners, so only
    pairs of tracks in several playlists are gathered and counted.
    """
    b = _with_support(baskets(clean))
    once = _pairs(b).where("track_support = 1 OR co_support = 1")
    return once.select("track_id", "co_track_id", F.lit(1).cast("long").alias("pair_count"), "track_support").union(_counted_pairs(b))


def association_rules(clean: DataFrame, max_rules: int = MAX_RULES_PER_TRACK) -> DataFrame:
    """Each track's most confident co-tracks (confidence = shared playlists / playlists of the track).

    A track in a single playlist is certain of every partner, so its rules are the
    first track ids of that playlist. To a track in several playlists, all partners
    in a single one are worth the same, so that only the first ids of each playlist
    can be among its rules; its other partners are counted.
    """
    b = _with_support(baskets(clean))

    def first(tracks: DataFrame, n: int) -> DataFrame:
        by_id = Window.partitionBy("playlist_id").orderBy("track_id")
        return (tracks.withColumn("_r", F.row_number().over(by_id)).where(F.col("_r") <= n)
                .select("playlist_id", F.col("track_id").alias("co_track_id")))

    single, several = b.where("track_support = 1"), b.where("track_support > 1")
    shared = (single.join(first(b, max_rules + 1), "playlist_id").where("track_id <> co_track_id")
              .union(several.join(first(single, max_rules), "playlist_id"))
              .select("track_id", "co_track_id", F.lit(1).cast("long").alias("pair_count"), "track_support"))
    w = Window.partitionBy("track_id").orderBy(F.col("confidence").desc(), F.col("co_track_id").asc())
    return (shared.union(_counted_pairs(b)).withColumn("confidence", F.col("pair_count") / F.col("track_support"))
            .withColumn("rule_rank", F.row_number().over(w))
            .where(F.col("rule_rank") <= max_rules)
            .select("track_id", "co_track_id", "confidence", F.col("rule_rank").cast("int")))
