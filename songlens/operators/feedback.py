"""Like/dislike feedback: current votes, quarantined events, success rates and calibration.

A request's current vote on a track is the valid event with the latest
``(ts, event_id)``. That is a maximum, so it is combined map-side, is
unaffected by redelivered events and by arrival order, and can be merged
incrementally batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.functions.text import unicode_trim

VALID_VOTES = (1, -1)


def distinct_events(events: DataFrame) -> DataFrame:
    """Redelivered events (same ``event_id``) count once."""
    return events.dropDuplicates(["event_id"])


def valid_votes(events: DataFrame) -> DataFrame:
    """Likes and dislikes with the track key trimmed."""
    return (events.where(F.col("vote").isin(*VALID_VOTES))
            .withColumn("track_key", unicode_trim(F.col("track_key"))))


def feedback_rejects(events: DataFrame) -> DataFrame:
    """Events whose vote is null (``null_vote``) or not 1 / -1 (``bad_vote``), once per event id."""
    bad = distinct_events(events).where(F.col("vote").isNull() | ~F.col("vote").isin(*VALID_VOTES))
    return bad.select("event_id", "query_id", unicode_trim(F.col("track_key")).alias("track_key"), "vote",
                      F.when(F.col("vote").isNull(), F.lit("null_vote")).otherwise(F.lit("bad_vote")).alias("reason"))


def latest_votes(events: DataFrame) -> DataFrame:
    """One row per (query_id, track_key): the vote of the latest valid event."""
    v = valid_votes(events)
    latest = F.max_by(F.struct("vote", "ts", "event_id"), F.struct("ts", "event_id"))
    return (v.groupBy("query_id", "track_key").agg(latest.alias("_l"))
            .select("query_id", "track_key", F.col("_l.vote").cast("int").alias("vote"), F.col("_l.ts").alias("ts"),
                    F.col("_l.event_id").alias("event_id")))


def votes_with_track(votes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current votes with the ``track_id`` they reach (null: none), by the track's id or else by ``title_artist``.

    A title and artist that several tracks share stand for the smallest id.
    """
    tracks = catalog.select(unicode_trim(F.col("track_id")).alias("track_id"),
                            unicode_trim(F.concat("track_name", F.lit("_"), "track_artist")).alias("name")).where("track_id <> ''")
    ids = tracks.select(F.col("track_id").alias("track_key"), F.col("track_id").alias("_by_id")).distinct()
    names = tracks.where("name IS NOT NULL").groupBy(F.col("name").alias("track_key")).agg(F.min("track_id").alias("_by_name"))
    return (votes.join(ids, "track_key", "left").join(names, "track_key", "left")
            .withColumn("track_id", F.coalesce("_by_id", "_by_name")).drop("_by_id", "_by_name"))


def votes_per_track(reached: DataFrame) -> DataFrame:
    """Likes, dislikes and share of likes of each track; each request counts once, by its latest vote."""
    latest = (reached.where("track_id IS NOT NULL").groupBy("query_id", "track_id")
              .agg(F.max_by("vote", F.struct("ts", "event_id")).alias("vote")))
    likes, dislikes = F.count_if(F.col("vote") == 1), F.count_if(F.col("vote") == -1)
    return latest.groupBy("track_id").agg(likes.alias("likes"), dislikes.alias("dislikes"), (likes / (likes + dislikes)).alias("rate"))


def success_rate(votes: DataFrame) -> DataFrame:
    agg = votes.groupBy("query_id").agg(F.count_if(F.col("vote") == 1).alias("likes"),
                                        F.count_if(F.col("vote") == -1).alias("dislikes"))
    total = F.col("likes") + F.col("dislikes")
    return agg.select("query_id", "likes", "dislikes",
                      F.when(total > 0, F.col("likes") / total).otherwise(F.lit(0.0)).alias("rate"))


def result_track_key(track_id, track_name, track_artist) -> F.Column:
    """Key of a result row in feedback: trimmed track id, else ``name_artist`` trimmed."""
    tid = unicode_trim(track_id)
    fallback = unicode_trim(F.concat(track_name, F.lit("_"), track_artist))
    return F.when(tid.isNotNull() & (tid != ""), tid).otherwise(fallback)


def calibration(normalized: DataFrame, votes: DataFrame) -> DataFrame:
    """Per request: counts and mean normalized score of liked and of disliked result rows.

    ``normalized`` holds result rows with ``query_id, norm_score, track_id,
    track_name, track_artist``.
    """
    keyed = normalized.withColumn("track_key", result_track_key(F.col("track_id"), F.col("track_name"),
                                                                F.col("track_artist")))
    matched = keyed.join(votes.select("query_id", "track_key", "vote"), ["query_id", "track_key"])
    return matched.groupBy("query_id").agg(
        F.count_if(F.col("vote") == 1).alias("n_liked"),
        F.count_if(F.col("vote") == -1).alias("n_disliked"),
        F.avg(F.when(F.col("vote") == 1, F.col("norm_score"))).alias("mean_liked"),
        F.avg(F.when(F.col("vote") == -1, F.col("norm_score"))).alias("mean_disliked"))


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def daily_counts(events: DataFrame) -> DataFrame:
    """Per UTC day of vote time: likes, dislikes and distinct voting requests (batch form)."""
    v = valid_votes(distinct_events(events)).withColumn("day", utc_day(F.col("ts")))
    return v.groupBy("day").agg(F.count_if(F.col("vote") == 1).alias("likes"),
                                F.count_if(F.col("vote") == -1).alias("dislikes"),
                                F.count_distinct("query_id").alias("n_requests"))
