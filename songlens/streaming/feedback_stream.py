"""Feedback votes from a stream: current-vote upserts and daily counts with late events.

Current votes. A request's current vote on a track is the valid event with the
latest ``(ts, event_id)``; that maximum is idempotent and order-free, so each
micro-batch merges its events into the stored votes. These are kept in parts by
a hash of request and track, and a batch rewrites only the parts its events fall
into. Replaying a batch recomputes the same parts; redelivered and out-of-order
events cannot change a newer vote. Invalid votes are quarantined per batch.

Daily counts. Spark's event-time state drops repeated deliveries and counts likes
and dislikes per UTC day and request, accepting events up to 72 hours behind the
newest one. Each micro-batch writes the counts that it changed; the newest count
of each day and request holds, and a day is final once no accepted event can
still fall into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.operators import feedback as fb
from songlens.plans.store import FeatureStore
from songlens.streaming.common import batch_path, read_batches, stream_table
from songlens.streaming.keyed_table import KeyedTable

VOTE_SCHEMA = "query_id string, track_key string, vote int, ts timestamp, event_id long"
REJECT_SCHEMA = "event_id long, query_id string, track_key string, vote int, reason string"
DAY_REQ_SCHEMA = "day date, query_id string, likes long, dislikes long, newest timestamp, batch_id long"
LATENESS_HOURS = 72


def votes_table(spark: SparkSession, root: str) -> KeyedTable:
    """The current votes that the stream in ``root`` maintains."""
    return KeyedTable(spark, os.path.join(root, "current_votes"), VOTE_SCHEMA, ["query_id", "track_key"])


def upsert_query(store: FeatureStore, data_dir: str, root: str, max_files_per_trigger: int | None = None):
    """Start the streaming query (available-now trigger); returns it, the votes table and the folder of rejects."""
    spark = store.spark
    votes, rejects_root = votes_table(spark, root), os.path.join(root, "rejects")

    def apply(batch: DataFrame, batch_id: int) -> None:
        fb.feedback_rejects(batch).write.mode("overwrite").parquet(batch_path(rejects_root, batch_id))
        incoming = fb.valid_votes(batch).select("query_id", "track_key", "vote", "ts", "event_id")
        votes.upsert(batch_id, incoming, fb.latest_votes)

    stream = stream_table(spark, data_dir, "track_feedback", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    return query, votes, rejects_root


def run_upsert(store: FeatureStore, data_dir: str, root: str | None = None,
               max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Process everything available; return (current votes, quarantined events)."""
    root = root or os.path.join(store.location, "streams", "feedback_votes")
    query, votes, rejects_root = upsert_query(store, data_dir, root, max_files_per_trigger)
    query.awaitTermination()
    rejects = read_batches(store.spark, rejects_root, REJECT_SCHEMA).dropDuplicates(["event_id"])
    return votes.current(), rejects


def daily_counts_query(store: FeatureStore, data_dir: str, root: str, max_files_per_trigger: int | None = None):
    counts_root = os.path.join(root, "day_requests")
    events = stream_table(store.spark, data_dir, "track_feedback", max_files_per_trigger)
    # The last hour lets an event that is exactly on time pass; copies of an event share its id and time.
    distinct = events.withWatermark("ts", f"{LATENESS_HOURS + 1} hours").dropDuplicates(["event_id", "ts"])
    counted = fb.valid_votes(distinct).groupBy(F.window("ts", "1 day").alias("window"), "query_id").agg(
        F.count_if(F.col("vote") == 1).alias("likes"), F.count_if(F.col("vote") == -1).alias("dislikes"), F.max("ts").alias("newest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(fb.utc_day(F.col("window.start")).alias("day"), "query_id", "likes", "dislikes", "newest", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").parquet(batch_path(counts_root, batch_id)))

    query = (counted.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    return query, counts_root


def run_daily_counts(store: FeatureStore, data_dir: str, root: str | None = None,
                     max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Process everything available; return the final days, at the end of the input all days."""
    root = root or os.path.join(store.location, "streams", "daily_feedback")
    query, counts_root = daily_counts_query(store, data_dir, root, max_files_per_trigger)
    query.awaitTermination()
    written = read_batches(store.spark, counts_root, DAY_REQ_SCHEMA)
    current = written.groupBy("day", "query_id").agg(F.max_by(F.struct("likes", "dislikes", "newest"), "batch_id").alias("c"))
    days = current.groupBy("day").agg(F.sum("c.likes").alias("likes"), F.sum("c.dislikes").alias("dislikes"), F.count(F.lit(1)).alias("n_requests"))
    if end_of_input:
        return days
    newest = current.agg(F.max("c.newest")).first()[0]
    last_open = fb.utc_day(F.lit(newest) - F.expr(f"INTERVAL {LATENESS_HOURS} HOURS"))
    return days.where(F.col("day") < last_open)
