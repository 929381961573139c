"""Streaming jobs equal their batch definitions, across several micro-batches and a restart."""

import os
from datetime import datetime

import pandas as pd

from songlens.config import RecConfig
from songlens.operators import feedback as fb
from songlens.plans.store import FeatureStore
from songlens.sources.tables import SCHEMAS
from songlens.streaming.feedback_stream import VOTE_SCHEMA, run_daily_counts, run_upsert
from songlens.streaming.keyed_table import KeyedTable


def _split_table(spark, src, name, dest_dir, parts):
    """Write a table as ``parts`` files in arrival order (by row position), in a table folder."""
    pdf = pd.read_parquet(os.path.join(src, f"{name}.parquet"))
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(dest_dir, f"_part{i}"))
        for f in os.listdir(os.path.join(dest_dir, f"_part{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(dest_dir, f"_part{i}", f), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_feedback_upsert_and_rejects_match_batch(spark, sf01, tmp_tables):
    _split_table(spark, sf01, "track_feedback", tmp_tables, 4)
    store = FeatureStore(spark, tmp_tables, location=os.path.join(tmp_tables, "store"))
    root = os.path.join(tmp_tables, "stream")
    votes, rejects = run_upsert(store, tmp_tables, root=root, max_files_per_trigger=1)
    events = store.raw("track_feedback")
    cols = ["query_id", "track_key", "vote", "ts", "event_id"]
    assert _rows(votes, cols) == _rows(fb.latest_votes(events), cols)
    assert _rows(rejects, ["event_id", "reason"]) == _rows(fb.feedback_rejects(events), ["event_id", "reason"])
    # A restart with nothing new changes nothing.
    votes2, rejects2 = run_upsert(store, tmp_tables, root=root, max_files_per_trigger=1)
    assert _rows(votes2, cols) == _rows(votes, cols)
    assert rejects2.count() == rejects.count()


def test_small_batches_rewrite_only_their_parts(spark, tmp_path):
    def votes(rows):
        return spark.createDataFrame([(q, t, v, datetime(2026, 1, day), e) for q, t, v, day, e in rows], VOTE_SCHEMA)

    table = KeyedTable(spark, str(tmp_path / "votes"), VOTE_SCHEMA, ["query_id", "track_key"], parts=64)
    assert table.current().count() == 0
    assert table.upsert(0, votes([(f"q{i}", "t", 1, 1, i) for i in range(1000)]), fb.latest_votes) == 64
    # A newer vote, one that is older than the stored vote, a null key, and a new key.
    small = votes([("q1", "t", -1, 2, 2000), ("q2", "t", -1, 1, 1), (None, "t", 1, 1, 2001), ("new", "t", 1, 1, 2002)])
    for _ in range(2):  # the batch runs again after a failure
        assert table.upsert(1, small, fb.latest_votes) <= 4
    written = {f for f in os.listdir(tmp_path / "votes" / "rows" / f"batch={1:012d}") if f.startswith("part=")}
    assert len(written) <= 4
    found = {r.query_id: r.vote for r in table.current().collect()}
    assert len(found) == table.current().count() == 1002
    assert (found["q1"], found["q2"], found[None], found["new"]) == (-1, 1, 1, 1)
    # A batch without votes changes nothing, and a later number of parts doesn't move stored rows.
    again = KeyedTable(spark, str(tmp_path / "votes"), VOTE_SCHEMA, ["query_id", "track_key"], parts=8)
    assert again.upsert(2, votes([]), fb.latest_votes) == 0
    assert again.upsert(3, votes([("q3", "t", -1, 3, 3000)]), fb.latest_votes) == 1
    assert again.current().count() == 1002


def test_daily_counts_match_batch(spark, sf01, tmp_tables):
    _split_table(spark, sf01, "track_feedback", tmp_tables, 5)
    store = FeatureStore(spark, tmp_tables, location=os.path.join(tmp_tables, "store"))
    got = run_daily_counts(store, tmp_tables, root=os.path.join(tmp_tables, "daily"), max_files_per_trigger=1)
    expected = fb.daily_counts(store.raw("track_feedback"))
    cols = ["day", "likes", "dislikes", "n_requests"]
    assert _rows(got, cols) == _rows(expected, cols)
    days = [r.day for r in got.collect()]
    assert len(days) == len(set(days))


def test_late_redelivered_votes_count_once(spark, tmp_tables):
    # A vote for 7 January arrives late, and is delivered again in the next batch, when newer votes exist.
    day = pd.Timestamp("2026-01-07 12:00", tz="UTC")
    late = (2, day, "q", "t", 1)
    batches = [[(1, day + pd.Timedelta(hours=71), "q", "t", 1)], [late], [late, (3, day + pd.Timedelta(hours=72), "r", "t", -1)]]
    folder = os.path.join(tmp_tables, "track_feedback.parquet")
    store = FeatureStore(spark, tmp_tables, location=os.path.join(tmp_tables, "store"))
    for rows in batches:
        frame = pd.DataFrame(rows, columns=["event_id", "ts", "query_id", "track_key", "vote"])
        spark.createDataFrame(frame, SCHEMAS["track_feedback"]).coalesce(1).write.mode("append").parquet(folder)
        got = run_daily_counts(store, tmp_tables, root=os.path.join(tmp_tables, "daily"))
    assert {str(r.day): (r.likes, r.dislikes, r.n_requests) for r in got.collect()} == {"2026-01-07": (1, 0, 1), "2026-01-10": (1, 1, 2)}
