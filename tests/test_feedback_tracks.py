"""Votes reach tracks by id or by title and artist."""

from datetime import datetime, timedelta

from songlens.operators import feedback as fb


def test_votes_per_track(spark):
    catalog = spark.createDataFrame([(" t1 ", "Song", "Ann"), ("t2", "Song", "Ann"), ("t1", "Song", "Ann"), ("t3", None, "Ann"), ("", "Lost", "Ann"), (None, "Gone", "Ann")],
                                    "track_id string, track_name string, track_artist string")
    start = datetime(2026, 1, 1)
    votes = [("q1", "t1", 1), ("q1", "Song_Ann", -1), ("q2", "t1", 1), ("q2", "t2", -1), ("q3", "song_ann", 1), ("q3", "Lost_Ann", 1), ("q3", "t3", 1)]
    votes = spark.createDataFrame([(q, k, v, start + timedelta(hours=i), i) for i, (q, k, v) in enumerate(votes)],
                                  "query_id string, track_key string, vote int, ts timestamp, event_id long")
    reached = fb.votes_with_track(votes, catalog)
    assert {tuple(r) for r in fb.votes_per_track(reached).collect()} == {("t1", 1, 1, 0.5), ("t2", 0, 1, 0.0), ("t3", 1, 0, 1.0)}
    assert {r.track_key for r in reached.where("track_id IS NULL").collect()} == {"song_ann", "Lost_Ann"}
