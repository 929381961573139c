"""Jobs compared with SQL statements of their results, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from songlens import oracles
from songlens.plans import jobs

TABLES = ["song_catalog", "seed_requests", "prompt_requests", "track_feedback", "lyric_embeddings", "stop_words"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(round(x, 6) if isinstance(x, float) else x for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    con = _duck(data)
    expected = con.execute(oracles.ORACLES[name]).fetchall()
    cols = [d[0] for d in con.description]
    got = getattr(jobs, name)(spark, data).select(*cols).collect()
    assert _rows(got) == _rows(expected)
