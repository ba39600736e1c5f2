"""Each job with a DuckDB statement returns the same rows as the statement, on the small tables."""

import datetime
import math
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from feedpulse.plans import catalog
from feedpulse.plans.sql import statements

TABLES = ["post_messages", "feed_lines", "index_docs", "stream_commits", "events", "documents"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_its_statement(spark, name, scale):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir(scale)}/{t}.parquet')")
    cur = con.execute(statements()[name])
    cols = [d[0] for d in cur.description]
    expected = Counter(tuple(norm(v) for v in r) for r in cur.fetchall())
    got = Counter(tuple(norm(r[c]) for c in cols) for r in catalog()[name](spark, data_dir(scale)).collect())
    assert got == expected
