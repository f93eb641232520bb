"""Client sessions: equal to reference SQL, and gaps cut where they should."""

import datetime as dt

import duckdb
import pytest

from jotbook.plans import sessions
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sessions_equal_reference_sql(spark, name):
    con = duckdb.connect()
    for table in ("notes", "note_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir(name)}/{table}.parquet')")
    want = con.sql(sessions.CLIENT_SESSIONS_SQL)
    got = sessions.client_sessions(spark, data_dir(name))
    assert got.columns == want.columns
    assert sorted(repr(tuple(row)) for row in got.collect()) == sorted(map(repr, want.fetchall()))


def test_half_an_hour_of_silence_ends_a_session(spark, monkeypatch):
    # A bucket of the scan holds 40 minutes, so sessions reach across several.
    monkeypatch.setattr(sessions.SeqBuckets, "fit", classmethod(lambda cls, df, column: cls(0, 40 * 60 * 10**6)))
    start = dt.datetime(2024, 3, 1, 23, 50)
    minutes = [0, 0, 29, 58, 88, 117, 200]
    rows = [(k, start + dt.timedelta(minutes=m), "a") for k, m in enumerate(minutes)] + [(50, start, "b")]
    found = sessions.with_sessions(spark.createDataFrame(rows, "seq bigint, ts timestamp_ntz, remote_addr string"))
    begun = {row.seq: (row.started_at - start).total_seconds() / 60 for row in found.collect()}
    assert begun == {0: 0, 1: 0, 2: 0, 3: 0, 4: 88, 5: 88, 6: 200, 50: 0}
