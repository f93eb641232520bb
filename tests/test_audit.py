"""Audit jobs against plain versions of their rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from jotbook.operators.replay import replay_snapshot
from jotbook.plans import audit, replay_jobs
from jotbook.plans.context import LogRun
from jotbook.plans.ingest import classify_requests, commands_of
from jotbook.sources import read_note_requests, read_notes
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip("tables not present")
    return path


def _values(rows, *columns):
    return {repr(r[columns[0]]): tuple(map(repr, (r[c] for c in columns))) for r in rows}


def test_restated_days_match_two_replays_a_day(spark, folder):
    got = {}
    for r in audit.restate_daily_stores(spark, folder).collect():
        got.setdefault(r.as_of, []).append(tuple(map(repr, (r.seq, r.id, r.change, r.title, r.tags, r.body, r.edited_at))))
    notes, raw = read_notes(spark, folder), read_note_requests(spark, folder)
    columns = ["seq", "id", "title", "tags", "body", "edited_at"]
    some = 0
    for as_of in {*sorted(got)[:3], dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 17), dt.datetime(2024, 3, 29)}:
        early = raw.where(F.col("ts") < F.lit(as_of).cast("timestamp_ntz"))
        known = early.where(F.col("ingested_at") < F.lit(as_of).cast("timestamp_ntz"))
        true, published = (_values(replay_snapshot(notes, commands_of(classify_requests(x))).collect(), *columns)
                           for x in (early, known))
        want = []
        for seq in true.keys() | published.keys():
            t, p = true.get(seq), published.get(seq)
            if t != p:
                change = "added" if p is None else "removed" if t is None else "changed"
                want.append((seq, (t or p)[1], repr(change), *(t[2:] if t else ["None"] * 4)))
        assert sorted(got.get(as_of, [])) == sorted(want)
        some += len(want)
    assert bool(some) == bool(got)


def test_erased_log_replays_the_same(spark, folder, tmp_path):
    erased = audit.erase_deleted_content(spark, folder)
    notes = read_notes(spark, folder)
    commands = commands_of(classify_requests(erased))
    same = [sorted(map(repr, df.collect())) for df in (replay_snapshot(notes, commands), replay_jobs.replay_current_notes(
        spark, folder).select("seq", "id", "title", "tags", "body", "created_at", "edited_at"))]
    assert same[0] == same[1]
    assert commands.count() == LogRun(spark, folder, content=False).commands.count()
    notes.write.parquet(str(tmp_path / "notes.parquet"))
    erased.write.parquet(str(tmp_path / "note_requests.parquet"))
    again = audit.erase_deleted_content(spark, str(tmp_path))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, erased.collect()))


@pytest.mark.parametrize("at_seq", [0.1, 0.5, 1.0])
def test_store_at_a_command(spark, folder, at_seq):
    commands = LogRun(spark, folder).commands
    seqs = sorted(r.seq for r in commands.select("seq").collect())
    seq = seqs[int(at_seq * (len(seqs) - 1))]
    want = replay_snapshot(read_notes(spark, folder), commands.where(F.col("seq") <= seq))
    got = audit.replay_notes_at_seq(spark, folder, seq)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
