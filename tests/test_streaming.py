"""Streams end equal to the batch jobs, across micro-batches and a restart.

The test lands the request log as several files in arrival order
(ingested_at), runs each stream on the first files, stops, adds the rest,
and resumes from the checkpoint.
"""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jotbook.operators.replay import command_effects
from jotbook.plans import ingest, replay_jobs
from jotbook.plans.context import LogRun
from jotbook.sources import read_notes
from jotbook.streaming.apply import applied_effects, apply_stream, window_counts
from jotbook.streaming.maintain import current_table, maintain_stream
from jotbook.streaming.requests import ingest_stream, ingested_commands, ingested_quarantine
from tests.conftest import data_dir

N_FILES = 5


@pytest.fixture(scope="module")
def landing():
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("odd tables not present")
    table = pq.read_table(f"{folder}/note_requests.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // N_FILES)
    files = []
    for i in range(N_FILES):
        path = f"{land}/part-{i:03d}.parquet"
        files.append((path, table.slice(i * step, step)))
    return folder, land, files


def _land(files, upto):
    for path, part in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(part, path)


def _run_twice(landing, start):
    folder, land, files = landing
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(files, 3)
    start(land, root)
    _land(files, N_FILES)
    start(land, root)
    return folder, root


def _batch_window_counts(run):
    window_start = F.window("ts", "15 minutes").start.cast("timestamp_ntz").alias("window_start")
    return (run.judged.groupBy(window_start, "op")
            .agg(F.count(F.lit(1)).alias("n_commands"),
                 F.count(F.when(F.col("code") == 404, 1)).alias("n_misses")))


def _same(got, want):
    rows = lambda df: sorted(repr(tuple(r)) for r in df.select(*want.columns).collect())
    return rows(got) == rows(want)


def test_stream_ingest_equals_batch(spark, landing):
    folder, root = _run_twice(landing, lambda land, root: ingest_stream(
        spark, land, root, files_per_batch=1))
    want = ingest.ingest_request_log(spark, folder)
    assert _same(ingested_commands(spark, root), want)
    assert _same(ingested_quarantine(spark, root), ingest.invalid_request_rows(spark, folder))


def test_stream_apply_equals_batch(spark, landing):
    folder = landing[0]
    notes = read_notes(spark, folder)
    folder, root = _run_twice(landing, lambda land, root: apply_stream(
        spark, land, notes, root, files_per_batch=2, window_counts=True))
    run = LogRun(spark, folder)
    want = command_effects(run.notes, run.commands).drop("ts")
    assert _same(applied_effects(spark, root), want)
    assert _same(window_counts(spark, root), _batch_window_counts(run))


def test_stream_maintained_table_equals_replay(spark, landing):
    folder, root = _run_twice(landing, lambda land, root: maintain_stream(
        spark, land, root, files_per_batch=1))
    want = replay_jobs.replay_current_notes(spark, folder)
    assert _same(current_table(spark, read_notes(spark, folder), root), want)


def test_bounded_stream_emits_each_outcome_once(spark):
    """Every command that arrived within the bound is emitted once, as a replay
    without the late lines answers it, whatever the batches."""
    import datetime as dt

    from jotbook.operators.replay import replay_outcomes
    from jotbook.plans.ingest import classify_requests, commands_of
    from jotbook.streaming.bounded import bounded_outcomes, emit_rest, emitted_outcomes
    from jotbook.streaming.sinks import read_batches
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("odd tables not present")
    table = pq.read_table(f"{folder}/note_requests.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // 4)
    parts = [(f"{land}/part-{i:03d}.parquet", table.slice(i * step, step)) for i in range(4)]
    notes = read_notes(spark, folder)
    for upto in (2, 4):
        _land(parts, upto)
        bounded_outcomes(spark, land, notes, root, files_per_batch=1)
    early = {r.seq: r.code for r in emitted_outcomes(spark, root).collect()}
    emit_rest(spark, root)
    raw = spark.read.parquet(f"{folder}/note_requests.parquet")
    in_time = raw.where(F.col("ingested_at") <= F.col("ts") + F.lit(dt.timedelta(hours=1)))
    assert in_time.count() < raw.count()
    want = {r.seq: r.code for r in replay_outcomes(notes, commands_of(classify_requests(in_time))).collect()}
    assert {r.seq: r.code for r in emitted_outcomes(spark, root).collect()} == want
    assert early and early.items() <= want.items()
    rows = read_batches(spark, f"{root}/outcomes", "seq bigint")
    assert rows.count() == rows.select("seq").distinct().count()


def test_stream_feed_equals_batch(spark, landing):
    from jotbook.streaming.feed import current_feed, feed_stream
    folder = landing[0]
    notes = read_notes(spark, folder)
    folder, root = _run_twice(landing, lambda land, root: feed_stream(spark, land, notes, root, files_per_batch=1))
    assert _same(current_feed(spark, root), replay_jobs.change_feed(spark, folder))


def test_batches_read_little_of_a_long_history(spark, monkeypatch):
    """A batch resumes right after the one before, unless a line is late, and the
    result is that of a replay."""
    import datetime as dt

    from jotbook import schema as S
    from jotbook.sources import levels
    from jotbook.streaming import apply
    monkeypatch.setattr(levels, "FAN", 3)
    looked_back = []
    known = apply._known

    def watched(spark, root, touched, batch_id):
        for batch, ids, held in known(spark, root, touched, batch_id):
            looked_back.append((batch_id, batch_id - batch))
            yield batch, ids, held

    monkeypatch.setattr(apply, "_known", watched)
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start, rows = dt.datetime(2024, 3, 1), []
    for batch in range(14):
        part = []
        for k in range(6):
            seq = 10 * batch + k + (-96 if batch == 12 and k == 5 else 0)  # one line comes very late
            note, at = f"n{k % 3}", start + dt.timedelta(minutes=seq)
            method = "POST" if batch == 0 and k < 3 else "DELETE" if (batch, k) == (9, 1) else "PUT" if k % 2 else "GET"
            part.append((seq, at, method, "/notes" if method == "POST" else f"/notes/{note}",
                         note if method == "POST" else None, f'{{"title":"{seq}"}}', "10.0.0.1", at))
        rows += part
        spark.createDataFrame(part, S.NOTE_REQUESTS).coalesce(1).write.parquet(f"{land}/part-{batch:02d}.parquet")
        apply_stream(spark, f"{land}/*.parquet", spark.createDataFrame([], S.NOTES), root)
    commands = ingest.commands_of(ingest.classify_requests(spark.createDataFrame(rows, S.NOTE_REQUESTS)))
    want = command_effects(spark.createDataFrame([], S.NOTES), commands).drop("ts")
    assert _same(applied_effects(spark, root), want)
    assert max(back for batch, back in looked_back if batch != 12) == 1
    assert max(back for batch, back in looked_back if batch == 12) > 1


def test_stream_apply_scrambled_arrival(spark):
    """Chunks of the log arrive far out of seq order (creates after their
    updates, deletes before the notes exist); the final content still equals
    the batch replay."""
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("odd tables not present")
    table = pq.read_table(f"{folder}/note_requests.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("seq", "ascending")]))
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // 6)
    order = [3, 0, 5, 1, 4, 2]
    notes = read_notes(spark, folder)
    for i, chunk in enumerate(order):
        pq.write_table(table.slice(chunk * step, step), f"{land}/part-{i:03d}.parquet")
        apply_stream(spark, land, notes, root, files_per_batch=1, window_counts=True)
    run = LogRun(spark, folder)
    want = command_effects(run.notes, run.commands).drop("ts")
    assert _same(applied_effects(spark, root), want)
    assert _same(window_counts(spark, root), _batch_window_counts(run))


def test_contents_are_written_once(spark):
    """However often a note is read, its text is stored only as often as its line comes."""
    import datetime as dt

    from jotbook import schema as S
    land, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    at, text = dt.datetime(2024, 3, 1), "made up for this test"
    rows = [(1, at, "POST", "/notes", "a", f'{{"body":"{text}"}}', "10.0.0.1", at)]
    rows += [(k, at, "GET", "/notes/a", None, None, "10.0.0.1", at) for k in range(2, 50)]
    spark.createDataFrame(rows + rows[:1], S.NOTE_REQUESTS).coalesce(1).write.parquet(f"{land}/part-0.parquet")
    apply_stream(spark, f"{land}/*.parquet", spark.createDataFrame([], S.NOTES), root)
    assert [r.body for r in applied_effects(spark, root).collect()] == [text] * 49
    assert "body" not in spark.read.parquet(f"{root}/effects").columns
    assert spark.read.parquet(f"{root}/commands").where(F.col("body").isNotNull()).count() == 2


def _one_note(spark, path):
    """Tables of a note that is created, read and missed once; made up for the test."""
    import datetime as dt

    from jotbook import schema as S
    at = dt.datetime(2024, 3, 1)
    rows = [(1, at, "POST", "/notes", "a", '{"body":"text"}', "10.0.0.1", at), (2, at, "GET", "/notes/a", None, None, "10.0.0.1", at),
            (3, at, "GET", "/notes/b", None, None, "10.0.0.1", at)]
    spark.createDataFrame(rows, S.NOTE_REQUESTS).write.parquet(f"{path}/note_requests.parquet")
    spark.createDataFrame([(0, "c", "title", None, "text", at, None)], S.NOTES).write.parquet(f"{path}/notes.parquet")
    return str(path)


def test_bounded_stream_keeps_no_contents(spark, tmp_path):
    from jotbook.streaming.bounded import bounded_outcomes, emit_rest, emitted_outcomes
    folder, root = _one_note(spark, tmp_path / "tables"), str(tmp_path / "run")
    bounded_outcomes(spark, f"{folder}/note_requests*.parquet", read_notes(spark, folder), root)
    emit_rest(spark, root)
    assert {r.seq: r.code for r in emitted_outcomes(spark, root).collect()} == {1: 201, 2: 200, 3: 404}
    assert spark.read.parquet(f"{root}/commands").where("title IS NOT NULL OR body IS NOT NULL").count() == 0


def test_window_counts_keep_no_contents(spark, tmp_path, monkeypatch):
    from jotbook.plans.streams import stream_outcome_counts_15min
    kept = tmp_path / "kept"
    monkeypatch.setattr("jotbook.session.checkpoint_dir", lambda spark: str(kept))
    counts = stream_outcome_counts_15min(spark, _one_note(spark, tmp_path / "tables")).collect()
    assert {(r.op, r.n_commands, r.n_misses) for r in counts} == {("create", 1, 0), ("get", 2, 1)}
    commands = spark.read.parquet(*(str(path / "commands") for path in kept.glob("stream_counts-*")))
    assert commands.where("title IS NOT NULL OR body IS NOT NULL").count() == 0
