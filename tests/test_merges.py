"""Stores put right and dated lines: equal to reference SQL, and small cases of each rule."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.plans import lines, merges
from tests.conftest import data_dir

JOBS = [(merges.merge_offline_edits, merges.MERGE_OFFLINE_SQL), (merges.merge_resent_notes, merges.MERGE_RESENT_SQL),
        (merges.unify_tags, merges.UNIFY_TAGS_SQL), (lines.note_line_origins, lines.LINE_ORIGINS_SQL)]
START = dt.datetime(2024, 3, 1)


def _folder(spark, path, notes, requests):
    """Tables of notes (id, tags, body) and requests (millisecond, client, method, id, fields), made up for the test."""
    rows = [(k, note, None, tags, body, START, None) for k, (note, tags, body) in enumerate(notes)]
    spark.createDataFrame(rows, S.NOTES).write.parquet(f"{path}/notes.parquet")
    log = []
    for k, (at, client, method, note, fields) in enumerate(requests):
        ts = START + dt.timedelta(milliseconds=at)
        row = dict(seq=100 + k, ts=ts, method=method, path="/notes" if method == "POST" else f"/notes/{note}",
                   assigned_id=note if method == "POST" else None, payload=fields and json.dumps(fields),
                   remote_addr=client, ingested_at=ts)
        log.append(tuple(row[field] for field in S.NOTE_REQUESTS.fieldNames()))
    spark.createDataFrame(log, S.NOTE_REQUESTS).write.parquet(f"{path}/note_requests.parquet")
    return str(path)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_equal_reference_sql(spark, name, job, sql):
    con = duckdb.connect()
    for table in ("notes", "note_requests", "batch_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir(name)}/{table}.parquet')")
    want = con.sql(sql)
    got = job(spark, data_dir(name))
    assert got.columns == want.columns
    assert sorted(repr(tuple(row)) for row in got.collect()) == sorted(map(repr, want.fetchall()))


def test_resent_creates_are_one_note(spark, tmp_path):
    text, other = {"body": "x"}, {"body": "y"}
    folder = _folder(spark, tmp_path, [], [
        (0, "a", "DELETE", "n2", None),  # before the id was given: finds nothing
        (0, "a", "POST", "n1", text), (100, "b", "POST", "n5", text), (900, "a", "POST", "n2", text),
        (950, "a", "POST", "n9", other), (1800, "a", "POST", None, text), (2799, "a", "POST", "n3", text),
        (3799, "a", "POST", "n4", text),  # a full second later
        (5000, "c", "PUT", "n3", other), (6000, "c", "DELETE", "n5", None),
        (7000, "d", "POST", None, text), (7001, "d", "POST", "n6", text), (7500, "c", "PUT", "n6", {"title": "t"})])
    found = {r.seq: (r.id, r.title, r.body, r.resent_ids) for r in merges.merge_resent_notes(spark, folder).collect()}
    assert found == {101: ("n1", None, "y", ["n2", "n3"]), 104: ("n9", None, "y", []), 107: ("n4", None, "x", []),
                     110: (None, "t", None, ["n6"])}


def test_alike_tags_get_the_spelling_of_most_notes(spark, tmp_path):
    tags = [["Caf\u00e9", "b", None], ["caf\u00e9 ", "B", "b"], ["cafe\u0301", "cafe\u0301", "cafe"], ["\u2003caf\u00e9", "B"],
            ["cafe\u0301"], None, [], [None], ["", " "]]
    folder = _folder(spark, tmp_path, [(f"n{k}", x, None) for k, x in enumerate(tags)], [])
    store = merges.unify_tags(spark, folder)
    kept = "cafe\u0301"
    assert [r.tags for r in store.orderBy("seq").collect()] == [
        [kept, "B"], [kept, "B"], [kept, "cafe"], [kept, "B"], [kept], None, [], [], [""]]
    assert merges.kept_spellings(store).count() == 0


def test_three_way_merge(spark):
    def store(rows):
        return spark.createDataFrame([(k, f"n{k}", title, None, body, START, at and START + dt.timedelta(days=at))
                                      for k, title, body, at in rows], S.NOTES)

    base = store([(k, "t", "b", None) for k in range(8)])
    bulk = store([(0, "t", "b", None), (1, "T", "b", 1), (2, "T", "b", 3), (3, "T", "B", 1), (4, "T", "b", 1), (6, "t", "b", 5)])
    live = store([(0, "t", "b", None), (1, "t", "B", 2), (2, "U", "b", 2), (3, "T", None, 2), (5, "t", "b", 2), (7, "t", "B", 2),
                  (50, "new", None, None)])
    found = merges.merge_stores(base, bulk, live).withColumn("day", F.dayofmonth("edited_at") - 1)
    assert {r.seq: (r.title, r.body, r.day, r.conflicts) for r in found.collect()} == {
        0: ("t", "b", None, []), 1: ("T", "B", 2, []), 2: ("U", "b", 3, ["title"]), 3: ("T", None, 2, ["body"]),
        4: ("T", "b", 1, ["deleted"]), 7: ("t", "B", 2, ["deleted"]), 50: ("new", None, None, [])}


def test_lines_date_from_their_last_return(spark, tmp_path):
    def put(body):
        return "PUT", "n0", {"body": body}

    folder = _folder(spark, tmp_path, [("n0", None, "a\nb\n\nc"), ("n1", None, ""), ("n2", None, " \r\nz\nz")], [
        (0, "x", *put("b\nc\nd")), (1, "y", *put("d\na\nc\nc")), (2, "x", "POST", None, {"body": "new"}),
        (3, "z", *put("c\nb\na")), (4, "z", *put("a\n\nb\nc"))])
    found = {(r.note_seq, r.line): (r.since_seq, r.client) for r in lines.note_line_origins(spark, folder).collect()}
    assert found == {(0, "a"): (101, "y"), (0, "b"): (103, "z"), (0, "c"): (0, None), (2, " \r"): (2, None),
                     (2, "z"): (2, None), (102, "new"): (102, "x")}


def test_line_origins_write_no_titles(spark, tmp_path, monkeypatch):
    """Lines come from bodies alone, so no table on the way to them holds titles."""
    kept = tmp_path / "kept"
    monkeypatch.setattr("jotbook.session.checkpoint_dir", lambda spark: str(kept))
    folder = str(tmp_path / "tables")
    _folder(spark, folder, [("a", None, "one")], [(1, "x", "PUT", "a", {"title": "T", "body": "one\ntwo"}),
                                                  (2, "y", "POST", "b", {"title": "U", "body": "two"})])
    found = {(r.id, r.line): (r.since_seq, r.client) for r in lines.note_line_origins(spark, folder).collect()}
    assert found == {("a", "one"): (0, None), ("a", "two"): (100, "x"), ("b", "two"): (101, "y")}
    written = [spark.read.parquet(str(path)) for path in kept.iterdir()]
    assert written and not any(table.where(F.col("title").isNotNull()).count() for table in written if "title" in table.columns)
