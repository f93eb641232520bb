"""Hand-built command logs: the service's own create/list/get/update/delete
scenario, and edge cases of the rules."""

import datetime as dt

from jotbook import schema as S
from jotbook.operators.ordered import SeqBuckets
from jotbook.operators.replay import (judge, lifecycle, list_sizes, replay_outcomes,
                                      replay_reads, replay_snapshot, replay_states)

T0 = dt.datetime(2024, 1, 1)


def _log(spark, rows):
    data = [(seq, T0 + dt.timedelta(seconds=seq), op, nid, title, tags, body)
            for seq, op, nid, title, tags, body in rows]
    return spark.createDataFrame(data, S.COMMANDS)


def _empty_notes(spark):
    return spark.createDataFrame([], S.NOTES)


def test_service_scenario(spark):
    a = ("Catatan A", ["Android", "Web"], "Isi dari catatan A")
    b = ("Catatan A Revised", ["Android", "Web"], "Isi dari Catatan A Revised")
    log = _log(spark, [(1, "create", "n1", *a), (2, "list", None, None, None, None),
                       (3, "get", "n1", None, None, None), (4, "update", "n1", *b),
                       (5, "get", "n1", None, None, None), (6, "delete", "n1", None, None, None),
                       (7, "get", "n1", None, None, None)])
    notes = _empty_notes(spark)
    out = {r.seq: (r.code, r.status, r.message) for r in replay_outcomes(notes, log).collect()}
    assert out[1] == (201, "success", "Catatan berhasil ditambahkan")
    assert out[4] == (200, "success", "Catatan berhasil diperbarui")
    assert out[6] == (200, "success", "Catatan berhasil dihapus")
    assert out[7] == (404, "fail", "Catatan tidak ditemukan")
    judged = judge(log, lifecycle(notes, log))
    states = replay_states(notes, log, judged, SeqBuckets.fit(log, rows_per_bucket=2))
    reads = {r.seq: r for r in replay_reads(states).collect()}
    assert (reads[3].title, reads[3].tags, reads[3].body) == a
    assert (reads[5].title, reads[5].tags, reads[5].body) == b
    assert not reads[7].hit
    sizes = {r.seq: r.n_notes for r in list_sizes(notes, judged, lifecycle(notes, log),
                                                   SeqBuckets.fit(log, rows_per_bucket=2)).collect()}
    assert sizes == {2: 1}
    assert replay_snapshot(notes, log).count() == 0


def test_edge_cases(spark):
    log = _log(spark, [
        (1, "delete", "a", None, None, None),
        (2, "create", "a", "t", ["y", "x", "x"], "b"),
        (3, "create", "b", "t", ["y", "x", "x"], "b"),
        (4, "get", "a", None, None, None),
        (5, "update", "a", "t2", None, None),
        (6, "get", "a", None, None, None),
        (7, "get", "A", None, None, None),
        (8, "update", "z", "ghost", None, None),
        (9, "create", "c", "", [], ""),
        (10, "delete", "c", None, None, None),
        (11, "update", "c", "back", None, None),
        (12, "delete", "c", None, None, None),
        (13, "create", "d", None, None, None),
        (14, "update", "b", "t", ["y", "x", "x"], "b"),
    ])
    notes = _empty_notes(spark)
    codes = {r.seq: r.code for r in replay_outcomes(notes, log).collect()}
    assert codes == {1: 404, 2: 201, 3: 201, 4: 200, 5: 200, 6: 200, 7: 404, 8: 404,
                     9: 201, 10: 200, 11: 404, 12: 404, 13: 201, 14: 200}
    final = {r.id: r for r in replay_snapshot(notes, log).collect()}
    assert sorted(final) == ["a", "b", "d"]
    assert (final["a"].title, final["a"].tags, final["a"].body) == ("t2", None, None)
    assert final["a"].edited_at == T0 + dt.timedelta(seconds=5)
    assert final["b"].edited_at == T0 + dt.timedelta(seconds=14) and final["b"].seq == 3
    assert final["d"].edited_at is None
    as_of_9 = sorted(r.id for r in replay_snapshot(notes, log, as_of_seq=9).collect())
    assert as_of_9 == ["a", "b", "c"]
    assert replay_snapshot(notes, log, as_of_seq=1).count() == 0
