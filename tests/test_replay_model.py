"""The log jobs against a sequential model of the service, on whole tables."""

import datetime as dt
import os

import pytest

from jotbook.plans import activity, ingest, replay_jobs
from tests import model
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _folder(name):
    path = data_dir(name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} tables not present")
    return path


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = _folder(request.param)
    notes = model.read_rows(folder, "notes")
    cmds, bad = model.commands(folder)
    outcomes, store, reads, lists, around = model.replay(notes, cmds)
    return dict(folder=folder, notes=notes, cmds=cmds, bad=bad, outcomes=outcomes,
                store=store, reads=reads, lists=lists, around=around)


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_ingest_matches_model(spark, case):
    got = {r["seq"]: r for r in _rows(ingest.ingest_request_log(spark, case["folder"]))}
    want = {c["seq"]: c for c in case["cmds"]}
    assert got.keys() == want.keys()
    for seq, c in want.items():
        g = got[seq]
        assert (g["op"], g["id"], g["title"], g["tags"], g["body"], g["ts"]) == \
            (c["op"], c["id"], c["title"], c["tags"], c["body"], c["ts"]), seq


def test_quarantine_matches_model(spark, case):
    got = {r["seq"]: r["reason"] for r in _rows(ingest.invalid_request_rows(spark, case["folder"]))}
    assert got == {b["seq"]: b["reason"] for b in case["bad"]}


def test_outcomes_match_model(spark, case):
    got = {r["seq"]: r for r in _rows(replay_jobs.replay_request_outcomes(spark, case["folder"]))}
    assert len(got) == len(case["outcomes"])
    for o in case["outcomes"]:
        g = got[o["seq"]]
        assert (g["op"], g["id"], g["code"], g["status"], g["message"], g["note_id"]) == \
            (o["op"], o["id"], o["code"], o["status"], o["message"], o["note_id"]), o["seq"]


def _note(n):
    return (n["seq"], n["id"], n["title"], n["tags"], n["body"], n["created_at"], n["edited_at"])


def test_current_notes_match_model(spark, case):
    got = sorted(_note(r) for r in _rows(replay_jobs.replay_current_notes(spark, case["folder"])))
    assert got == sorted(_note(n) for n in case["store"].values())


def test_notes_as_of_match_model(spark, case):
    cutoff = dt.datetime(2024, 3, 15)
    early = [c for c in case["cmds"] if c["ts"] < cutoff]
    _, store, _, _, _ = model.replay(case["notes"], early)
    got = sorted(_note(r) for r in _rows(replay_jobs.replay_notes_as_of(spark, case["folder"])))
    assert got == sorted(_note(n) for n in store.values())


def test_get_reads_match_model(spark, case):
    got = {r["seq"]: r for r in _rows(replay_jobs.replay_get_reads(spark, case["folder"]))}
    assert got.keys() == case["reads"].keys()
    for seq, note in case["reads"].items():
        g = got[seq]
        assert g["hit"] == (note is not None)
        if note is not None:
            assert (g["note_seq"], g["title"], g["tags"], g["body"], g["created_at"], g["edited_at"]) == \
                (note["seq"], note["title"], note["tags"], note["body"], note["created_at"], note["edited_at"])


def test_list_sizes_match_model(spark, case):
    got = {r["seq"]: (r["n_notes"], r["first_seq"])
           for r in _rows(replay_jobs.list_request_sizes(spark, case["folder"]))}
    assert got == case["lists"]


def test_change_feed_replays_to_current_store(spark, case):
    feed = sorted(_rows(replay_jobs.change_feed(spark, case["folder"])), key=lambda r: r["seq"])
    store = {n["id"]: dict(n) for n in case["notes"]}
    for r in feed:
        if r["op"] == "delete":
            del store[r["id"]]
        elif r["op"] == "create":
            store[r["id"] if r["id"] is not None else ("no id", r["seq"])] = dict(seq=r["seq"], id=r["id"], title=r["title"], tags=r["tags"],
                                  body=r["body"], created_at=r["ts"], edited_at=None)
        else:
            store[r["id"]].update(title=r["title"], tags=r["tags"], body=r["body"], edited_at=r["ts"])
    assert sorted(map(_note, store.values())) == sorted(map(_note, case["store"].values()))


def test_versions_match_model(spark, case):
    got = {(r["id"], r["version"]): r for r in _rows(replay_jobs.note_versions_history(spark, case["folder"]))}
    want = {}
    for n in case["notes"]:
        want[(n["id"], 1)] = dict(from_seq=n["seq"], title=n["title"], tags=n["tags"],
                                  body=n["body"], edited_at=n["edited_at"], to_seq=None, deleted=False)
    latest = {n["id"]: 1 for n in case["notes"]}
    by_seq = {c["seq"]: c for c in case["cmds"]}
    for o in case["outcomes"]:
        c = by_seq[o["seq"]]
        if o["id"] is None:
            continue
        if o["op"] == "create":
            latest[o["id"]] = 1
            want[(o["id"], 1)] = dict(from_seq=o["seq"], title=c["title"], tags=c["tags"],
                                      body=c["body"], edited_at=None, to_seq=None, deleted=False)
        elif o["op"] in ("update", "delete") and o["hit"]:
            v = latest[o["id"]]
            want[(o["id"], v)]["to_seq"] = o["seq"]
            if o["op"] == "delete":
                want[(o["id"], v)]["deleted"] = True
            else:
                latest[o["id"]] = v + 1
                want[(o["id"], v + 1)] = dict(from_seq=o["seq"], title=c["title"], tags=c["tags"],
                                              body=c["body"], edited_at=c["ts"], to_seq=None,
                                              deleted=False)
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert {f: g[f] for f in w} == w, k


def test_update_reports_match_model(spark, case):
    erased, same, added = {}, set(), {}
    for o in case["outcomes"]:
        if o["op"] != "update" or not o["hit"]:
            continue
        before, after = case["around"][o["seq"]]
        names = [f for f in ("title", "tags", "body") if after[f] is None and before[f] is not None]
        if names:
            erased[o["seq"]] = names
        if all(after[f] == before[f] for f in ("title", "tags", "body")):
            same.add(o["seq"])
        b, a = list(before["tags"] or []), list(after["tags"] or [])
        plus = sorted(t for t in set(a) for _ in range(max(0, a.count(t) - b.count(t))))
        minus = sorted(t for t in set(b) for _ in range(max(0, b.count(t) - a.count(t))))
        added[o["seq"]] = (plus, minus)
    folder = case["folder"]
    assert {r["seq"]: r["erased"] for r in _rows(activity.erasing_updates(spark, folder))} == erased
    assert {r["seq"] for r in _rows(activity.no_change_updates(spark, folder))} == same
    got = {r["seq"]: (r["added"], r["removed"]) for r in _rows(activity.tag_edits(spark, folder))}
    assert got == added


def test_outcome_reports_match_model(spark, case):
    folder = case["folder"]
    counts = {}
    for o in case["outcomes"]:
        counts[(o["op"], o["code"])] = counts.get((o["op"], o["code"]), 0) + 1
    assert {(r["op"], r["code"]): r["n"] for r in _rows(activity.outcome_counts(spark, folder))} == counts
    deleted_at = {o["id"]: o["seq"] for o in case["outcomes"] if o["op"] == "delete" and o["hit"]}
    after_delete = {o["seq"]: deleted_at[o["id"]] for o in case["outcomes"]
                    if o["op"] in ("get", "update", "delete") and not o["hit"]
                    and o["id"] in deleted_at and deleted_at[o["id"]] < o["seq"]}
    got = {r["seq"]: r["deleted_seq"] for r in _rows(activity.requests_after_delete(spark, folder))}
    assert got == after_delete
    prev, rapid = {}, {}
    for o in case["outcomes"]:
        if o["op"] == "update" and o["hit"]:
            if o["id"] in prev:
                p = prev[o["id"]]
                gap = (o["ts"] - p["ts"]) // dt.timedelta(milliseconds=1)
                if gap < 1000:
                    rapid[o["seq"]] = (p["seq"], gap)
            prev[o["id"]] = o
    got = {r["seq"]: (r["prev_seq"], r["gap_ms"]) for r in _rows(activity.rapid_overwrites(spark, folder))}
    assert got == rapid


def test_many_buckets_match_model(spark, case):
    """Small seq buckets spread every note over many buckets, exercising the
    carry between buckets that keeps hot notes off a single task."""
    from jotbook.operators.ordered import SeqBuckets
    from jotbook.operators.replay import list_sizes, replay_reads, version_history
    from jotbook.plans.context import LogRun
    run = LogRun(spark, case["folder"])
    buckets = SeqBuckets.fit(run.commands, rows_per_bucket=7)
    assert (buckets.width * 7) < (max(c["seq"] for c in case["cmds"]) - min(c["seq"] for c in case["cmds"]))
    from jotbook.operators.replay import replay_states
    states = replay_states(run.notes, run.commands, run.judged, buckets)
    got = {r.seq: r for r in replay_reads(states).collect()}
    for seq, note in case["reads"].items():
        assert got[seq].hit == (note is not None)
        if note is not None:
            assert (got[seq].note_seq, got[seq].title, got[seq].tags, got[seq].body) == \
                (note["seq"], note["title"], note["tags"], note["body"])
    sizes = {r.seq: (r.n_notes, r.first_seq)
             for r in list_sizes(run.notes, run.judged, run.life, buckets).collect()}
    assert sizes == case["lists"]
    small = {(r.id, r.version): (r.from_seq, r.to_seq, r.deleted)
             for r in version_history(run.notes, run.judged, buckets).collect()}
    large = {(r.id, r.version): (r.from_seq, r.to_seq, r.deleted)
             for r in version_history(run.notes, run.judged, SeqBuckets.fit(run.commands)).collect()}
    assert small == large
