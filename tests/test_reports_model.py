"""Reports over the replayed log against the sequential model, on whole tables."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from jotbook.plans import activity, content
from tests import model
from tests.conftest import data_dir

KEYED = ("get", "update", "delete")
MS = dt.timedelta(milliseconds=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip("tables not present")
    notes = model.read_rows(folder, "notes")
    cmds, bad = model.commands(folder)
    outcomes, store, reads, lists, around = model.replay(notes, cmds)
    return dict(folder=folder, notes=notes, cmds=cmds, bad=bad, outcomes=outcomes, store=store,
                around=around)


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_per_note_reports(spark, case):
    folder, outs = case["folder"], case["outcomes"]
    seeded = {n["id"]: n for n in case["notes"]}
    created = {o["id"]: o for o in outs if o["op"] == "create" and o["id"] is not None}
    deleted = {o["id"]: o for o in outs if o["op"] == "delete" and o["hit"]}
    updates = Counter(o["id"] for o in outs if o["op"] == "update" and o["hit"])
    want = {}
    for nid in list(seeded) + list(created):
        if nid in seeded:
            status = "deleted" if nid in deleted else ("updated" if updates[nid] else "unchanged")
        else:
            status = "created_deleted" if nid in deleted else "created"
        want[nid] = (status, updates[nid])
    got = {r["id"]: (r["status"], r["n_updates"]) for r in _rows(activity.store_diff(spark, folder))}
    assert got == want
    life = {}
    for nid, o in deleted.items():
        born = seeded[nid]["created_at"] if nid in seeded else created[nid]["ts"]
        life[nid] = (born, o["ts"], (o["ts"] - born) // MS)
    got = {r["id"]: (r["created_at"], r["deleted_at"], r["lifetime_ms"])
           for r in _rows(activity.note_lifetimes(spark, folder))}
    assert got == life
    known = set(seeded) | set(created)
    asked = defaultdict(list)
    for o in outs:
        if o["op"] in KEYED and o["id"] is not None and o["id"] not in known:
            asked[o["id"]].append(o["seq"])
    got = {r["id"]: (r["n_requests"], r["first_seq"], r["last_seq"])
           for r in _rows(activity.orphan_request_ids(spark, folder))}
    assert got == {k: (len(v), min(v), max(v)) for k, v in asked.items()}
    first_read = {}
    for o in outs:
        if o["op"] == "get" and o["hit"]:
            first_read.setdefault(o["id"], o["ts"])
    want = {}
    for o in outs:
        if o["op"] == "create" and o["id"] is not None:
            fr = first_read.get(o["id"])
            want[o["id"]] = (o["ts"], fr, None if fr is None else (fr - o["ts"]) // MS)
    got = {r["id"]: (r["created_at"], r["first_read_at"], r["latency_ms"])
           for r in _rows(activity.first_read_latency(spark, folder)) if r["id"] is not None}
    assert got == want
    acts = defaultdict(lambda: [0, 0, None, None])
    for o in outs:
        if o["hit"] and o["op"] == "update":
            a = acts[o["id"]]
            a[0] += 1
            a[2] = o["ts"] if a[2] is None else min(a[2], o["ts"])
            a[3] = o["ts"] if a[3] is None else max(a[3], o["ts"])
    for o in outs:
        if o["hit"] and o["op"] == "get" and o["id"] in acts:
            acts[o["id"]][1] += 1
    got = {r["id"]: [r["n_updates"], r["n_reads"], r["first_edit_at"], r["last_edit_at"]]
           for r in _rows(activity.edit_activity_per_note(spark, folder))}
    assert got == dict(acts)


def test_content_reports(spark, case):
    folder = case["folder"]
    store = list(case["store"].values())
    occ, per_note = Counter(), Counter()
    index = {}
    for n in store:
        tags = [t for t in (n["tags"] or []) if t is not None]
        for t in set(tags):
            per_note[t] += 1
            index[(t, n["id"])] = ((n["tags"].index(t) + 1), tags.count(t))
        occ.update(tags)
    got = {r["tag"]: (r["n_notes"], r["n_occurrences"]) for r in _rows(content.tag_counts_current(spark, folder))}
    assert got == {t: (per_note[t], occ[t]) for t in per_note}
    got = {(r["tag"], r["id"]): (r["first_position"], r["n_times"])
           for r in _rows(content.tag_index(spark, folder)) if r["id"] is not None}
    assert got == {k: v for k, v in index.items() if k[1] is not None}
    groups = defaultdict(list)
    for n in store:
        groups[(n["title"], json.dumps(n["tags"]), n["body"])].append(n)
    want = {}
    for g in groups.values():
        if len(g) >= 2:
            first = min(g, key=lambda n: n["seq"])["id"]
            for n in g:
                want[n["id"]] = (first, len(g))
    got = {r["id"]: (r["group_id"], r["n_in_group"]) for r in _rows(content.duplicate_content_notes(spark, folder))}
    assert got == want
    lines = {r["seq"]: json.loads(r["line"]) for r in _rows(content.export_current_notes_json(spark, folder))}
    assert len(lines) == len(store)
    for n in store:
        obj = lines[n["seq"]]
        assert (obj.get("title"), obj.get("tags"), obj.get("body"), obj.get("id")) == \
            (n["title"], n["tags"], n["body"], n["id"])


def test_responses(spark, case):
    folder = case["folder"]
    got = {r["seq"]: (r["code"], json.loads(r["response"]))
           for r in _rows(content.render_command_responses(spark, folder))}
    want_seqs = {o["seq"] for o in case["outcomes"] if o["op"] != "list"}
    assert set(got) == want_seqs
    for o in case["outcomes"]:
        if o["op"] == "list":
            continue
        code, body = got[o["seq"]]
        assert code == o["code"] and body["status"] == o["status"]
        if o["op"] == "create":
            assert list(body) == ["status", "message", "data"]
            assert body["data"].get("noteId") == o["id"]
        elif o["op"] == "get" and o["hit"]:
            before = case["around"][o["seq"]][0]
            assert list(body) == ["status", "data"]
            note = body["data"]["note"]
            assert (note.get("title"), note.get("tags"), note.get("body"), note["id"]) == \
                (before["title"], before["tags"], before["body"], before["id"])
        else:
            assert body == {"status": o["status"], "message": o["message"]}
