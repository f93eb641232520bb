"""A small sequential model of the note service, for checking the Spark jobs.

It applies the request log one command at a time to an in-memory dict, the
way the service does, and records every answer. It is deliberately naive.
"""

from __future__ import annotations

import json
import re
from urllib.parse import unquote

import pyarrow.parquet as pq

_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
_ITEM = re.compile(r"^/notes/([^/]+)$")
_BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")

MESSAGES = {
    ("create", True): (201, "success", "Catatan berhasil ditambahkan"),
    ("list", True): (200, "success", None),
    ("get", True): (200, "success", None),
    ("get", False): (404, "fail", "Catatan tidak ditemukan"),
    ("update", True): (200, "success", "Catatan berhasil diperbarui"),
    ("update", False): (404, "fail", "Gagal memperbarui catatan. Id tidak ditemukan"),
    ("delete", True): (200, "success", "Catatan berhasil dihapus"),
    ("delete", False): (404, "fail", "Catatan gagal dihapus. Id tidak ditemukan"),
}


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_body(raw):
    """(title, tags, body, problem) under the body rules."""
    if raw is None or _BLANK.fullmatch(raw):
        return None, None, None, "empty"
    try:
        value = json.loads(raw)
    except ValueError:
        return None, None, None, "json"
    if not isinstance(value, dict):
        return None, None, None, "shape"
    tags = value.get("tags")
    if tags is not None and not (isinstance(tags, list) and all(isinstance(t, str) for t in tags)):
        return None, None, None, "shape"
    return _text(value.get("title")), tags, _text(value.get("body")), None


def classify(row):
    """(op, id, title, tags, body, reason) for one raw log row."""
    method, path = row["method"], row["path"]
    op = note_id = None
    if method == "POST" and path == "/notes":
        op, note_id = "create", row["assigned_id"]
    elif method == "GET" and path == "/notes":
        op = "list"
    else:
        m = _ITEM.match(path)
        if m and method in ("GET", "PUT", "DELETE") and not _BAD_ESCAPE.search(m.group(1)):
            op = {"GET": "get", "PUT": "update", "DELETE": "delete"}[method]
            note_id = unquote(m.group(1), errors="replace")
    if op is None:
        return None, None, None, None, None, "route"
    if op in ("create", "update"):
        title, tags, body, problem = parse_body(row["payload"])
        if problem:
            return op, note_id, None, None, None, "payload"
        return op, note_id, title, tags, body, None
    return op, note_id, None, None, None, None


def commands(folder):
    """Distinct-seq rows classified; returns (commands, quarantine)."""
    seen = {}
    for row in read_rows(folder, "note_requests"):
        seen.setdefault(row["seq"], row)
    cmds, bad = [], []
    for seq in sorted(seen):
        row = seen[seq]
        op, nid, title, tags, body, reason = classify(row)
        if reason:
            bad.append(dict(seq=seq, method=row["method"], path=row["path"],
                            payload=row["payload"], reason=reason, remote_addr=row["remote_addr"]))
        else:
            cmds.append(dict(seq=seq, ts=row["ts"], op=op, id=nid, title=title, tags=tags,
                             body=body, remote_addr=row["remote_addr"]))
    return cmds, bad


def replay(notes, cmds):
    """Apply commands in seq order. Returns (outcomes, store, reads, lists, history)."""
    store = {}
    for n in sorted(notes, key=lambda r: r["seq"]):
        store[n["id"]] = dict(n)
    outcomes, reads, lists, before_after = [], {}, {}, {}
    for c in sorted(cmds, key=lambda r: r["seq"]):
        op, nid = c["op"], c["id"]
        before = dict(store[nid]) if nid in store else None
        if op == "create":
            key = nid if nid is not None else ("no id", c["seq"])
            store[key] = dict(seq=c["seq"], id=nid, title=c["title"], tags=c["tags"],
                              body=c["body"], created_at=c["ts"], edited_at=None)
            hit = True
        elif op == "list":
            live = [n["seq"] for n in store.values()]
            lists[c["seq"]] = (len(live), min(live) if live else None)
            hit = True
        elif op == "get":
            hit = nid in store
            reads[c["seq"]] = before if hit else None
        elif op == "update":
            hit = nid in store
            if hit:
                store[nid] = dict(store[nid], title=c["title"], tags=c["tags"], body=c["body"],
                                  edited_at=c["ts"])
        else:
            hit = nid in store
            if hit:
                del store[nid]
        after = dict(store[nid]) if nid is not None and nid in store else None
        before_after[c["seq"]] = (before, after)
        code, status, message = MESSAGES[(op, hit)]
        outcomes.append(dict(seq=c["seq"], op=op, id=nid, code=code, status=status,
                             message=message, note_id=nid if op == "create" else None,
                             ts=c["ts"], hit=hit))
    return outcomes, store, reads, lists, before_after
