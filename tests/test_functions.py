"""Body parsing, routes, ids, times and JSON rendering on small rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F
from jotbook.functions.payload import with_body
from jotbook.functions.render import note_line
from jotbook.functions.routes import route

# Bodies as clients send them, including broken ones; all made up for the test.
BODIES = [
    ('{"title":"a","tags":["x","x"],"body":"b","id":"evil"}', ("a", ["x", "x"], "b", None)),
    ("{}", (None, None, None, None)),
    ('{"title":null}', (None, None, None, None)),
    ('{"Title":"a"}', (None, None, None, None)),
    ('{"title":"a","title":"b"}', ("b", None, None, None)),
    ('{"title":7,"body":{"k": 1}}', ("7", None, '{"k":1}', None)),
    ('{\r\n  "title": "t",\r\n  "tags": []\r\n}', ("t", [], None, None)),
    ('{"title":"\\u00e9"}', ("é", None, None, None)),
    ('{"title":7,"tags":"x"}', (None, None, None, "shape")),
    ('{"tags":"a,b"}', (None, None, None, "shape")),
    ('{"tags":[1,"a"]}', (None, None, None, "shape")),
    ('{"tags":[null,"a"]}', (None, None, None, "shape")),
    ("[]", (None, None, None, "shape")),
    ('[{"title":"a"}]', (None, None, None, "shape")),
    ("7", (None, None, None, "shape")),
    ("null", (None, None, None, "shape")),
    ('"note"', (None, None, None, "shape")),
    ("true", (None, None, None, "shape")),
    ('{"title":', (None, None, None, "json")),
    ('{"title":"a"} x', (None, None, None, "json")),
    ('{"title":"a",}', (None, None, None, "json")),
    ("{'title':'a'}", (None, None, None, "json")),
    ('{"title":"a"} x}', (None, None, None, "json")),
    ('{"title":"a"}}', (None, None, None, "json")),
    ('{"title":"a"}] x}', (None, None, None, "json")),
    ('{"title":"a"}{"title":"b"}', (None, None, None, "json")),
    ('{"title":"a"},{"title":"b"}', (None, None, None, "json")),
    ('{"title":NaN}', (None, None, None, "json")),
    ('{"title":"x","body":[{"a":1}]}', ("x", None, '[{"a":1}]', None)),
    ('{"tags":5,"tags":["a"]}', (None, ["a"], None, None)),
    ('{"tags":["a"],"tags":5}', (None, None, None, "shape")),
    ('{"tags":["a"],"tags":null}', (None, None, None, None)),
    ('{"tags":[null]}', (None, None, None, "shape")),
    ('{"tags":["1","true","{}"]}', (None, ["1", "true", "{}"], None, None)),
    ('{"tags":{"a":"b"}}', (None, None, None, "shape")),
    ('{"title":12345678901234567890.123456789}', ("12345678901234567890.123456789", None, None, None)),
    ('{"title":"1.50","body":1.5}', ("1.50", None, "1.5", None)),
    ('{"title":12345678901234567890123}', ("12345678901234567890123", None, None, None)),
    ("", (None, None, None, "empty")),
    ("  \n", (None, None, None, "empty")),
    (None, (None, None, None, "empty")),
]


def test_body_rules(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(BODIES)], "i int, raw string")
    got = {r.i: (r.title, r.tags, r.body, r.problem)
           for r in with_body(df, "raw").collect()}
    for i, (raw, want) in enumerate(BODIES):
        assert got[i] == want, raw


def test_body_guard_skips_rows(spark):
    df = spark.createDataFrame([("x", False), ('{"title":"a"}', True)], "raw string, g boolean")
    rows = with_body(df, "raw", guard=F.col("g")).orderBy("g").collect()
    assert (rows[0].problem, rows[0].title) == (None, None)
    assert (rows[1].problem, rows[1].title) == (None, "a")


def test_routes(spark):
    cases = [
        ("POST", "/notes", "abc", ("create", "abc")),
        ("GET", "/notes", None, ("list", None)),
        ("GET", "/notes/ab%20", None, ("get", "ab ")),
        ("PUT", "/notes/%41b", None, ("update", "Ab")),
        ("DELETE", "/notes/a+b", None, ("delete", "a+b")),
        ("GET", "/notes/", None, (None, None)),
        ("GET", "/notes/a/", None, (None, None)),
        ("GET", "/notes/a/tags", None, (None, None)),
        ("PATCH", "/notes/a", None, (None, None)),
        ("OPTIONS", "/notes", None, (None, None)),
        ("GET", "/api/notes", None, (None, None)),
        ("POST", "/notes/a", None, (None, None)),
        ("GET", "/notes/%zz", None, (None, None)),
    ]
    df = spark.createDataFrame([(i, m, p, a) for i, (m, p, a, _) in enumerate(cases)],
                               "i int, method string, path string, assigned string")
    got = {r.i: (r.r.op, r.r.id) for r in df.select(
        "i", route(F.col("method"), F.col("path"), F.col("assigned")).alias("r")).collect()}
    for i, case in enumerate(cases):
        assert got[i] == case[3], case


def test_note_line_round_trip(spark):
    rows = [(1, "i1", 'q"\\/\né\U0001F600', ["b", "a", "b"], None,
             dt.datetime(2024, 3, 1, 9, 5, 7, 120000), None),
            (2, "i2", None, None, "", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2, 1, 2, 3, 4000))]
    df = spark.createDataFrame(rows, "seq bigint, id string, title string, tags array<string>, "
                                     "body string, created_at timestamp_ntz, edited_at timestamp_ntz")
    lines = {r.seq: r.line for r in df.select("seq", note_line(df).alias("line")).collect()}
    first = json.loads(lines[1])
    assert list(first) == ["title", "tags", "id", "createAt", "updateAt"]
    assert first["title"] == rows[0][2] and first["tags"] == ["b", "a", "b"]
    assert first["createAt"] == first["updateAt"] == "2024-03-01T09:05:07.120Z"
    second = json.loads(lines[2])
    assert list(second) == ["body", "id", "createAt", "updateAt", "updatedAt"]
    assert second["updatedAt"] == "2024-03-02T01:02:03.004Z"


def test_commands_do_not_carry_the_raw_request(spark):
    import datetime as dt

    from jotbook import schema as S
    from jotbook.plans.ingest import classify_requests
    at = dt.datetime(2024, 3, 1)
    log = spark.createDataFrame([(1, at, "POST", "/notes", "a", '{"body":"b"}', "10.0.0.1", at),
                                 (2, at, "POST", "/notes", "c", "{", "10.0.0.1", at)], S.NOTE_REQUESTS)
    rows = {r.seq: (r.payload, r.body, r.reason) for r in classify_requests(log).collect()}
    assert rows == {1: (None, "b", None), 2: ("{", None, "payload")}
