"""Who wrote what: the request and client behind every line of the current notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.operators.delivery import distinct_deliveries
from jotbook.operators.ordered import SeqBuckets
from jotbook.operators.replay import judge, lifecycle, replay_snapshot, replay_states
from jotbook.plans.context import publish
from jotbook.plans.ingest import classify_rows
from jotbook.plans.replay_jobs import CURRENT_NOTES_CTE, REPLAY_OUTCOMES_CTE, VERSIONS_CTE
from jotbook.session import materialize
from jotbook.sources import read_note_requests, read_notes


def lines_of(body: Column) -> Column:
    """The distinct non-empty lines of a text; none if it is null."""
    found = F.array_distinct(F.filter(F.split(body, "\n"), lambda line: line != ""))
    return F.coalesce(found, F.array().cast("array<string>"))


def note_line_origins(spark: SparkSession, folder: str) -> DataFrame:
    """For every distinct line of every note's current body, since which version it has been there
    without a break, and the client who sent that version (null for the export's).

    Each version is compared with the one before it only. A current line dates from the last
    version that added it, so what versions added is reduced to one row a line by an aggregate
    that combines map-side, however often a note was edited.
    """
    # Titles and tags are left out, and the client comes with its command, so that texts move as seldom as can be.
    unused = {"title": F.lit(None).cast("string"), "tags": F.lit(None).cast("array<string>")}
    log = classify_rows(read_note_requests(spark, folder)).where(
        F.col("reason").isNull() & F.col("op").isin("create", "update", "delete"))
    commands = materialize(distinct_deliveries(log.select("seq", "ts", "op", "id", "body", F.col("remote_addr").alias("client")), "seq")
                           .withColumns(unused), "bodies")
    notes = read_notes(spark, folder).withColumns(unused)
    writes = materialize(judge(commands.where(F.col("op").isin(*S.WRITE_OPS)), lifecycle(notes, commands)).where("hit"), "writes")
    updates = replay_states(notes, commands, writes, SeqBuckets.fit(commands)).where(F.col("op") == "update")

    from_log = F.struct(F.lit(True).alias("logged"), "seq", "client").alias("version")
    from_export = F.struct(F.lit(False).alias("logged"), "seq", F.lit(None).cast("string").alias("client")).alias("version")
    exported = notes.select(F.col("seq").alias("note_seq"), from_export, lines_of(F.col("body")).alias("lines"))
    created = commands.where(F.col("op") == "create").select(
        F.col("seq").alias("note_seq"), from_log, lines_of(F.col("body")).alias("lines"))
    updated = updates.select(
        F.col("before.note_seq").alias("note_seq"), from_log,
        F.array_except(lines_of(F.col("body")), lines_of(F.col("before.body"))).alias("lines"))
    added = (exported.unionByName(created).unionByName(updated)
             .select("note_seq", "version", F.explode("lines").alias("line"))
             .groupBy("note_seq", "line").agg(F.max("version").alias("since")))
    current = replay_snapshot(notes, commands).select(
        F.col("seq").alias("note_seq"), "id", F.explode(lines_of(F.col("body"))).alias("line"))
    return publish(current.join(added, ["note_seq", "line"]).select(
        "note_seq", "id", "line", F.col("since.seq").alias("since_seq"), "since.client"), "line_origins")


# Reference SQL (DuckDB, tables as views): a line dates from the first version after the last one without it.
LINE_ORIGINS_SQL = "WITH " + REPLAY_OUTCOMES_CTE + CURRENT_NOTES_CTE + VERSIONS_CTE + """,
written AS (
    SELECT note_seq, at_seq, from_seq, string_split(body, chr(10)) AS lines FROM versions
    UNION ALL
    SELECT seq, CASE WHEN seeded THEN -9223372036854775807 ELSE seq END, seq, string_split(body, chr(10))
    FROM stored WHERE id IS NULL
),
current_lines AS (SELECT DISTINCT seq AS note_seq, id, unnest(string_split(body, chr(10))) AS line FROM current_notes),
dated AS (
    SELECT l.note_seq, l.id, l.line, max(w.at_seq) FILTER (WHERE NOT coalesce(list_contains(w.lines, l.line), false)) AS without
    FROM current_lines l JOIN written w ON w.note_seq = l.note_seq WHERE l.line <> '' GROUP BY ALL
),
origins AS (
    SELECT d.note_seq, d.id, d.line, arg_min(w.from_seq, w.at_seq) AS since_seq, min(w.at_seq) AS at_seq
    FROM dated d JOIN written w ON w.note_seq = d.note_seq AND (d.without IS NULL OR w.at_seq > d.without) GROUP BY ALL
)
SELECT o.note_seq, o.id, o.line, o.since_seq, r.remote_addr AS client
FROM origins o LEFT JOIN delivered r ON r.seq = o.since_seq AND o.at_seq > -9223372036854775807
"""
