"""Jobs over the content of the store after the whole log: tags, repeated
content, JSON export and the service's response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.functions.render import note_line, note_object, to_compact_json
from jotbook.operators.replay import replay_snapshot
from jotbook.plans.context import LogRun, publish
from jotbook.plans.ingest import classify_requests, commands_of
from jotbook.plans.replay_jobs import (CURRENT_NOTES_CTE, CURRENT_NOTES_SQL, REPLAY_OUTCOMES_CTE,
                                      VERSIONS_CTE)
from jotbook.session import materialize, scratch_path
from jotbook.sources import read_note_requests, read_notes


def current_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the whole log (not written; see replay_current_notes)."""
    notes = read_notes(spark, folder)
    commands = commands_of(classify_requests(read_note_requests(spark, folder)))
    return replay_snapshot(notes, commands)


def _tag_occurrences(notes: DataFrame) -> DataFrame:
    return (notes.select("seq", "id", F.posexplode("tags").alias("pos", "tag"))
            .where(F.col("tag").isNotNull()))


def tag_index_of(notes: DataFrame) -> DataFrame:
    """One row per (tag, note): first 1-based position and occurrences.

    Notes are told apart by seq as well as id, so notes stored without an
    id stay separate."""
    return (_tag_occurrences(notes).groupBy("tag", "seq", "id")
            .agg((F.min("pos") + 1).cast("int").alias("first_position"),
                 F.count(F.lit(1)).cast("int").alias("n_times")))


def tag_index(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted index from tag to the notes carrying it; written as a table."""
    return publish(tag_index_of(current_notes(spark, folder)).drop("seq"), "tag_index")


def tag_counts_current(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact tag string: notes carrying it and total occurrences.

    Reduced in two aggregates (per tag and note, then per tag), both
    combined map-side, so a tag carried by most notes is still spread.
    """
    per_note = tag_index_of(current_notes(spark, folder))
    return per_note.groupBy("tag").agg(F.count(F.lit(1)).alias("n_notes"),
                                       F.sum("n_times").cast("bigint").alias("n_occurrences"))


def content_digest(title, tags, body):
    """SHA-256 of the exact content; equal content gives equal digests and
    NULLs compare equal to NULLs (the JSON omits NULL fields by position)."""
    return F.sha2(F.to_json(F.struct(title.alias("t"), tags.alias("g"), body.alias("b"))), 256)


def duplicate_content_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Notes whose title, tags and body equal another note's exactly.

    Groups are found by aggregating a content digest (combined map-side, so
    a very large group of copies is not one task), then joined back. The
    digests are written once, so the replay behind them runs once for both
    uses.
    """
    notes = materialize(current_notes(spark, folder).select(
        "seq", "id", content_digest(F.col("title"), F.col("tags"), F.col("body")).alias("_d")),
        "digests")
    groups = (notes.groupBy("_d").agg(F.count(F.lit(1)).alias("n_in_group"),
                                      F.min_by("id", "seq").alias("group_id"))
              .where(F.col("n_in_group") >= 2))
    return notes.join(groups, "_d").select("id", "group_id", "n_in_group")


def export_lines(notes: DataFrame) -> DataFrame:
    """``seq`` and the note's JSON line (the service's note object)."""
    return notes.select("seq", note_line(notes).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the JSON lines as text files, ordered by seq within the export."""
    lines.orderBy("seq").select("line").write.mode("errorifexists").text(path)


def export_current_notes_json(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the whole log as JSON lines; written as text files."""
    lines = materialize(export_lines(current_notes(spark, folder)), "lines")
    write_lines(lines, scratch_path(spark, "export_current"))
    return lines


def render_command_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON response body of every non-list command.

    A create answers status, message and ``data.noteId``; a get that hits
    answers status and ``data.note`` (the note just before the get); every
    other outcome answers status and message.
    """
    run = LogRun(spark, folder)
    keyed = run.states.where(F.col("op") != "list")
    unkeyed = run.judged.where(F.col("id").isNull() & (F.col("op") != "list")) \
        .withColumn("before", F.lit(None).cast(keyed.schema["before"].dataType))
    rows = keyed.select("seq", "op", "id", "hit", "code", "status", "message", "before") \
        .unionByName(unkeyed.select("seq", "op", "id", "hit", "code", "status", "message", "before"))
    before = F.col("before")
    note = note_object(before.title, before.tags, before.body, F.col("id"),
                       before.created_at, before.edited_at)
    data = (F.when(F.col("op") == "create", F.struct(F.col("id").alias("noteId")))
            .cast("struct<noteId:string>"))
    create_body = F.struct(F.col("status"), F.col("message"), data.alias("data"))
    get_body = F.struct(F.col("status"), F.struct(note.alias("note")).alias("data"))
    plain = F.struct(F.col("status"), F.col("message"))
    response = (F.when(F.col("op") == "create", to_compact_json(create_body))
                .when((F.col("op") == "get") & F.col("hit"), to_compact_json(get_body))
                .otherwise(to_compact_json(plain)))
    return rows.select("seq", "code", response.alias("response"))


# Reference SQL (DuckDB, tables as views): tag counts over the final store.
TAG_COUNTS_CURRENT_SQL = """
SELECT tag, count(DISTINCT seq) AS n_notes, count(*) AS n_occurrences
FROM (SELECT seq, unnest(tags) AS tag FROM (""" + CURRENT_NOTES_SQL + """))
WHERE tag IS NOT NULL
GROUP BY tag
"""

DUPLICATE_CONTENT_SQL = "WITH " + REPLAY_OUTCOMES_CTE + CURRENT_NOTES_CTE + """,
alike AS (
    SELECT title, tags, body, count(*) AS n_in_group, arg_min(id, seq) AS group_id
    FROM current_notes GROUP BY title, tags, body HAVING count(*) >= 2
)
SELECT n.id, g.group_id, g.n_in_group
FROM current_notes n JOIN alike g
  ON n.title IS NOT DISTINCT FROM g.title AND n.tags IS NOT DISTINCT FROM g.tags
 AND n.body IS NOT DISTINCT FROM g.body
"""

TAG_INDEX_SQL = "WITH " + REPLAY_OUTCOMES_CTE + CURRENT_NOTES_CTE + """
SELECT tag, id, CAST(min(pos) AS INTEGER) AS first_position, CAST(count(*) AS INTEGER) AS n_times
FROM (SELECT seq, id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS pos FROM current_notes)
WHERE tag IS NOT NULL
GROUP BY tag, seq, id
"""


def note_object_sql(title: str, tags: str, body: str, note_id: str, created_at: str,
                    edited_at: str) -> str:
    """Reference SQL expression: the note's JSON object text (keys in the
    service's order, NULL-valued keys left out)."""
    def stamp(c):
        return f"strftime({c}, '%Y-%m-%dT%H:%M:%S.%g') || 'Z'"
    return f"""'{{' || concat_ws(',',
        CASE WHEN {title} IS NOT NULL THEN '"title":' || to_json({title}) END,
        CASE WHEN {tags} IS NOT NULL THEN '"tags":' || to_json({tags}) END,
        CASE WHEN {body} IS NOT NULL THEN '"body":' || to_json({body}) END,
        CASE WHEN {note_id} IS NOT NULL THEN '"id":' || to_json({note_id}) END,
        CASE WHEN {created_at} IS NOT NULL THEN '"createAt":"' || {stamp(created_at)} || '"' END,
        CASE WHEN {created_at} IS NOT NULL THEN '"updateAt":"' || {stamp(created_at)} || '"' END,
        CASE WHEN {edited_at} IS NOT NULL THEN '"updatedAt":"' || {stamp(edited_at)} || '"' END
    ) || '}}'"""


def note_lines_sql(relation: str) -> str:
    """Reference SQL: ``seq`` and the JSON line of each notes-shaped row of ``relation``."""
    line = note_object_sql("title", "tags", "body", "id", "created_at", "edited_at")
    return f"SELECT seq, {line} AS line FROM {relation}"


EXPORT_CURRENT_NOTES_SQL = ("WITH " + REPLAY_OUTCOMES_CTE + CURRENT_NOTES_CTE
                            + note_lines_sql("current_notes"))

RENDER_RESPONSES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + VERSIONS_CTE + """
SELECT o.seq, o.code,
    CASE WHEN o.op = 'create'
         THEN '{"status":' || to_json(o.status) || ',"message":' || to_json(o.message)
              || ',"data":{' || coalesce('"noteId":' || to_json(o.id), '') || '}}'
         WHEN o.op = 'get' AND o.hit
         THEN '{"status":' || to_json(o.status) || ',"data":{"note":' || """ + note_object_sql(
    "v.title", "v.tags", "v.body", "o.id", "v.created_at", "v.edited_at") + """ || '}}'
         ELSE '{"status":' || to_json(o.status) || ',"message":' || to_json(o.message) || '}'
    END AS response
FROM outcomes o
LEFT JOIN versions v ON o.op = 'get' AND o.hit AND v.id = o.id AND v.at_seq = (
    SELECT max(w.at_seq) FROM versions w WHERE w.id = o.id AND w.at_seq < o.seq)
WHERE o.op <> 'list'
"""
