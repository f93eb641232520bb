"""Jobs over the notes export alone: list, get, export and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.functions.ids import ID_PATTERN
from jotbook.operators.read import get_note, list_notes as list_all, oldest_note_id
from jotbook.plans.content import export_lines, note_lines_sql, write_lines
from jotbook.session import materialize, scratch_path
from jotbook.sources import read_notes


def list_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored note in insertion order, with its position."""
    return list_all(read_notes(spark, folder))


def get_note_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The get route for one id: here the oldest stored note's id."""
    notes = read_notes(spark, folder)
    return get_note(notes, oldest_note_id(notes))


def export_notes_json(spark: SparkSession, folder: str) -> DataFrame:
    """The export as the service's JSON note objects; written as text files."""
    lines = materialize(export_lines(read_notes(spark, folder)), "lines")
    write_lines(lines, scratch_path(spark, "export"))
    return lines


def validate_notes_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every (row, rule) the export breaks, before it seeds a replay.

    Repeated ids and seqs are found with aggregates joined back, not windows,
    so a value repeated on a large share of rows is combined map-side.
    """
    notes = read_notes(spark, folder)
    rep_ids = (notes.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .select("id", F.lit(True).alias("_rep_id")))
    rep_seqs = (notes.groupBy("seq").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select("seq", F.lit(True).alias("_rep_seq")))
    j = notes.join(rep_ids, "id", "left").join(rep_seqs, "seq", "left")
    rules = F.array(
        F.when(~F.coalesce(F.col("id").rlike(ID_PATTERN), F.lit(False)), F.lit("id_format")),
        F.when(F.col("_rep_id").isNotNull(), F.lit("id_repeated")),
        F.when(F.col("_rep_seq").isNotNull(), F.lit("seq_repeated")),
        F.when(F.col("edited_at") < F.col("created_at"), F.lit("edit_before_create")),
        F.when(F.exists("tags", lambda t: t.isNull()), F.lit("null_tag")))
    return (j.select("seq", "id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


# Reference SQL (DuckDB, tables as views) for the export jobs.
LIST_NOTES_SQL = """
SELECT row_number() OVER (ORDER BY seq) AS position, * FROM notes
"""

OLDEST_NOTE_SQL = """
SELECT * FROM notes
WHERE id = (SELECT id FROM notes ORDER BY seq LIMIT 1)
ORDER BY seq LIMIT 1
"""

VALIDATE_NOTES_SQL = """
WITH flagged AS (
  SELECT seq, id, [
    CASE WHEN NOT coalesce(regexp_full_match(id, '[A-Za-z0-9_-]{16}'), false) THEN 'id_format' END,
    CASE WHEN id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 THEN 'id_repeated' END,
    CASE WHEN seq IS NOT NULL AND count(*) OVER (PARTITION BY seq) > 1 THEN 'seq_repeated' END,
    CASE WHEN edited_at < created_at THEN 'edit_before_create' END,
    CASE WHEN list_contains(list_transform(tags, lambda t: t IS NULL), true) THEN 'null_tag' END
  ] AS rules
  FROM notes)
SELECT seq, id, rule FROM (SELECT seq, id, unnest(rules) AS rule FROM flagged) WHERE rule IS NOT NULL
"""

EXPORT_NOTES_SQL = note_lines_sql("notes")
