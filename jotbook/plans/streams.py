"""Streaming jobs run over a folder's request log table.

Each call starts a fresh stream (its own checkpoint under the shared
checkpoint folder), consumes everything available, and returns the sink's
final content. In production the same functions in ``jotbook.streaming``
run continuously against the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jotbook.plans.ingest import INGEST_REQUEST_LOG_SQL
from jotbook.plans.replay_jobs import CURRENT_NOTES_SQL, REPLAY_OUTCOMES_CTE, VERSIONS_CTE
from jotbook.session import scratch_path
from jotbook.sources import read_notes
from jotbook.streaming.apply import applied_effects, apply_stream, window_counts
from jotbook.streaming.bounded import bounded_outcomes, emit_rest, emitted_outcomes
from jotbook.streaming.feed import current_feed, feed_stream
from jotbook.streaming.maintain import current_table, maintain_stream
from jotbook.streaming.requests import ingest_stream, ingested_commands, table_source


def stream_ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log as a stream into commands and quarantine sinks."""
    root = scratch_path(spark, "stream_ingest")
    ingest_stream(spark, table_source(folder), root)
    return ingested_commands(spark, root)


def stream_apply_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log as a stream; each command's code and the note after it."""
    root = scratch_path(spark, "stream_apply")
    apply_stream(spark, table_source(folder), read_notes(spark, folder), root)
    return applied_effects(spark, root)


def stream_outcome_counts_15min(spark: SparkSession, folder: str) -> DataFrame:
    """Commands and misses per 15-minute window and op, on the stream."""
    root = scratch_path(spark, "stream_counts")
    apply_stream(spark, table_source(folder), read_notes(spark, folder), root, window_counts=True, contents=False)
    return window_counts(spark, root)


def stream_maintain_notes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the notes table current from the stream; the merged table is
    written as a new version and returned."""
    root = scratch_path(spark, "stream_maintain")
    notes = read_notes(spark, folder)
    maintain_stream(spark, table_source(folder), root)
    path = f"{root}/notes"
    current_table(spark, notes, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stream_outcomes_with_lateness_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes emitted once and final, dropping lines over an hour late."""
    root = scratch_path(spark, "stream_bounded")
    bounded_outcomes(spark, table_source(folder), read_notes(spark, folder), root)
    emit_rest(spark, root)
    return emitted_outcomes(spark, root)


def stream_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed kept as a stream of revisions."""
    root = scratch_path(spark, "stream_feed")
    feed_stream(spark, table_source(folder), read_notes(spark, folder), root)
    return current_feed(spark, root)


# Reference SQL (DuckDB, tables as views): once all input is consumed, each
# stream's sink equals a batch result, whatever the arrival order.
STREAM_INGEST_SQL = INGEST_REQUEST_LOG_SQL

STREAM_MAINTAIN_SQL = CURRENT_NOTES_SQL

STREAM_EFFECTS_SQL = "WITH " + REPLAY_OUTCOMES_CTE + VERSIONS_CTE + """
SELECT o.seq, o.op, o.id, o.code,
    CASE WHEN o.op IN ('create', 'update') AND o.hit THEN o.title
         WHEN o.op = 'get' AND o.hit THEN v.title END AS title,
    CASE WHEN o.op IN ('create', 'update') AND o.hit THEN o.tags
         WHEN o.op = 'get' AND o.hit THEN v.tags END AS tags,
    CASE WHEN o.op IN ('create', 'update') AND o.hit THEN o.body
         WHEN o.op = 'get' AND o.hit THEN v.body END AS body,
    CASE WHEN o.op = 'update' AND o.hit THEN o.ts
         WHEN o.op = 'get' AND o.hit THEN v.edited_at END AS edited_at
FROM outcomes o
LEFT JOIN versions v ON o.op = 'get' AND o.hit AND v.id = o.id AND v.at_seq = (
    SELECT max(w.at_seq) FROM versions w WHERE w.id = o.id AND w.at_seq < o.seq)
"""

STREAM_WINDOW_COUNTS_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT date_trunc('hour', ts) + INTERVAL 15 MINUTE * CAST(floor(minute(ts) / 15) AS INTEGER)
        AS window_start,
    op, count(*) AS n_commands, count(*) FILTER (WHERE code = 404) AS n_misses
FROM outcomes GROUP BY 1, 2
"""
