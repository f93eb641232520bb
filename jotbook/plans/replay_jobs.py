"""Jobs that replay the request log over the notes export.

The store starts as the notes table and commands apply in seq order; see
``jotbook.operators.replay`` for the rules and the plan shape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.operators.replay import (list_sizes, replay_outcomes, replay_reads,
                                      replay_snapshot, version_history)
from jotbook.plans.context import LogRun, publish
from jotbook.plans.ingest import REQUEST_COMMANDS_CTE, commands_of, classify_requests
from jotbook.sources import read_note_requests, read_notes


def replay_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The response every command got at its turn; written as the outcomes table."""
    run = LogRun(spark, folder, content=False)
    return publish(replay_outcomes(run.notes, run.commands, run.life), "outcomes")


def replay_current_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the whole log, written as a new notes table version.

    Reads the log once: no checkpoint is needed because the snapshot uses
    each command once (creates and deletes for the lifecycle, updates
    reduced per id).
    """
    notes = read_notes(spark, folder)
    commands = commands_of(classify_requests(read_note_requests(spark, folder)))
    return publish(replay_snapshot(notes, commands), "notes")


AS_OF = dt.datetime(2024, 3, 15)


def replay_notes_as_of(spark: SparkSession, folder: str, before: dt.datetime = AS_OF) -> DataFrame:
    """The store as it stood at ``before`` (commands with ts before it apply).

    Repeated deliveries of a line are identical, so the time filter applies
    to the raw log before deduplication, where it reaches the Parquet scan.
    """
    notes = read_notes(spark, folder)
    cutoff = F.lit(before).cast("timestamp_ntz")
    raw = read_note_requests(spark, folder).where(F.col("ts") < cutoff)
    return replay_snapshot(notes, commands_of(classify_requests(raw)))


def list_request_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """For every list command, the number of notes returned and the first seq."""
    run = LogRun(spark, folder, content=False)
    return list_sizes(run.notes, run.judged, run.life, run.buckets)


def replay_get_reads(spark: SparkSession, folder: str) -> DataFrame:
    """For every get, the version of the note the client received, or a miss."""
    return replay_reads(LogRun(spark, folder).states)


def note_versions_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every note, as a slowly changing history table."""
    run = LogRun(spark, folder)
    return publish(version_history(run.notes, run.judged, run.buckets), "note_versions")


def change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per command that changed the store, for downstream copies.

    Creates always change it; updates and deletes only when they succeed.
    The values are the note's after the change (NULL for a delete).
    """
    run = LogRun(spark, folder)
    changed = run.judged.where(
        (F.col("op") == "create") | (F.col("op").isin("update", "delete") & F.col("hit")))
    gone = F.col("op") == "delete"
    feed = changed.select(
        "seq", "ts", "op", "id",
        *[F.when(~gone, F.col(c)).alias(c) for c in ("title", "tags", "body")])
    return publish(feed, "change_feed")


# Reference SQL (DuckDB, tables as views): the replay rules stated per
# command. The store starts as the notes table; a keyed command finds its
# note when the note was born (seed row or create) before it and no delete
# of that id came in between. ``outcomes`` carries each command's response,
# its ts and ``hit``; ``stored`` every note ever stored with its first values.
def replay_cte(source: str) -> str:
    return f"""
births AS (
    SELECT id, NULL::BIGINT AS born_seq, created_at FROM notes
    UNION ALL
    SELECT id, seq, ts FROM {source} WHERE op = 'create' AND id IS NOT NULL
),
judged AS (
    SELECT c.*,
        CASE WHEN c.op IN ('create', 'list') THEN TRUE
             ELSE EXISTS (
                 SELECT 1 FROM births b
                 WHERE b.id = c.id AND coalesce(b.born_seq < c.seq, TRUE)
                   AND NOT EXISTS (
                       SELECT 1 FROM {source} d
                       WHERE d.op = 'delete' AND d.id = c.id AND d.seq < c.seq
                         AND coalesce(d.seq > b.born_seq, TRUE)))
        END AS hit
    FROM {source} c
),
outcomes AS (
    SELECT seq, ts, op, id, title, tags, body, hit,
        CASE WHEN op = 'create' THEN 201 WHEN hit THEN 200 ELSE 404 END AS code,
        CASE WHEN hit THEN 'success' ELSE 'fail' END AS status,
        CASE WHEN op = 'create' THEN 'Catatan berhasil ditambahkan'
             WHEN op = 'get' AND NOT hit THEN 'Catatan tidak ditemukan'
             WHEN op = 'update' AND hit THEN 'Catatan berhasil diperbarui'
             WHEN op = 'update' THEN 'Gagal memperbarui catatan. Id tidak ditemukan'
             WHEN op = 'delete' AND hit THEN 'Catatan berhasil dihapus'
             WHEN op = 'delete' THEN 'Catatan gagal dihapus. Id tidak ditemukan'
        END AS message,
        CASE WHEN op = 'create' THEN id END AS note_id
    FROM judged
),
stored AS (
    SELECT seq, id, title, tags, body, created_at, edited_at, TRUE AS seeded FROM notes
    UNION ALL
    SELECT seq, id, title, tags, body, ts, NULL, FALSE FROM {source} WHERE op = 'create'
)
"""


REPLAY_OUTCOMES_CTE = REQUEST_COMMANDS_CTE + "," + replay_cte("commands")

REPLAY_OUTCOMES_SQL = ("WITH " + REPLAY_OUTCOMES_CTE
                       + "SELECT seq, op, id, code, status, message, note_id FROM outcomes")

# Appended to a replay CTE: ``current_notes``, the store after its commands.
CURRENT_NOTES_CTE = """,
last_update AS (
    SELECT id, title, tags, body, ts FROM outcomes
    WHERE op = 'update' AND hit
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
current_notes AS (
    SELECT s.seq, s.id,
        CASE WHEN u.id IS NULL THEN s.title ELSE u.title END AS title,
        CASE WHEN u.id IS NULL THEN s.tags ELSE u.tags END AS tags,
        CASE WHEN u.id IS NULL THEN s.body ELSE u.body END AS body,
        s.created_at,
        CASE WHEN u.id IS NULL THEN s.edited_at ELSE u.ts END AS edited_at
    FROM stored s LEFT JOIN last_update u ON u.id = s.id
    WHERE NOT EXISTS (SELECT 1 FROM outcomes d WHERE d.op = 'delete' AND d.hit AND d.id = s.id)
)
"""

# Appended to a replay CTE: ``versions``, every version of every reachable
# note; ``at_seq`` orders them (seed rows before every command).
VERSIONS_CTE = """,
versions AS (
    SELECT s.id, CASE WHEN s.seeded THEN -9223372036854775807 ELSE s.seq END AS at_seq,
           s.seq AS from_seq, s.seq AS note_seq, s.title, s.tags, s.body, s.created_at,
           s.edited_at
    FROM stored s WHERE s.id IS NOT NULL
    UNION ALL
    SELECT u.id, u.seq, u.seq, s.seq, u.title, u.tags, u.body, s.created_at, u.ts
    FROM outcomes u JOIN stored s ON s.id = u.id
    WHERE u.op = 'update' AND u.hit
),
update_pairs AS (
    SELECT u.seq, u.id, u.ts, u.title, u.tags, u.body,
           b.title AS before_title, b.tags AS before_tags, b.body AS before_body
    FROM outcomes u JOIN versions b ON b.id = u.id AND b.at_seq = (
        SELECT max(w.at_seq) FROM versions w WHERE w.id = u.id AND w.at_seq < u.seq)
    WHERE u.op = 'update' AND u.hit
)
"""

CURRENT_NOTES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + CURRENT_NOTES_CTE + "SELECT * FROM current_notes"

NOTES_AS_OF_SQL = ("WITH " + REQUEST_COMMANDS_CTE + """,
early AS (SELECT * FROM commands WHERE ts < TIMESTAMP '2024-03-15 00:00:00'),"""
                   + replay_cte("early") + CURRENT_NOTES_CTE + "SELECT * FROM current_notes")

LIST_REQUEST_SIZES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT l.seq, l.ts, count(s.seq) AS n_notes, min(s.seq) AS first_seq
FROM outcomes l
LEFT JOIN stored s
  ON (s.seeded OR s.seq < l.seq)
 AND NOT EXISTS (SELECT 1 FROM outcomes d
                 WHERE d.op = 'delete' AND d.hit AND d.id = s.id AND d.seq < l.seq)
WHERE l.op = 'list'
GROUP BY l.seq, l.ts
"""

GET_READS_SQL = "WITH " + REPLAY_OUTCOMES_CTE + VERSIONS_CTE + """
SELECT g.seq, g.id, g.hit, v.note_seq, v.title, v.tags, v.body, v.created_at, v.edited_at
FROM outcomes g
LEFT JOIN versions v ON g.hit AND v.id = g.id AND v.at_seq = (
    SELECT max(w.at_seq) FROM versions w WHERE w.id = g.id AND w.at_seq < g.seq)
WHERE g.op = 'get'
"""

VERSIONS_HISTORY_SQL = "WITH " + REPLAY_OUTCOMES_CTE + VERSIONS_CTE + """,
closed AS (
    SELECT v.*, (SELECT min(c.seq) FROM outcomes c
                 WHERE c.id = v.id AND c.hit AND c.op IN ('update', 'delete')
                   AND c.seq > v.at_seq) AS to_seq
    FROM versions v
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY at_seq) AS INTEGER) AS version,
    from_seq, to_seq, title, tags, body, edited_at,
    EXISTS (SELECT 1 FROM outcomes d WHERE d.op = 'delete' AND d.hit AND d.id = closed.id
            AND d.seq = closed.to_seq) AS deleted
FROM closed
"""

CHANGE_FEED_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT seq, ts, op, id,
    CASE WHEN op <> 'delete' THEN title END AS title,
    CASE WHEN op <> 'delete' THEN tags END AS tags,
    CASE WHEN op <> 'delete' THEN body END AS body
FROM outcomes
WHERE op = 'create' OR (op IN ('update', 'delete') AND hit)
"""
