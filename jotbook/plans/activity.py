"""Reports on what the replayed log did: per command, per note and per hour.

All of them read the judged commands (each command with its hit flag and
response) and reduce with aggregates that combine map-side, so a hot note
costs one partial row per task. Where a report needs the note's values just
before a command, it uses the bucketed scans, never a window over a whole
note.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.functions.times import millis_between
from jotbook.operators.ordered import BUCKET, last_before
from jotbook.plans.context import LogRun
from jotbook.plans.ingest import REQUEST_COMMANDS_CTE
from jotbook.plans.replay_jobs import CURRENT_NOTES_CTE, REPLAY_OUTCOMES_CTE, VERSIONS_CTE

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Commands counted by op and response code."""
    return (LogRun(spark, folder, content=False).judged.groupBy("op", "code")
            .agg(F.count(F.lit(1)).alias("n")))


def request_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly commands per op, with hits (200/201) and misses (404)."""
    judged = LogRun(spark, folder, content=False).judged
    return (judged.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"), "op")
            .agg(F.count(F.lit(1)).alias("n_commands"),
                 F.count(F.when(F.col("code").isin(200, 201), 1)).alias("n_hits"),
                 F.count(F.when(F.col("code") == 404, 1)).alias("n_misses")))


def top_requested_notes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k ids with the most get/update/delete commands, ties to the smaller id.

    Counts are combined per id map-side, then a top-k (per-partition heaps,
    no full sort) picks the winners; only k rows are ranked.
    """
    keyed = LogRun(spark, folder, content=False).judged.where(F.col("op").isin(*S.KEYED_OPS))
    counts = keyed.groupBy("id").agg(F.count(F.lit(1)).alias("n_requests"),
                                     F.count(F.when(F.col("code") == 200, 1)).alias("n_hits"))
    top = counts.orderBy(F.col("n_requests").desc(), F.col("id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_requests").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "n_requests", "n_hits")


def orphan_request_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids asked for that no stored note or create ever carried."""
    run = LogRun(spark, folder, content=False)
    asked = (run.commands.where(F.col("op").isin(*S.KEYED_OPS) & F.col("id").isNotNull())
             .groupBy("id").agg(F.count(F.lit(1)).alias("n_requests"),
                                F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))
    return asked.join(run.life.select("id"), "id", "left_anti")


def requests_after_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Failed commands whose note had been removed earlier by a successful delete."""
    judged = LogRun(spark, folder, content=False).judged
    return judged.where(F.col("op").isin(*S.KEYED_OPS) & (F.col("code") == 404)
                        & (F.col("dead_seq") < F.col("seq"))).select(
        "seq", "op", "id", F.col("dead_seq").alias("deleted_seq"))


def _ascii_lower(c):
    return F.translate(c, _UPPER, _LOWER)


def near_miss_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Failed commands whose id matches a then-stored id up to letter case
    or surrounding spaces.

    Misses and notes meet on a normalized key (trimmed, ASCII lower case);
    each miss pairs with the few notes sharing that key, so no group emits
    all pairs, and the lifetime condition picks the notes stored at the
    miss.
    """
    run = LogRun(spark, folder, content=False)
    norm = lambda c: _ascii_lower(F.trim(c))
    misses = run.judged.where(F.col("op").isin(*S.KEYED_OPS) & (F.col("code") == 404)
                              & F.col("id").isNotNull()).select(
        "seq", "op", "id", norm(F.col("id")).alias("_key"))
    notes = run.life.select(F.col("id").alias("matched_id"), "born_seq", "dead_seq",
                            norm(F.col("id")).alias("_key"))
    pairs = misses.join(notes, "_key").where(
        (F.col("born_seq") < F.col("seq"))
        & (F.col("dead_seq").isNull() | (F.col("dead_seq") > F.col("seq")))
        & (F.col("matched_id") != F.col("id")))
    only_case = _ascii_lower(F.col("id")) == _ascii_lower(F.col("matched_id"))
    only_space = F.trim(F.col("id")) == F.trim(F.col("matched_id"))
    kind = F.when(only_case, "case").when(only_space, "space").otherwise("both")
    return pairs.select("seq", "op", "id", "matched_id", kind.alias("kind"))


def note_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """How long each note deleted during the log had lived."""
    judged = LogRun(spark, folder, content=False).judged
    deletes = judged.where((F.col("op") == "delete") & F.col("hit"))
    return deletes.select("id", F.col("note_created_at").alias("created_at"),
                          F.col("ts").alias("deleted_at"),
                          millis_between(F.col("ts"), F.col("note_created_at")).alias("lifetime_ms"))


def edit_activity_per_note(spark: SparkSession, folder: str) -> DataFrame:
    """Per note with a successful update: updates, reads and edit time span."""
    judged = LogRun(spark, folder, content=False).judged
    ok = judged.where(F.col("hit") & F.col("op").isin("update", "get"))
    is_update = F.col("op") == "update"
    return (ok.groupBy("id").agg(
        F.count(F.when(is_update, 1)).alias("n_updates"),
        F.count(F.when(F.col("op") == "get", 1)).alias("n_reads"),
        F.min(F.when(is_update, F.col("ts"))).alias("first_edit_at"),
        F.max(F.when(is_update, F.col("ts"))).alias("last_edit_at"))
        .where(F.col("n_updates") > 0))


def daily_active_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct notes read, written, and either."""
    judged = LogRun(spark, folder, content=False).judged
    read = (F.col("op") == "get") & (F.col("code") == 200)
    written = (F.col("op") == "create") | ((F.col("op") == "update") & (F.col("code") == 200))
    return judged.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct(F.when(read, F.col("id"))).alias("n_read"),
        F.count_distinct(F.when(written, F.col("id"))).alias("n_written"),
        F.count_distinct(F.when(read | written, F.col("id"))).alias("n_active"))


def client_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client address: rows sent, rows that were not commands, creates, misses."""
    run = LogRun(spark, folder, content=False)
    rows = run.classified.select("seq", "remote_addr", "reason")
    codes = run.judged.select("seq", "op", "code")
    joined = rows.join(codes, "seq", "left")
    return joined.groupBy("remote_addr").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_invalid"),
        F.count(F.when(F.col("op") == "create", 1)).alias("n_creates"),
        F.count(F.when(F.col("code") == 404, 1)).alias("n_misses"))


def first_read_latency(spark: SparkSession, folder: str) -> DataFrame:
    """For each note created by the log: its first successful read and the delay."""
    judged = LogRun(spark, folder, content=False).judged
    first_read = (judged.where((F.col("op") == "get") & F.col("hit"))
                  .groupBy("id").agg(F.min_by("ts", "seq").alias("first_read_at")))
    creates = judged.where(F.col("op") == "create").select("id", F.col("ts").alias("created_at"))
    return creates.join(first_read, "id", "left").select(
        "id", "created_at", "first_read_at",
        millis_between(F.col("first_read_at"), F.col("created_at")).alias("latency_ms"))


def store_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every note of the export or the log, classified by what the log did to it."""
    run = LogRun(spark, folder, content=False)
    updates = (run.judged.where((F.col("op") == "update") & F.col("hit"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("_n")))
    j = run.life.join(updates, "id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    dead = F.col("dead_seq").isNotNull()
    status = (F.when(F.col("seeded") & dead, "deleted")
              .when(F.col("seeded") & (n > 0), "updated")
              .when(F.col("seeded"), "unchanged")
              .when(dead, "created_deleted")
              .otherwise("created"))
    return j.select("id", status.alias("status"), n.alias("n_updates"))


STALE_BEFORE = dt.datetime(2024, 3, 8)


def stale_notes(spark: SparkSession, folder: str, before: dt.datetime = STALE_BEFORE) -> DataFrame:
    """Notes stored at the end whose last activity (create, edit or
    successful read) is before ``before``."""
    run = LogRun(spark, folder, content=False)
    used = (run.judged.where(F.col("hit") & F.col("op").isin("get", "update"))
            .groupBy("id").agg(F.max("ts").alias("_used")))
    edited = run.notes.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("edited_at").alias("_edited"))
    reachable = (run.life.where(F.col("dead_seq").isNull()).join(used, "id", "left").join(edited, "id", "left")
                 .select("id", F.greatest("created_at", "_edited", "_used").alias("last_activity")))
    # Notes stored without an id can be neither read, edited nor deleted.
    others = run.notes.where(F.col("id").isNull()).select("id", F.greatest("created_at", "edited_at").alias("last_activity"))
    others = others.unionByName(run.commands.where((F.col("op") == "create") & F.col("id").isNull())
                                .select("id", F.col("ts").alias("last_activity")))
    return reachable.unionByName(others).where(F.col("last_activity") < F.lit(before).cast("timestamp_ntz"))


def _update_hits(run: LogRun) -> DataFrame:
    return run.states.where((F.col("op") == "update") & F.col("hit"))


def erasing_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Successful updates that left a field NULL that was set just before."""
    ups = _update_hits(LogRun(spark, folder))
    erased = F.filter(F.array(*[
        F.when(F.col(f"after.{c}").isNull() & F.col(f"before.{c}").isNotNull(), F.lit(c))
        for c in S.PAYLOAD_FIELDS]), lambda x: x.isNotNull())
    return ups.select("seq", "id", erased.alias("erased")).where(F.size("erased") > 0)


def no_change_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Successful updates that sent exactly the values the note already had."""
    ups = _update_hits(LogRun(spark, folder))
    same = None
    for c in S.PAYLOAD_FIELDS:
        eq = F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}"))
        same = eq if same is None else same & eq
    return ups.where(same).select("seq", "id")


def _multiset_minus(a, b):
    """Elements of ``a`` repeated as often as their count in ``a`` exceeds
    their count in ``b``, sorted by code point. NULL lists count as empty."""
    a = F.filter(F.coalesce(a, F.array().cast("array<string>")), lambda x: x.isNotNull())
    b = F.filter(F.coalesce(b, F.array().cast("array<string>")), lambda x: x.isNotNull())
    def count_in(arr, t):
        return F.size(F.filter(arr, lambda x: x == t))
    extra = F.transform(F.array_distinct(a), lambda t: F.array_repeat(
        t, F.greatest(count_in(a, t) - count_in(b, t), F.lit(0))))
    return F.array_sort(F.flatten(extra))


def tag_edits(spark: SparkSession, folder: str) -> DataFrame:
    """For every successful update, the tags it added and removed (as multisets)."""
    ups = _update_hits(LogRun(spark, folder))
    before, after = F.col("before.tags"), F.col("after.tags")
    return ups.select("seq", "id", _multiset_minus(after, before).alias("added"),
                      _multiset_minus(before, after).alias("removed"))


def rapid_overwrites(spark: SparkSession, folder: str, within_ms: int = 1000) -> DataFrame:
    """Successful updates that came less than ``within_ms`` after the previous
    successful update of the same note."""
    run = LogRun(spark, folder, content=False)
    ups = run.judged.where((F.col("op") == "update") & F.col("hit")).select(
        "seq", "id", "ts", F.struct("seq", "ts").alias("_mark"),
        run.buckets.of(F.col("seq")).alias(BUCKET))
    prev = last_before(ups, "id", "_mark", "_prev")
    gap = millis_between(F.col("ts"), F.col("_prev.ts"))
    return (prev.where(F.col("_prev").isNotNull())
            .select("seq", "id", F.col("_prev.seq").alias("prev_seq"), gap.alias("gap_ms"))
            .where(F.col("gap_ms") < within_ms))


def verify_assigned_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids assigned on create that were used by more than one create or
    already belonged to a stored note; no rows means the ids are sound."""
    run = LogRun(spark, folder, content=False)
    creates = (run.commands.where((F.col("op") == "create") & F.col("id").isNotNull())
               .groupBy("id").agg(F.count_distinct("seq").alias("n_creates")))
    stored = run.notes.select("id").where(F.col("id").isNotNull()).distinct() \
        .withColumn("in_notes", F.lit(True))
    checked = creates.join(stored, "id", "left").select(
        "id", "n_creates", F.coalesce("in_notes", F.lit(False)).alias("in_notes"))
    return checked.where((F.col("n_creates") > 1) | F.col("in_notes"))


# Reference SQL (DuckDB, tables as views) for the reports over replay
# outcomes; ``outcomes`` is the replay's per-command response.
OUTCOME_COUNTS_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT op, code, count(*) AS n FROM outcomes GROUP BY op, code
"""

REQUEST_VOLUME_BY_HOUR_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT date_trunc('hour', ts) AS hour, op, count(*) AS n_commands,
    count(*) FILTER (WHERE code IN (200, 201)) AS n_hits,
    count(*) FILTER (WHERE code = 404) AS n_misses
FROM outcomes GROUP BY 1, 2
"""

TOP_REQUESTED_NOTES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, id) AS INTEGER) AS rank,
    id, n_requests, n_hits
FROM (SELECT id, count(*) AS n_requests, count(*) FILTER (WHERE code = 200) AS n_hits
      FROM outcomes WHERE op IN ('get', 'update', 'delete') GROUP BY id)
ORDER BY rank LIMIT 20
"""

ORPHAN_REQUEST_IDS_SQL = "WITH " + REQUEST_COMMANDS_CTE + """
SELECT id, count(*) AS n_requests, min(seq) AS first_seq, max(seq) AS last_seq
FROM commands c
WHERE op IN ('get', 'update', 'delete')
  AND NOT EXISTS (SELECT 1 FROM notes n WHERE n.id = c.id)
  AND NOT EXISTS (SELECT 1 FROM commands k WHERE k.op = 'create' AND k.id = c.id)
GROUP BY id
"""

REQUESTS_AFTER_DELETE_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT c.seq, c.op, c.id, d.seq AS deleted_seq
FROM outcomes c JOIN outcomes d
  ON d.id = c.id AND d.op = 'delete' AND d.hit AND d.seq < c.seq
WHERE c.op IN ('get', 'update', 'delete') AND c.code = 404
"""

NOTE_LIFETIMES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT d.id, b.created_at, d.ts AS deleted_at,
    epoch_ms(d.ts) - epoch_ms(b.created_at) AS lifetime_ms
FROM outcomes d JOIN births b ON b.id = d.id
WHERE d.op = 'delete' AND d.hit
"""

DAILY_ACTIVE_NOTES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT CAST(ts AS DATE) AS day,
    count(DISTINCT id) FILTER (WHERE op = 'get' AND code = 200) AS n_read,
    count(DISTINCT id) FILTER (WHERE op = 'create' OR (op = 'update' AND code = 200)) AS n_written,
    count(DISTINCT id) FILTER (WHERE (op = 'get' AND code = 200) OR op = 'create'
                               OR (op = 'update' AND code = 200)) AS n_active
FROM outcomes GROUP BY 1
"""

EDIT_ACTIVITY_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT id, count(*) FILTER (WHERE op = 'update') AS n_updates,
    count(*) FILTER (WHERE op = 'get') AS n_reads,
    min(ts) FILTER (WHERE op = 'update') AS first_edit_at,
    max(ts) FILTER (WHERE op = 'update') AS last_edit_at
FROM outcomes WHERE hit AND op IN ('update', 'get')
GROUP BY id HAVING count(*) FILTER (WHERE op = 'update') > 0
"""

FIRST_READ_LATENCY_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT c.id, c.ts AS created_at, r.first_read_at,
    epoch_ms(r.first_read_at) - epoch_ms(c.ts) AS latency_ms
FROM outcomes c
LEFT JOIN (SELECT id, min(ts) AS first_read_at FROM outcomes
           WHERE op = 'get' AND code = 200 GROUP BY id) r ON r.id = c.id
WHERE c.op = 'create'
"""

CLIENT_REQUEST_SUMMARY_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT d.remote_addr, count(*) AS n_rows,
    count(*) FILTER (WHERE o.seq IS NULL) AS n_invalid,
    count(*) FILTER (WHERE o.op = 'create') AS n_creates,
    count(*) FILTER (WHERE o.code = 404) AS n_misses
FROM delivered d LEFT JOIN outcomes o ON o.seq = d.seq
GROUP BY d.remote_addr
"""

STORE_DIFF_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT s.id,
    CASE WHEN s.seeded AND d.id IS NOT NULL THEN 'deleted'
         WHEN s.seeded AND coalesce(u.n, 0) > 0 THEN 'updated'
         WHEN s.seeded THEN 'unchanged'
         WHEN d.id IS NOT NULL THEN 'created_deleted'
         ELSE 'created' END AS status,
    coalesce(u.n, 0) AS n_updates
FROM stored s
LEFT JOIN (SELECT DISTINCT id FROM outcomes WHERE op = 'delete' AND hit) d ON d.id = s.id
LEFT JOIN (SELECT id, count(*) AS n FROM outcomes WHERE op = 'update' AND hit GROUP BY id) u
  ON u.id = s.id
WHERE s.id IS NOT NULL
"""

STALE_NOTES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + CURRENT_NOTES_CTE + """
SELECT * FROM (
    SELECT n.id, greatest(n.created_at, coalesce(n.edited_at, n.created_at),
                          coalesce(r.last_read, n.created_at)) AS last_activity
    FROM current_notes n
    LEFT JOIN (SELECT id, max(ts) AS last_read FROM outcomes WHERE op = 'get' AND code = 200
               GROUP BY id) r ON r.id = n.id
) WHERE last_activity < TIMESTAMP '2024-03-08 00:00:00'
"""

ERASING_UPDATES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + VERSIONS_CTE + """
SELECT * FROM (
    SELECT seq, id, list_concat(
        CASE WHEN before_title IS NOT NULL AND title IS NULL THEN ['title'] ELSE []::VARCHAR[] END,
        CASE WHEN before_tags IS NOT NULL AND tags IS NULL THEN ['tags'] ELSE []::VARCHAR[] END,
        CASE WHEN before_body IS NOT NULL AND body IS NULL THEN ['body'] ELSE []::VARCHAR[] END
    ) AS erased
    FROM update_pairs
) WHERE len(erased) > 0
"""

NO_CHANGE_UPDATES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + VERSIONS_CTE + """
SELECT seq, id FROM update_pairs
WHERE title IS NOT DISTINCT FROM before_title AND tags IS NOT DISTINCT FROM before_tags
  AND body IS NOT DISTINCT FROM before_body
"""

RAPID_OVERWRITES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """
SELECT seq, id, prev_seq, epoch_ms(ts) - epoch_ms(prev_ts) AS gap_ms FROM (
    SELECT seq, id, ts, lag(seq) OVER (PARTITION BY id ORDER BY seq) AS prev_seq,
           lag(ts) OVER (PARTITION BY id ORDER BY seq) AS prev_ts
    FROM outcomes WHERE op = 'update' AND hit
) WHERE prev_seq IS NOT NULL AND epoch_ms(ts) - epoch_ms(prev_ts) < 1000
"""

TAG_EDITS_SQL = "WITH " + REPLAY_OUTCOMES_CTE + VERSIONS_CTE + """,
tag_terms AS (
    SELECT seq, unnest(coalesce(tags, []::VARCHAR[])) AS tag, 1 AS n FROM update_pairs
    UNION ALL
    SELECT seq, unnest(coalesce(before_tags, []::VARCHAR[])), -1 FROM update_pairs
),
tag_delta AS (SELECT seq, tag, sum(n) AS n FROM tag_terms GROUP BY seq, tag),
moved AS (
    SELECT seq, tag, n > 0 AS is_added FROM tag_delta, range(CAST(abs(n) AS BIGINT))
    WHERE n <> 0
)
SELECT p.seq, p.id,
    coalesce((SELECT list(m.tag ORDER BY m.tag) FROM moved m WHERE m.seq = p.seq AND m.is_added),
             []::VARCHAR[]) AS added,
    coalesce((SELECT list(m.tag ORDER BY m.tag) FROM moved m
              WHERE m.seq = p.seq AND NOT m.is_added), []::VARCHAR[]) AS removed
FROM update_pairs p
"""

VERIFY_ASSIGNED_IDS_SQL = "WITH " + REQUEST_COMMANDS_CTE + """
SELECT * FROM (
    SELECT id, count(*) AS n_creates, id IN (SELECT id FROM notes) AS in_notes
    FROM commands WHERE op = 'create' AND id IS NOT NULL GROUP BY id
) WHERE n_creates > 1 OR in_notes
"""

NEAR_MISS_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """,
folded AS (
    SELECT *, translate(trim(id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fold
    FROM stored WHERE id IS NOT NULL
)
SELECT c.seq, c.op, c.id, s.id AS matched_id,
    CASE WHEN translate(c.id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
              = translate(s.id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         THEN 'case'
         WHEN trim(c.id) = trim(s.id) THEN 'space'
         ELSE 'both' END AS kind
FROM outcomes c JOIN folded s
  ON s.fold = translate(trim(c.id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
 AND (s.seeded OR s.seq < c.seq)
 AND NOT EXISTS (SELECT 1 FROM outcomes d
                 WHERE d.op = 'delete' AND d.hit AND d.id = s.id AND d.seq < c.seq)
WHERE c.op IN ('get', 'update', 'delete') AND c.code = 404
"""
