"""Audits and corrections of a replayed log: the store after one command,
edits made without reading, erased content, restated days, and the whole store
rebuilt from every source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.functions.routes import item_id
from jotbook.operators.delivery import distinct_deliveries
from jotbook.operators.mutate import delete_notes, update_notes
from jotbook.operators.ordered import BUCKET, last_before
from jotbook.operators.replay import judge, merge_facts, note_facts, replay_snapshot
from jotbook.plans.bulk import classify_batch, classify_imports, imported_notes
from jotbook.plans.context import LogRun, publish
from jotbook.plans.ingest import REQUEST_COMMANDS_CTE, classify_requests, classify_rows, commands_of, quarantine_of
from jotbook.plans.replay_jobs import CURRENT_NOTES_CTE, REPLAY_OUTCOMES_CTE, replay_cte
from jotbook.session import materialize
from jotbook.sources import read_batch_requests, read_import_bodies, read_note_requests, read_notes

AUDITED_BEFORE = dt.datetime(2024, 3, 20)


def replay_notes_at_seq(spark: SparkSession, folder: str, at_seq: int | None = None) -> DataFrame:
    """The store right after the command ``at_seq``, as a list request would see it.

    Without ``at_seq``, that of the last create handled before ``AUDITED_BEFORE``;
    if there is none, the store as exported.
    """
    notes = read_notes(spark, folder)
    commands = commands_of(classify_requests(read_note_requests(spark, folder)))
    if at_seq is None:
        early = LogRun(spark, folder, content=False).commands.where(
            (F.col("op") == "create") & (F.col("ts") < F.lit(AUDITED_BEFORE).cast("timestamp_ntz")))
        at_seq = early.agg(F.max("seq")).first()[0]
    return notes if at_seq is None else replay_snapshot(notes, commands, as_of_seq=at_seq)


def unseen_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Updates that replaced another client's version without having read it.

    A client has seen a version if, after it was written, it got that note or
    listed all notes. All three values before an update (who wrote last, when
    its client last read the note, and when it last listed) come from bucketed
    scans over seqs.
    """
    run = LogRun(spark, folder, content=False)
    log = (judge(run.classified.where(F.col("reason").isNull()).drop("reason"), run.life)
           .select("seq", "id", "op", "hit", F.col("remote_addr").alias("client"),
                   run.buckets.of(F.col("seq")).alias(BUCKET)))
    wrote = F.col("hit") & F.col("op").isin(*S.WRITE_OPS)
    edits = log.where(F.col("id").isNotNull()).withColumn("_mark", F.when(wrote, F.struct("seq", "client")))
    edits = last_before(edits, "id", "_mark", "_lost").withColumn(
        "_read", F.when(F.col("hit") & (F.col("op") == "get"), F.col("seq")))
    edits = last_before(edits, ["id", "client"], "_read", "_seen").where(
        (F.col("op") == "update") & F.col("hit") & (F.col("_lost.client") != F.col("client"))
        & (F.coalesce("_seen", F.lit(-1)) < F.col("_lost.seq")))
    lists = log.where(F.col("op") == "list").select("seq", "client", BUCKET, F.col("seq").alias("_list"))
    known = last_before(edits.unionByName(lists, allowMissingColumns=True), "client", "_list", "_listed")
    return known.where(F.col("_list").isNull() & (F.coalesce("_listed", F.lit(-1)) < F.col("_lost.seq"))).select(
        "seq", "id", "client", F.col("_lost.seq").alias("lost_seq"), F.col("_lost.client").alias("lost_client"))


def erase_deleted_content(spark: SparkSession, folder: str) -> DataFrame:
    """The request log without any content sent for notes that were deleted.

    Replays of the rewritten log answer the same: creates and updates of a
    deleted note keep an empty body, other rows that name it keep none.
    """
    run = LogRun(spark, folder, content=False)
    erased = run.judged.where((F.col("op") == "delete") & F.col("hit")).select(F.col("id").alias("_erased")).distinct()
    rows = distinct_deliveries(read_note_requests(spark, folder), "seq")
    named = rows.withColumn("_names", F.coalesce("assigned_id", item_id(F.col("path"))))
    writes = run.commands.where(F.col("op").isin(*S.WRITE_OPS)).select("seq", F.lit(True).alias("_write"))
    told = named.join(writes, "seq", "left").join(erased, F.col("_names") == F.col("_erased"), "left")
    payload = F.when(F.col("_erased").isNull(), F.col("payload")).when(F.col("_write"), F.lit("{}"))
    return publish(told.withColumn("payload", payload).select(*S.NOTE_REQUESTS.fieldNames()), "erased_log")


FIRST_MIDNIGHT, LAST_MIDNIGHT = dt.date(2024, 3, 2), dt.date(2024, 3, 29)
_SCOPE = "#"


def restate_daily_stores(spark: SparkSession, folder: str, first: dt.date = FIRST_MIDNIGHT,
                         last: dt.date = LAST_MIDNIGHT) -> DataFrame:
    """For every midnight, the notes that late log lines later proved wrong.

    Only notes that some line reached after a midnight can differ there. Their
    history is reduced to one row of facts per note and day, once by the days of
    the requests and once by the days on which both request and line were in. Running
    values over these days give both stores at each of the midnights.
    """
    raw = distinct_deliveries(read_note_requests(spark, folder), "seq")
    # Creates without an id are notes of their own.
    key = F.coalesce("id", F.concat(F.lit(_SCOPE), F.col("seq").cast("string")))
    changes = materialize(classify_rows(raw.withColumn("_arrived", F.col("ingested_at"))).where(
        F.col("reason").isNull() & F.col("op").isin("create", "update", "delete"))
        .select(*S.COMMAND_COLUMNS, key.alias("_key"), F.to_date("ts").alias("_sent"), F.to_date("_arrived").alias("_in")),
        "changes")
    start, end = F.greatest(F.date_add("_sent", 1), F.lit(first)), F.least("_in", F.lit(last))
    pairs = materialize(changes.where(start <= end).select("_key", F.explode(F.sequence(start, end)).alias("day"))
                        .distinct(), "late-notes")
    known = changes.join(pairs.select("_key").distinct(), "_key", "left_semi")

    def scoped(day: Column) -> Column:
        return F.concat(day.cast("string"), F.lit(_SCOPE), F.col("_key")).alias("id")

    seeds = read_notes(spark, folder).withColumn("_key", key).join(pairs, "_key").withColumn(
        "id", scoped(F.col("day"))).select(*S.NOTE_COLUMNS)

    def stores(in_on: Column) -> DataFrame:
        """The late notes at their midnights, by the commands that were in on an earlier day."""
        day = F.greatest(F.date_add(in_on, 1), F.lit(first))
        facts = note_facts(known.where(day <= F.lit(last)).withColumn("id", scoped(day)))
        daily = facts.select(F.to_date(F.substring("id", 1, 10)).alias("day"), F.substring("id", 12, 1 << 20).alias("_key"),
                             "born", "last_delete", "last_update")
        until = Window.partitionBy("_key").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        asked = daily.unionByName(pairs.withColumn("_asked", F.lit(True)), allowMissingColumns=True).select(
            scoped(F.col("day")), "_asked", F.min("born").over(until).alias("born"),
            F.max("last_delete").over(until).alias("last_delete"), F.max("last_update").over(until).alias("last_update"))
        return merge_facts(seeds, asked.where("_asked").drop("_asked"))

    true, published = stores(F.col("_sent")), stores(F.greatest("_sent", "_in"))
    values = ["title", "tags", "body", "edited_at"]
    both = (true.select("id", "seq", F.struct(*values).alias("t"))
            .join(published.select("id", F.col("seq").alias("_seq"), F.struct(*values).alias("p")), "id", "full"))
    change = (F.when(F.col("p").isNull(), "added").when(F.col("t").isNull(), "removed")
              .when(~F.col("t").eqNullSafe(F.col("p")), "changed"))
    name = F.substring(F.col("id"), 12, 1 << 20)
    return both.withColumn("change", change).where("change is not null").select(
        F.to_date(F.substring("id", 1, 10)).cast("timestamp_ntz").alias("as_of"), F.coalesce("seq", "_seq").alias("seq"),
        F.when(~name.startswith(_SCOPE), name).alias("id"), "change", *[f"t.{c}" for c in values])


def rebuild_full_store(spark: SparkSession, folder: str) -> DataFrame:
    """The whole store from the export, the bulk requests, the request log and the
    bulk imports, in this order, published as one table.

    ``source`` and ``source_key`` tell where a note began: its seq in the export
    or the log, or its import line. Unusable requests, log rows and lines go to
    quarantine tables.
    """
    notes = read_notes(spark, folder)
    batch = materialize(classify_batch(read_batch_requests(spark, folder)), "batch")
    log = materialize(classify_requests(read_note_requests(spark, folder)), "classified")
    lines = materialize(classify_imports(read_import_bodies(spark, folder)), "import_lines")
    publish(batch.where(F.col("reason").isNotNull()), "batch_quarantine")
    publish(quarantine_of(log), "quarantine")
    publish(lines.where(F.col("reason").isNotNull()), "import_quarantine")

    usable = batch.where(F.col("reason").isNull())
    edited = update_notes(delete_notes(notes, usable.where(F.col("op") == "delete")),
                          usable.where(F.col("op") == "update"), ts_col="submitted_at")
    store = replay_snapshot(edited, commands_of(log))
    exported = notes.select("seq", F.lit("export").alias("source"))
    kept = store.join(exported, "seq", "left").select(
        F.coalesce("source", F.lit("log")).alias("source"), F.col("seq").alias("source_key"), *S.NOTE_COLUMNS)
    # Later than every request, also those that made no note.
    taken = notes.select("seq").unionByName(log.select("seq"))
    new = imported_notes(taken, lines).select(F.lit("import").alias("source"), F.col("line_id").alias("source_key"),
                                              *S.NOTE_COLUMNS)
    return publish(kept.unionByName(new), "full_store")


# Reference SQL (DuckDB, tables as views).
NOTES_AT_SEQ_SQL = ("WITH " + REQUEST_COMMANDS_CTE + """,
audited AS (
    SELECT * FROM commands WHERE seq <= (SELECT max(seq) FROM commands
                                         WHERE op = 'create' AND ts < TIMESTAMP '2024-03-20 00:00:00')
),""" + replay_cte("audited") + CURRENT_NOTES_CTE + "SELECT * FROM current_notes")

UNSEEN_OVERWRITES_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """,
sent AS (SELECT o.*, d.remote_addr AS client FROM outcomes o JOIN delivered d ON d.seq = o.seq),
replaced AS (
    SELECT u.seq, u.id, u.client, (
        SELECT max(w.seq) FROM sent w
        WHERE w.id = u.id AND w.seq < u.seq AND (w.op = 'create' OR (w.op = 'update' AND w.hit))) AS lost_seq
    FROM sent u WHERE u.op = 'update' AND u.hit
)
SELECT r.seq, r.id, r.client, r.lost_seq, w.client AS lost_client
FROM replaced r JOIN sent w ON w.seq = r.lost_seq
WHERE w.client <> r.client
  AND NOT EXISTS (SELECT 1 FROM sent g
                  WHERE g.client = r.client AND g.seq > r.lost_seq AND g.seq < r.seq
                    AND (g.op = 'list' OR (g.op = 'get' AND g.hit AND g.id = r.id)))
"""

ERASE_DELETED_SQL = "WITH " + REPLAY_OUTCOMES_CTE + """,
gone AS (SELECT DISTINCT id FROM outcomes WHERE op = 'delete' AND hit)
SELECT n.seq, n.ts, n.method, n.path, n.assigned_id,
    CASE WHEN r.assigned_id NOT IN (SELECT id FROM gone) OR (r.assigned_id IS NULL AND (
                  r.item_id IS NULL OR r.item_id NOT IN (SELECT id FROM gone))) THEN n.payload
         WHEN o.op IN ('create', 'update') THEN '{}' END AS payload,
    n.remote_addr, n.ingested_at
FROM (SELECT DISTINCT ON (seq) * FROM note_requests) n
JOIN routed r ON r.seq = n.seq LEFT JOIN outcomes o ON o.seq = n.seq
"""
