"""Stores put right: edits made offline merged in, resent creates undone, tags spelled one way."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.operators.delivery import distinct_deliveries
from jotbook.operators.ordered import BUCKET, SeqBuckets, last_before
from jotbook.operators.replay import replay_snapshot
from jotbook.plans.bulk import APPLY_BATCHES_SQL, apply_request_batches
from jotbook.plans.context import publish
from jotbook.plans.ingest import REQUEST_COMMANDS_CTE, classify_requests, classify_rows, commands_of
from jotbook.plans.replay_jobs import CURRENT_NOTES_CTE, CURRENT_NOTES_SQL, replay_cte
from jotbook.session import materialize
from jotbook.sources import read_note_requests, read_notes

RESENT_WITHIN = dt.timedelta(seconds=1)


def merge_stores(base: DataFrame, bulk: DataFrame, live: DataFrame) -> DataFrame:
    """Three-way merge of two stores that both began as ``base``, matched by seq.

    Returns the merged notes with ``conflicts`` and, for review, the three versions in the
    structs ``base``, ``bulk`` and ``live``. Title, tags and body are judged separately: what only
    one side changed wins, and where both did, live wins and the field is a conflict. A note that
    one side deleted stays only if the other changed it, with the conflict ``deleted``.
    """
    sides = [df.select("seq", F.struct(*(c for c in S.NOTE_COLUMNS if c != "seq")).alias(name))
             for name, df in (("base", base), ("bulk", bulk), ("live", live))]
    # Only the log makes notes that base lacks.
    both = sides[0].join(sides[1], "seq", "left").join(sides[2], "seq", "full")

    def same(field: str, one: str, other: str) -> Column:
        return F.col(f"{one}.{field}").eqNullSafe(F.col(f"{other}.{field}"))

    def unchanged(side: str) -> Column:
        return same("title", side, "base") & same("tags", side, "base") & same("body", side, "base")

    new, no_bulk, no_live = (F.col(side).isNull() for side in ("base", "bulk", "live"))
    gone = ~new & ((no_bulk & (no_live | unchanged("live"))) | (no_live & unchanged("bulk")))
    clashes = F.filter(F.array(*(
        F.when(~same(c, "live", "base") & ~same(c, "bulk", "base") & ~same(c, "live", "bulk"), F.lit(c))
        for c in S.PAYLOAD_FIELDS)), lambda name: name.isNotNull())

    def merged(field: str) -> Column:
        live_as_before = ~new & ~no_bulk & same(field, "live", "base")
        return F.when(no_live | live_as_before, F.col(f"bulk.{field}")).otherwise(F.col(f"live.{field}")).alias(field)

    return both.where(~gone).select(
        "seq", F.coalesce("live.id", "bulk.id").alias("id"), *map(merged, S.PAYLOAD_FIELDS),
        F.coalesce("live.created_at", "bulk.created_at").alias("created_at"),
        F.greatest("live.edited_at", "bulk.edited_at").alias("edited_at"),
        F.when(new, F.array().cast("array<string>")).when(no_bulk | no_live, F.array(F.lit("deleted")))
        .otherwise(clashes).alias("conflicts"), "base", "bulk", "live")


def merge_offline_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The store with both the bulk edits prepared against the export and the log's changes since.

    Publishes the merged store, and every note in conflict with its three versions.
    """
    notes = read_notes(spark, folder)
    live = replay_snapshot(notes, commands_of(classify_requests(read_note_requests(spark, folder))))
    merged = materialize(merge_stores(notes, apply_request_batches(spark, folder), live), "merged")
    publish(merged.where(F.size("conflicts") > 0).select("seq", "conflicts", "base", "bulk", "live"), "edit_conflicts")
    return publish(merged.drop("base", "bulk", "live"), "notes")


def first_sent(creates: DataFrame, within: dt.timedelta = RESENT_WITHIN) -> DataFrame:
    """Add ``first``, the seq of the create that each create repeats: its own if it is no resend.

    A resend has the payload text of the same client's create before it and follows it in less
    than ``within``. Both scans go by seq in buckets, so a client that sends one text very often is
    spread over many tasks.
    """
    keys = ["remote_addr", "_text"]
    rows = materialize(creates.select("seq", "ts", "id", "remote_addr", F.sha2("payload", 256).alias("_text")), "creates")
    rows = last_before(rows.withColumn(BUCKET, SeqBuckets.fit(rows).of(F.col("seq"))), keys, "ts", "_before")
    resent = F.coalesce(F.col("ts") - F.col("_before") < F.lit(within), F.lit(False))
    rows = last_before(rows.withColumn("_new", F.when(~resent, F.col("seq"))), keys, "_new", "first", inclusive=True)
    return rows.select("seq", "id", "first")


def merge_resent_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the log as if no create had been sent twice.

    A resent create makes no note: its id is another name of the note that the first one made, and
    what later requests do under that name they do to that note. Publishes the store, with the other
    names of each note in ``resent_ids``, and a table from these names to the id that stays.
    """
    classified = materialize(distinct_deliveries(classify_rows(read_note_requests(spark, folder)).where("reason is null"), "seq"),
                             "classified")
    sent = materialize(first_sent(classified.where(F.col("op") == "create")), "sent")
    resent = F.col("seq") != F.col("first")
    # Of notes sent twice: the first create's id, the resends' ids, and the first id known, which
    # stands for the note in the replay (the first create may have none).
    chains = materialize(sent.groupBy("first").agg(
        F.count_if(resent).alias("_resends"), F.max(F.when(~resent, F.col("id"))).alias("_id"),
        F.min_by("id", F.when(F.col("id").isNotNull(), F.col("seq"))).alias("_name"),
        F.array_sort(F.collect_list(F.when(resent & F.col("id").isNotNull(), F.struct("seq", "id")))).alias("_names"))
        .where("_resends > 0").select("first", "_id", "_name", F.col("_names.id").alias("resent_ids")), "chains")
    names = materialize(sent.where("id is not null").join(chains.select("first", "_id", "_name"), "first")
                        .select("id", F.col("seq").alias("_since"), "first", "_id", "_name"), "names")
    publish(names.where(F.col("_since") != F.col("first")).select(F.col("id").alias("extra_id"), F.col("_id").alias("id"),
                                                                  F.col("first").alias("seq")), "resent_notes")

    commands = commands_of(classified)
    extra = sent.where(resent).select("seq")
    creates = (commands.where(F.col("op") == "create").join(extra, "seq", "left_anti")
               .join(chains.select(F.col("first").alias("seq"), "_name"), "seq", "left"))
    # A request that names an id before it was given finds nothing.
    edits = (commands.where(F.col("op").isin("update", "delete")).join(names.select("id", "_since", "_name"), "id", "left")
             .where("_since is null or _since < seq").drop("_since"))
    renamed = creates.unionByName(edits).withColumn("id", F.coalesce("_name", "id")).drop("_name")
    store = replay_snapshot(read_notes(spark, folder), renamed).join(
        chains.select(F.col("first").alias("seq"), "_id", "resent_ids"), "seq", "left")
    return publish(store.withColumns({
        "id": F.when(F.col("resent_ids").isNull(), F.col("id")).otherwise(F.col("_id")),
        "resent_ids": F.coalesce("resent_ids", F.array().cast("array<string>"))}).drop("_id"), "notes")


def plain_tag(tag: str) -> str:
    """What alike tags have in common: lower case, no white space around, accents composed."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", tag.strip()).lower())


def kept_spellings(notes: DataFrame) -> DataFrame:
    """For every spelling of a tag that most notes write otherwise, the one to keep: ``tag, kept``.

    Only the distinct spellings pass through Python, since Spark has no function that composes accents.
    """
    counted = materialize(notes.select(F.explode(F.array_distinct("tags")).alias("tag")).where("tag is not null")
                          .groupBy("tag").agg(F.count(F.lit(1)).alias("n")), "spellings")
    plain = materialize(counted.withColumn("plain", F.udf(plain_tag, "string", useArrow=True)("tag")), "plain_tags")
    most = plain.groupBy("plain").agg(F.min(F.struct(-F.col("n"), "tag")).alias("most"))
    return plain.join(most, "plain").select("tag", F.col("most.tag").alias("kept")).where("tag <> kept")


def with_one_spelling(notes: DataFrame, spellings: DataFrame) -> DataFrame:
    """``notes`` with each ``tag`` of ``spellings`` written as ``kept``, without null or repeated tags."""
    changed = (notes.select("seq", F.explode(F.array_distinct("tags")).alias("tag")).join(spellings, "tag")
               .groupBy("seq").agg(F.map_from_entries(F.collect_list(F.struct("tag", "kept"))).alias("_kept")))
    tags = F.transform(F.filter("tags", lambda tag: tag.isNotNull()),
                       lambda tag: F.coalesce(F.try_element_at("_kept", tag), tag))
    return notes.join(changed, "seq", "left").withColumn("tags", F.array_distinct(tags)).select(*notes.columns)


def unify_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the log with one spelling for each tag: the one that most notes carry.

    Publishes the store, and a table from each replaced spelling to the kept one.
    """
    notes = materialize(replay_snapshot(read_notes(spark, folder), commands_of(classify_requests(
        read_note_requests(spark, folder)))), "current")
    return publish(with_one_spelling(notes, publish(kept_spellings(notes), "tag_spellings")), "notes")


# Reference SQL (DuckDB, tables as views).
MERGE_OFFLINE_SQL = f"""
WITH bulk AS ({APPLY_BATCHES_SQL}), live AS ({CURRENT_NOTES_SQL}),
sides AS (
    SELECT coalesce(b.seq, l.seq) AS seq, b, k, l, b.seq IS NULL AS new, k.seq IS NULL AS no_k, l.seq IS NULL AS no_l,
        [b.title IS DISTINCT FROM k.title, b.tags IS DISTINCT FROM k.tags, b.body IS DISTINCT FROM k.body] AS by_k,
        [b.title IS DISTINCT FROM l.title, b.tags IS DISTINCT FROM l.tags, b.body IS DISTINCT FROM l.body] AS by_l,
        [k.title IS DISTINCT FROM l.title, k.tags IS DISTINCT FROM l.tags, k.body IS DISTINCT FROM l.body] AS apart
    FROM notes b LEFT JOIN bulk k ON k.seq = b.seq FULL JOIN live l ON l.seq = b.seq
)
SELECT seq, coalesce(l.id, k.id) AS id,
    CASE WHEN new OR no_k OR (NOT no_l AND by_l[1]) THEN l.title ELSE k.title END AS title,
    CASE WHEN new OR no_k OR (NOT no_l AND by_l[2]) THEN l.tags ELSE k.tags END AS tags,
    CASE WHEN new OR no_k OR (NOT no_l AND by_l[3]) THEN l.body ELSE k.body END AS body,
    coalesce(l.created_at, k.created_at) AS created_at, greatest(k.edited_at, l.edited_at) AS edited_at,
    CASE WHEN new THEN [] WHEN no_k OR no_l THEN ['deleted']
         ELSE list_filter(['title', 'tags', 'body'], lambda f, i: by_k[i] AND by_l[i] AND apart[i]) END AS conflicts
FROM sides
WHERE new OR (NOT no_k AND NOT no_l) OR (no_k AND NOT no_l AND list_bool_or(by_l)) OR (no_l AND NOT no_k AND list_bool_or(by_k))
"""

MERGE_RESENT_SQL = "WITH " + REQUEST_COMMANDS_CTE + """,
creates AS (
    SELECT c.seq, c.id, coalesce(c.ts - lag(c.ts) OVER same >= INTERVAL 1 SECOND, true) AS starts, d.remote_addr, d.payload
    FROM commands c JOIN delivered d ON d.seq = c.seq WHERE c.op = 'create'
    WINDOW same AS (PARTITION BY d.remote_addr, d.payload ORDER BY c.seq)
),
chained AS (
    SELECT seq, id, starts, max(CASE WHEN starts THEN seq END) OVER (
        PARTITION BY remote_addr, payload ORDER BY seq ROWS UNBOUNDED PRECEDING) AS first
    FROM creates
),
-- Every note of the log goes by the seq of its first create.
merged AS (
    SELECT c.seq, c.ts, c.op, c.title, c.tags, c.body,
        CASE WHEN c.op = 'create' THEN '#' || c.seq WHEN n.seq IS NULL THEN c.id
             WHEN n.seq < c.seq THEN '#' || n.first END AS id
    FROM commands c LEFT JOIN chained n ON c.op <> 'create' AND n.id = c.id
    WHERE c.op <> 'create' OR c.seq IN (SELECT seq FROM chained WHERE starts)
),""" + replay_cte("merged") + CURRENT_NOTES_CTE + """
SELECT s.seq, CASE WHEN f.seq IS NULL THEN s.id ELSE f.id END AS id, s.title, s.tags, s.body, s.created_at, s.edited_at,
    coalesce((SELECT list(r.id ORDER BY r.seq) FROM chained r
              WHERE r.first = s.seq AND NOT r.starts AND r.id IS NOT NULL), []) AS resent_ids
FROM current_notes s LEFT JOIN chained f ON f.seq = s.seq
"""

UNIFY_TAGS_SQL = f"""
WITH current AS ({CURRENT_NOTES_SQL}),
spelled AS (
    SELECT tag, count(*) AS n, nfc_normalize(lower(nfc_normalize(regexp_replace(tag, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')))) AS plain
    FROM (SELECT DISTINCT seq, unnest(tags) AS tag FROM current) WHERE tag IS NOT NULL GROUP BY tag
),
kept AS (SELECT tag, first_value(tag) OVER (PARTITION BY plain ORDER BY n DESC, tag) AS kept FROM spelled),
placed AS (SELECT seq, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM current),
firsts AS (SELECT p.seq, k.kept, min(p.place) AS place FROM placed p JOIN kept k ON k.tag = p.tag GROUP BY ALL)
SELECT c.* REPLACE (CASE WHEN c.tags IS NOT NULL THEN coalesce(
    (SELECT list(f.kept ORDER BY f.place) FROM firsts f WHERE f.seq = c.seq), []) END AS tags)
FROM current c
"""
