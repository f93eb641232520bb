"""Apply the request log continuously: each command's outcome and the note
after it, and a rolling 15-minute monitor of commands and misses.

Every micro-batch appends its commands to a command table as they come, which also
holds the contents of the seed notes, and writes a new revision of the effects of the
notes it touched. Effects and states only refer to contents (``version``: the seq and copy of
a row of the command table), so these are written once and fetched with one join. For each touched note the
replay resumes just before the earliest seq in the batch: the note's state
there is the last effect already written for it (each effect row records
whether the note is stored after the command, its version, birth seq and
creation time), or its row of the seed table. Only the note's commands from
that seq on are replayed, with the batch replay operators. A late command
therefore takes its place by seq and revises the answers after it; only the
latest revision per seq counts, so the final content equals a full batch
replay whatever the arrival order, batch boundaries or restarts.

The last effect of every note is kept by id in sorted levels of changes
(``jotbook.sources.levels``), which begin with the seed table. A batch looks up
its notes there, and for a note whose line came late, in the levels of an earlier
batch. So what a batch reads and writes depends on the notes that it touches
and on how late its lines are, not on the size of the store or how long the stream has run.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.operators.delivery import distinct_deliveries
from jotbook.operators.replay import command_versions
from jotbook.plans.ingest import classify_rows
from jotbook.session import materialize
from jotbook.sources.levels import add_level, earlier, levels, merge_levels, newest, only_ids, read_levels
from jotbook.streaming.requests import COMMANDS_DDL, _run, request_stream
from jotbook.streaming.sinks import BATCH, latest_per_key, read_batches, write_batch

VERSION = "struct<seq:bigint,copy:bigint>"
EFFECTS_DDL = (f"seq bigint, ts timestamp_ntz, op string, id string, code int, version {VERSION}, "
               "edited_at timestamp_ntz, alive boolean, note_seq bigint, note_created_at timestamp_ntz")
# What a replay needs of a note's last effect to go on from it.
STATE = ["alive", "note_seq", "version", "note_created_at", "edited_at"]
LEVEL_DDL = (f"id string, seq bigint, _batch bigint, alive boolean, note_seq bigint, version {VERSION}, "
             "note_created_at timestamp_ntz, edited_at timestamp_ntz")
STORED_DDL = f"{COMMANDS_DDL}, edited_at timestamp_ntz, copy bigint"
SEED = "seed"
COUNTS_DDL = "window_start timestamp_ntz, op string, n_commands bigint, n_misses bigint"
WINDOW = "15 minutes"


def _window_start(ts):
    return F.window(ts, WINDOW).getField("start").cast("timestamp_ntz")


def _keep_last(spark: SparkSession, root: str, effects: DataFrame, batch_id: int) -> None:
    """Add the last effect of each note of a batch to the levels."""
    last = materialize(newest(effects.where(F.col("id").isNotNull()).select(
        "id", "seq", F.lit(batch_id).cast("bigint").alias(BATCH), *STATE), "seq"), "last")
    add_level(last, f"{root}/levels", last.count(), batch_id)
    merge_levels(spark, f"{root}/levels", LEVEL_DDL, batch_id, BATCH)


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``copy``, which tells apart the copies of a line: row numbers from a random start."""
    return rows.withColumn("copy", F.monotonically_increasing_id() + F.lit(secrets.randbits(62)))


def _without_contents(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(None).cast(rows.schema[name].dataType) for name in S.PAYLOAD_FIELDS})


def _version():
    return F.struct("seq", "copy")


def _seed_levels(spark: SparkSession, root: str, notes: DataFrame) -> None:
    """Store the seed table's contents, and lay out its states by id, once."""
    if not levels(spark, f"{root}/levels", -1):
        write_batch(_numbered(notes.select("seq", F.col("created_at").alias("ts"), F.lit(SEED).alias("op"), "id", "title",
                                           "tags", "body", "edited_at")), f"{root}/commands", -1)
        seeds = read_batches(spark, f"{root}/commands", STORED_DDL, upto=-1).where(F.col("id").isNotNull()).select(
            "id", "seq", BATCH, F.lit(True).alias("alive"), F.col("seq").alias("note_seq"), _version().alias("version"),
            F.col("ts").alias("note_created_at"), "edited_at")
        add_level(seeds, f"{root}/levels", seeds.count(), -1)


def with_contents(spark: SparkSession, root: str, effects: DataFrame, upto: int | None = None,
                  after: int | None = None) -> DataFrame:
    """Effects with the title, tags and body of their versions, written in batches after ``after`` and up to ``upto``."""
    found = read_batches(spark, f"{root}/commands", STORED_DDL, upto=upto, after=after).where(
        F.col("op").isin(SEED, *S.WRITE_OPS)).select(F.col("seq").alias("_seq"), F.col("copy").alias("_copy"), *S.PAYLOAD_FIELDS)
    # Effects without a version find nothing; their own seqs spread them over the tasks.
    same = ((F.coalesce("version.seq", "seq") == F.col("_seq"))
            & (F.coalesce("version.copy", F.lit(-1)) == F.col("_copy")))
    return effects.join(found, same, "left").drop("_seq", "_copy")


def _known(spark: SparkSession, root: str, touched: DataFrame, batch_id: int):
    """Split the touched notes by the batch after which to resume: yields it (-1: the
    seed table), those notes, and their last effects up to then.

    A note can resume after a batch if no effect of it up to then is at or after its
    earliest new seq; later batches hold all there is since.
    """
    for batch in earlier(batch_id):
        found = read_levels(spark, levels(spark, f"{root}/levels", batch), LEVEL_DDL)
        held = materialize(newest(only_ids(found, touched), BATCH).join(touched, "id"), "held")
        late = held.where(F.col("seq") >= F.col("_from")).select("id")
        if batch == -1 or late.isEmpty():
            yield batch, touched, held.drop("_from")
            return
        yield batch, touched.join(late, "id", "left_anti"), held.where(F.col("seq") < F.col("_from")).drop("_from")
        touched = materialize(touched.join(late, "id", "left_semi"), "touched")


def _replay_touched(spark: SparkSession, root: str, touched: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
    """New effects of the touched notes from their earliest new seq on, and the
    batch after which all their earlier revisions lie."""
    seeds = tail = since = None
    for since, ids, held in _known(spark, root, touched, batch_id):
        past = (read_batches(spark, f"{root}/effects", EFFECTS_DDL, upto=batch_id - 1, after=since)
                .join(ids, "id").where(F.col("seq") < F.col("_from")).select("id", "seq", BATCH, *STATE))
        past = past.unionByName(held.select(past.columns))
        last = past.groupBy("id").agg(F.max_by(F.struct(*STATE), F.struct("seq", BATCH)).alias("_p"))
        resumed = last.where(F.col("_p.alive")).select(
            F.col("_p.note_seq").alias("seq"), "id", "_p.version", F.col("_p.note_created_at").alias("created_at"), "_p.edited_at")
        commands = (read_batches(spark, f"{root}/commands", STORED_DDL, upto=batch_id, after=since)
                    .where(F.col("id").isNotNull()).select("seq", "ts", "op", "id", "copy"))
        if ids is not touched or since != batch_id - 1:
            commands = commands.join(ids, "id").where(F.col("seq") >= F.col("_from")).drop("_from")
        seeds = resumed if seeds is None else seeds.unionByName(resumed)
        tail = commands if tail is None else tail.unionByName(commands)
    tail = distinct_deliveries(tail, "seq").select("seq", "ts", "op", "id", _version().alias("version"))
    # Written, since the replay uses both several times.
    return command_versions(materialize(seeds, "resumed"), materialize(tail, "tail")), since


def apply_stream(spark: SparkSession, source: str, notes: DataFrame, root: str, *,
                 files_per_batch: int | None = None, available_now: bool = True,
                 window_counts: bool = False, contents: bool = True, accept=None, publish=None):
    """Run the apply stream from ``source`` over the seed ``notes``.

    Writes ``{root}/commands`` and ``{root}/effects`` revisions (and
    ``{root}/counts`` revisions with ``window_counts``). Without ``contents``, titles,
    tags and bodies are not kept: enough for outcomes. ``accept(rows,
    batch_id)`` may leave out classified log rows before they count, and
    ``publish(effects, batch_id, since)`` gets each batch's new effects once written;
    what their commands wrote came in batches after ``since``.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # A line that is delivered again in a later batch only repeats its answer, so no seqs are kept for it.
        rows = classify_rows(batch) if contents else _without_contents(classify_rows(batch))
        rows = rows if accept is None else accept(rows, batch_id)
        write_batch(_numbered(rows.where(F.col("reason").isNull()).select(*S.COMMAND_COLUMNS)), f"{root}/commands", batch_id)
        new = read_batches(spark, f"{root}/commands", STORED_DDL, upto=batch_id, after=batch_id - 1)
        touched = materialize(new.where(F.col("id").isNotNull()).groupBy("id")
                              .agg(F.min("seq").alias("_from")), "touched")
        revised, since = unkeyed_effects(new), batch_id - 1
        if not touched.isEmpty():
            replayed, since = _replay_touched(spark, root, touched, batch_id)
            revised = replayed.unionByName(revised)
        revised = revised.persist()
        write_batch(revised, f"{root}/effects", batch_id)
        if window_counts:
            write_batch(revised_counts(spark, root, revised, batch_id, since), f"{root}/counts", batch_id)
        if publish is not None:
            publish(revised, batch_id, since)
        if not touched.isEmpty():
            _keep_last(spark, root, revised, batch_id)
        revised.unpersist()

    _seed_levels(spark, root, notes if contents else _without_contents(notes))
    builder = request_stream(spark, source, files_per_batch).writeStream.foreachBatch(each_batch)
    return _run(builder, f"{root}/_checkpoint", available_now)


def _count_terms(effects: DataFrame, sign: int) -> DataFrame:
    return effects.select(
        _window_start(F.col("ts")).alias("window_start"), "op",
        F.lit(sign).cast("bigint").alias("n_commands"),
        F.when(F.col("code") == 404, F.lit(sign)).otherwise(F.lit(0)).cast("bigint")
        .alias("n_misses"))


def revised_counts(spark: SparkSession, root: str, revised: DataFrame, batch_id: int, since: int) -> DataFrame:
    """New totals of the windows this batch's effects fall in.

    Counts are additive, so a batch contributes +1 per revised command and
    -1 per earlier revision it replaces (a late command changes the codes
    after it; a repeated delivery rewrites the same answer). The earlier
    revisions lie in batches after ``since``; the window totals are read from
    the small counts table, never from all effects.
    """
    fresh = revised.dropDuplicates(["seq"])
    earlier = latest_per_key(
        read_batches(spark, f"{root}/effects", EFFECTS_DDL, upto=batch_id - 1, after=since)
        .join(fresh.select("seq"), "seq", "left_semi"), ["seq"])
    delta = _count_terms(fresh, 1).unionByName(_count_terms(earlier, -1))
    windows = delta.select("window_start").distinct()
    totals = (latest_per_key(read_batches(spark, f"{root}/counts", COUNTS_DDL, upto=batch_id - 1),
                             ["window_start", "op"])
              .join(windows, "window_start", "left_semi"))
    return (totals.unionByName(delta).groupBy("window_start", "op")
            .agg(F.sum("n_commands").alias("n_commands"), F.sum("n_misses").alias("n_misses")))


def unkeyed_effects(commands: DataFrame) -> DataFrame:
    """Effects of commands without an id: a list answers 200 and changes
    nothing; a create logged without an id answers 201 and stores a note
    no later command can reach."""
    new = commands.where(F.col("id").isNull()).select("seq", "ts", "op", "id", "copy").dropDuplicates(["seq"])
    create = F.col("op") == "create"
    return new.select(
        "seq", "ts", "op", "id",
        F.when(create, F.lit(201)).otherwise(F.lit(200)).cast("int").alias("code"),
        F.when(create, _version()).alias("version"),
        F.lit(None).cast("timestamp_ntz").alias("edited_at"),
        create.alias("alive"), F.when(create, F.col("seq")).alias("note_seq"),
        F.when(create, F.col("ts")).alias("note_created_at"))


def applied_effects(spark: SparkSession, root: str) -> DataFrame:
    """The apply sink's final content: one row per command (latest revision)."""
    effects = latest_per_key(read_batches(spark, f"{root}/effects", EFFECTS_DDL), ["seq"])
    return with_contents(spark, root, effects).select("seq", "op", "id", "code", "title", "tags", "body", "edited_at")


def window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The monitor's final content: one row per 15-minute window and op."""
    return latest_per_key(read_batches(spark, f"{root}/counts", COUNTS_DDL), ["window_start", "op"])
