"""Replay an ordered command log over a notes table.

The service applies commands one at a time to one shared store, so each
command sees every earlier one. Ids are never reused (a note is born once,
by a stored row or a create), so the whole log replays without a sequential
loop. For each id:

    born_seq = the seed row's seq, else the create's seq
    dead_seq = the smallest delete seq greater than born_seq
    get, update and delete hit  <=>  born_seq < seq <= dead_seq (or no dead_seq)
    create always succeeds (201); list always succeeds (200)

"The latest row per key wins" would be wrong: it would revive a note updated
after its deletion and invent one from an update with no create.

Plan shape. The lifecycle table has one row per note ever born and is built
from aggregates (partially combined map-side). Outcomes need one join of the
keyed commands with it; a hot note's partition is split by adaptive skew-join
handling, and creates and lists bypass the join. The final store never
touches the full log: updates are reduced to the latest per id before any
shuffle. Values "just before" a command use the bucketed scans of
``jotbook.operators.ordered``, never a window over a whole note.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.operators.mutate import response_columns
from jotbook.operators.ordered import (BUCKET, SeqBuckets, first_after, last_before,
                                       running_sum, sum_before_min_after)
from jotbook.session import materialize


def lifecycle(notes: DataFrame, commands: DataFrame) -> DataFrame:
    """One row per id ever born: ``id, born_seq, created_at, seeded`` and
    ``dead_seq`` (its first delete after birth, NULL while it lives).

    Only fixed-width values are aggregated, so both aggregates are hash
    aggregates and no note content is shuffled.
    """
    seeds = notes.where(F.col("id").isNotNull()).select(
        "id", F.col("seq").alias("born_seq"), "created_at", F.lit(True).alias("seeded"))
    creates = commands.where((F.col("op") == "create") & F.col("id").isNotNull()).select(
        "id", F.col("seq").alias("born_seq"), F.col("ts").alias("created_at"),
        F.lit(False).alias("seeded"))
    # With unique ids each group has one row; if an id were born twice, the
    # first birth is the one the service finds.
    born = (seeds.unionByName(creates).groupBy("id")
            .agg(F.min("born_seq").alias("born_seq"),
                 F.min_by("created_at", "born_seq").alias("created_at"),
                 F.min_by("seeded", "born_seq").alias("seeded")))
    deletes = commands.where((F.col("op") == "delete") & F.col("id").isNotNull()) \
        .select("id", F.col("seq").alias("_dseq"))
    dead = (deletes.join(born.select("id", "born_seq"), "id")
            .where(F.col("_dseq") > F.col("born_seq"))
            .groupBy("id").agg(F.min("_dseq").alias("dead_seq")))
    return born.join(dead, "id", "left")


def judge(commands: DataFrame, life: DataFrame) -> DataFrame:
    """Commands with ``hit`` and the note's ``born_seq``, ``note_created_at``
    and ``dead_seq``, plus the service response columns."""
    keyed = commands.where(F.col("op").isin(*S.KEYED_OPS))
    others = commands.where(~F.col("op").isin(*S.KEYED_OPS))
    notes_life = life.select("id", "born_seq", F.col("created_at").alias("note_created_at"),
                             "dead_seq")
    keyed = keyed.join(notes_life, "id", "left").withColumn(
        "hit", F.coalesce((F.col("born_seq") < F.col("seq")) & (
            F.col("dead_seq").isNull() | (F.col("seq") <= F.col("dead_seq"))), F.lit(False)))
    others = others.select(
        *commands.columns,
        F.when(F.col("op") == "create", F.col("seq")).cast("bigint").alias("born_seq"),
        F.when(F.col("op") == "create", F.col("ts")).alias("note_created_at"),
        F.lit(None).cast("bigint").alias("dead_seq"),
        F.lit(True).alias("hit"))
    judged = keyed.unionByName(others)
    return judged.select("*", *response_columns(F.col("op"), F.col("hit")))


def replay_outcomes(notes: DataFrame, commands: DataFrame, life: DataFrame | None = None) -> DataFrame:
    """The service response for every command:
    ``seq, op, id, code, status, message, note_id``."""
    life = lifecycle(notes, commands) if life is None else life
    return judge(commands, life).select(
        "seq", "op", "id", "code", "status", "message",
        F.when(F.col("op") == "create", F.col("id")).alias("note_id"))


_VERSION = ("seq", "ts", "title", "tags", "body")


def note_facts(commands: DataFrame, keep_orphans: bool = False) -> DataFrame:
    """Order-free facts per id, in one aggregate over the log: ``born`` (its
    create), ``last_delete`` (latest delete seq) and ``last_update`` (its
    latest update). The aggregate combines map-side, so a hot id costs one
    partial row per task.

    Creates logged without an id are dropped, or with ``keep_orphans`` kept
    apart by seq in an ``_orphan`` key, so the store can come from this one
    pass over the log.
    """
    version = F.struct(*_VERSION)
    op = F.col("op")
    rows = commands.where(op.isin("create", "update", "delete"))
    if keep_orphans:
        keys = ["id", F.when(F.col("id").isNull(), F.col("seq")).alias("_orphan")]
    else:
        rows, keys = rows.where(F.col("id").isNotNull()), ["id"]
    return (rows.groupBy(*keys)
            .agg(F.min(F.when(op == "create", version)).alias("born"),
                 F.max(F.when(op == "delete", F.col("seq"))).alias("last_delete"),
                 F.max_by(F.when(op == "update", version),
                          F.when(op == "update", F.col("seq"))).alias("last_update")))


def merge_facts(notes: DataFrame, facts: DataFrame) -> DataFrame:
    """The store from the seed ``notes`` and per-id ``facts``.

    A note is born at its seed row's seq, else at its create. It is gone
    when its latest delete is later than its birth (any delete after the
    birth removes it), and shows its latest update when that came after
    the birth (every update between birth and removal succeeds).
    """
    seeds = notes.select("id", F.struct(*[F.col(c) for c in S.NOTE_COLUMNS]).alias("_seed"))
    merged = facts.join(seeds, "id", "full_outer")
    seed, born, upd = F.col("_seed"), F.col("born"), F.col("last_update")
    born_seq = F.coalesce(seed.getField("seq"), born.getField("seq"))
    edited = F.coalesce(upd.getField("seq") > born_seq, F.lit(False))
    alive = born_seq.isNotNull() & ~F.coalesce(F.col("last_delete") > born_seq, F.lit(False))
    initial = {c: F.when(seed.isNotNull(), seed.getField(c)).otherwise(born.getField(c))
               for c in S.PAYLOAD_FIELDS}
    return merged.where(alive).select(
        born_seq.alias("seq"), "id",
        *[F.when(edited, upd.getField(c)).otherwise(initial[c]).alias(c) for c in S.PAYLOAD_FIELDS],
        F.when(seed.isNotNull(), seed.getField("created_at")).otherwise(born.getField("ts"))
        .alias("created_at"),
        F.when(edited, upd.getField("ts")).when(seed.isNotNull(), seed.getField("edited_at"))
        .cast("timestamp_ntz").alias("edited_at"))


def changed_notes(notes: DataFrame, commands: DataFrame) -> DataFrame:
    """What ``commands`` made of the store: new, replaced and deleted notes, with
    ``delta`` 1, 0 and -1. Notes that nothing changed are left out.

    Of ``notes`` only ``id``, ``seq`` and ``created_at`` are read, and only the notes that
    the commands name are needed: an update replaces all contents.
    """
    stored = notes.select("id", F.col("seq").alias("_seq"), F.col("created_at").alias("_created_at"))
    facts = note_facts(commands, keep_orphans=True).join(stored, "id", "left")
    born, upd, old = F.col("born"), F.col("last_update"), F.col("_seq").isNotNull()
    born_seq = F.coalesce("_seq", born.getField("seq"))
    gone = F.coalesce(F.col("last_delete") > born_seq, F.lit(False))
    edited = ~gone & F.coalesce(upd.getField("seq") > born_seq, F.lit(False))
    return facts.where(F.when(old, gone | edited).otherwise(born_seq.isNotNull() & ~gone)).select(
        born_seq.alias("seq"), "id",
        *[F.when(edited, upd.getField(c)).when(~old, born.getField(c)).alias(c) for c in S.PAYLOAD_FIELDS],
        F.when(old, F.col("_created_at")).otherwise(born.getField("ts")).alias("created_at"),
        F.when(edited, upd.getField("ts")).alias("edited_at"),
        F.when(~old, F.lit(1)).when(gone, F.lit(-1)).otherwise(F.lit(0)).alias("delta"))


def replay_snapshot(notes: DataFrame, commands: DataFrame,
                    as_of_seq: int | None = None) -> DataFrame:
    """The store after every command of ``commands`` (only those with seq up
    to ``as_of_seq`` when given: what a list request right after that
    command returns), in the notes schema.

    One aggregate over the log, hash-partitioned by id, and one join with
    the seed table on the same partitioning: the log is read once and never
    joined row by row. Creates logged without an id are their own groups of
    that aggregate and come out as stored notes no command can reach.
    """
    if as_of_seq is not None:
        commands = commands.where(F.col("seq") <= F.lit(as_of_seq))
    return merge_facts(notes, note_facts(commands, keep_orphans=True))


def _state(note_seq, title, tags, body, created_at, edited_at):
    return F.struct(note_seq.cast("bigint").alias("note_seq"), title.alias("title"),
                    tags.alias("tags"), body.alias("body"),
                    created_at.alias("created_at"), edited_at.alias("edited_at"))


def written_versions(notes: DataFrame, judged: DataFrame) -> DataFrame:
    """Every version a note ever had: ``id``, ``version_seq`` (the seq of the
    command that wrote it, or of the seed row) and its values in ``state``."""
    born = F.col("op") == "create"
    writes = judged.where(F.col("hit") & F.col("op").isin(*S.WRITE_OPS) & F.col("id").isNotNull()).select(
        "id", F.col("seq").alias("version_seq"),
        _state(F.coalesce(F.when(born, F.col("seq")), F.col("born_seq")), F.col("title"), F.col("tags"), F.col("body"),
               F.when(born, F.col("ts")).otherwise(F.col("note_created_at")),
               F.when(~born, F.col("ts"))).alias("state"))
    seeds = notes.where(F.col("id").isNotNull()).select(
        "id", F.col("seq").alias("version_seq"),
        _state(*[F.col(c) for c in ("seq", "title", "tags", "body", "created_at", "edited_at")]).alias("state"))
    return writes.unionByName(seeds)


def replay_states(notes: DataFrame, commands: DataFrame, judged: DataFrame,
                  buckets: SeqBuckets) -> DataFrame:
    """Keyed commands and creates with the note's values around them.

    Adds ``before`` (the note just before the command: the latest seed row,
    create or successful update with a smaller seq) and ``after`` (the note
    right after the command; NULL when no note with that id is stored then).

    The ordered scan carries seqs only: it finds which command wrote the
    version before each command. Its values are then fetched with one join.
    """
    rows = judged.where(F.col("id").isNotNull())
    wrote = F.col("hit") & F.col("op").isin(*S.WRITE_OPS)
    marks = rows.select("id", "seq", F.when(wrote, F.col("seq")).alias("_wrote"),
                        buckets.of(F.col("seq")).alias(BUCKET), F.lit(False).alias("_seed"))
    seeds = notes.where(F.col("id").isNotNull()).select(
        "id", "seq", F.col("seq").alias("_wrote"), F.lit(-1).cast("bigint").alias(BUCKET), F.lit(True).alias("_seed"))
    scanned = (last_before(marks.unionByName(seeds), "id", "_wrote", "version_seq")
               .where(~F.col("_seed")).select("seq", "version_seq"))
    versions = written_versions(notes, judged).withColumnRenamed("state", "before")
    found = rows.join(scanned, "seq").join(versions, ["id", "version_seq"], "left")
    born = F.col("op") == "create"
    after = (F.when(wrote, _state(F.when(born, F.col("seq")).otherwise(F.col("born_seq")),
                                  F.col("title"), F.col("tags"), F.col("body"),
                                  F.when(born, F.col("ts")).otherwise(F.col("note_created_at")),
                                  F.when(~born, F.col("ts"))))
             .when(F.col("hit") & (F.col("op") == "get"), F.col("before")))
    return found.withColumn("after", after).drop("version_seq")


def replay_reads(states: DataFrame) -> DataFrame:
    """For each get: ``hit`` and the version of the note it received."""
    hit_before = F.when(F.col("hit"), F.col("before"))
    return states.where(F.col("op") == "get").select(
        "seq", "id", "hit",
        *[hit_before.getField(c).alias(c)
          for c in ("note_seq", "title", "tags", "body", "created_at", "edited_at")])


def version_history(notes: DataFrame, judged: DataFrame, buckets: SeqBuckets) -> DataFrame:
    """One row per version of every note (seed row or create is version 1,
    each successful update adds one); ``to_seq`` is the seq of the next
    successful update or delete, ``deleted`` marks a deleted note's last
    version."""
    changes = judged.where(F.col("hit") & F.col("op").isin("create", "update", "delete")
                           & F.col("id").isNotNull())
    rows = changes.select("id", "seq", "op", buckets.of(F.col("seq")).alias(BUCKET))
    seeds = notes.where(F.col("id").isNotNull()).select(
        "id", "seq", F.lit("seed").alias("op"), F.lit(-1).cast("bigint").alias(BUCKET))
    events = (rows.unionByName(seeds)
              .withColumn("_is_version", F.when(F.col("op") != "delete", F.lit(1)).otherwise(F.lit(0)))
              .withColumn("_closer", F.when(F.col("op").isin("update", "delete"), F.struct("seq", "op"))))
    events = running_sum(events, "id", "_is_version", "version")
    events = first_after(events, "id", "_closer", "_closed").where(F.col("op") != "delete")
    versions = events.select("id", F.col("seq").alias("version_seq"), "version", "_closed").join(
        written_versions(notes, judged), ["id", "version_seq"])
    return versions.select(
        "id", F.col("version").cast("int").alias("version"), F.col("version_seq").alias("from_seq"),
        F.col("_closed.seq").alias("to_seq"), "state.title", "state.tags", "state.body", "state.edited_at",
        F.coalesce(F.col("_closed.op") == "delete", F.lit(False)).alias("deleted"))


def list_sizes(notes: DataFrame, judged: DataFrame, life: DataFrame,
               buckets: SeqBuckets) -> DataFrame:
    """For each list command: the number of notes stored just before it and
    the smallest seq among them.

    A note is stored at seq s when it was born before s and not deleted
    before s. The count is a running sum of +1 (birth) and -1 (successful
    delete) over the whole log; the smallest stored seq is the suffix
    minimum of born_seq over notes still alive, keyed by their death seq.
    Both scans are bucketed, so no single task sees the whole log.
    """
    lists = judged.where(F.col("op") == "list").select(
        "seq", "ts", F.lit(0).alias("_delta"), F.lit(None).cast("bigint").alias("_born"))
    births = judged.where((F.col("op") == "create")).select(
        "seq", F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(1).alias("_delta"),
        F.lit(None).cast("bigint").alias("_born"))
    deaths = life.where(F.col("dead_seq").isNotNull()).select(
        F.col("dead_seq").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(-1).alias("_delta"), F.col("born_seq").alias("_born"))
    n_seeds = notes.agg(F.count(F.lit(1)).alias("_delta")).select(
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.col("_delta").cast("int").alias("_delta"), F.lit(None).cast("bigint").alias("_born"))
    # Notes without an id cannot be deleted.
    staying = life.where(F.col("dead_seq").isNull()).select("born_seq").unionByName(
        judged.where((F.col("op") == "create") & F.col("id").isNull()).select(F.col("seq").alias("born_seq"))).unionByName(
        notes.where(F.col("id").isNull()).select(F.col("seq").alias("born_seq")))
    never_dead = staying.agg(F.min("born_seq").alias("_born")).select(
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(0).alias("_delta"), "_born")
    events = (lists.withColumn("_probe", F.lit(True))
              .unionByName(births.withColumn("_probe", F.lit(False)))
              .unionByName(deaths.withColumn("_probe", F.lit(False)))
              .unionByName(n_seeds.withColumn("_probe", F.lit(False)).withColumn("seq", F.lit(-(2 ** 62))))
              .unionByName(never_dead.withColumn("_probe", F.lit(False)).withColumn("seq", F.lit(2 ** 62))))
    events = events.withColumn(BUCKET, F.when(F.col("seq") == 2 ** 62, F.lit(2 ** 62))
                               .otherwise(buckets.of(F.col("seq"))))
    events = sum_before_min_after(events, "_delta", "n_notes", "_born", "_min_born")
    return events.where(F.col("_probe")).select(
        "seq", "ts", F.col("n_notes").cast("bigint").alias("n_notes"),
        F.when(F.col("_min_born") < F.col("seq"), F.col("_min_born")).alias("first_seq"))


def command_effects(notes: DataFrame, commands: DataFrame,
                    buckets: SeqBuckets | None = None) -> DataFrame:
    """Every command's code and the note right after it:
    ``seq, ts, op, id, code, title, tags, body, edited_at``.

    The note fields are NULL when no note with that id is stored after the
    command (deletes, misses, lists). A create logged without an id stored
    a note only it can show.
    """
    buckets = SeqBuckets.fit(commands) if buckets is None else buckets
    judged = judge(commands, lifecycle(notes, commands))
    states = replay_states(notes, commands, judged, buckets)
    after = F.col("after")
    keyed = states.select("seq", "ts", "op", "id", "code",
                          *[after.getField(c).alias(c) for c in ("title", "tags", "body", "edited_at")])
    create = F.col("op") == "create"
    unkeyed = judged.where(F.col("id").isNull()).select(
        "seq", "ts", "op", "id", "code",
        *[F.when(create, F.col(c)).alias(c) for c in ("title", "tags", "body")],
        F.lit(None).cast("timestamp_ntz").alias("edited_at"))
    return keyed.unionByName(unkeyed)


def command_versions(notes: DataFrame, commands: DataFrame) -> DataFrame:
    """The effects of commands with an id, for contents that are kept elsewhere: notes and
    commands hold a small ``version`` in place of title, tags and body.

    Returns ``seq, ts, op, id, code``, the ``version`` and ``edited_at`` of the note right after
    the command, and ``alive`` (it is stored then), ``note_seq`` and ``note_created_at``: enough to
    resume a replay after this command. The ordered scan carries the versions themselves.
    """
    op, buckets = F.col("op"), SeqBuckets.fit(commands)
    # Written, since the scan uses it twice.
    judged = materialize(judge(commands, lifecycle(notes, commands)).select(
        "seq", "ts", "op", "id", "code", "hit", "version", "born_seq", "note_created_at"), "judged")
    wrote = F.col("hit") & op.isin(*S.WRITE_OPS)
    written = F.struct("version", F.when(op == "update", F.col("ts")).alias("edited_at"))
    rows = judged.select("*", buckets.of(F.col("seq")).alias(BUCKET), F.when(wrote, written).alias("_wrote")).drop("version")
    seeds = notes.select("id", "seq", F.lit(-1).cast("bigint").alias(BUCKET), F.struct("version", "edited_at").alias("_wrote"))
    scanned = last_before(rows.unionByName(seeds, allowMissingColumns=True), "id", "_wrote", "_before").where(op.isNotNull())
    alive = F.col("hit") & (op != "delete")
    after = F.when(alive, F.when(op == "get", F.col("_before")).otherwise(F.col("_wrote")))
    return scanned.select("seq", "ts", "op", "id", "code", after.getField("version").alias("version"),
                          after.getField("edited_at").alias("edited_at"), alive.alias("alive"),
                          F.when(alive, F.col("born_seq")).alias("note_seq"),
                          F.when(alive, F.col("note_created_at")).alias("note_created_at"))
