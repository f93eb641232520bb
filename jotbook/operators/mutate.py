"""Bulk mutations of a notes table: insert, replace, delete, and the service
response for each request.

Every function returns a new DataFrame; the input table is never changed.
The rules are the service's:

* create never deduplicates: equal payloads make separate notes;
* update replaces all three fields (an omitted field becomes NULL, never the
  old value) and restamps ``edited_at`` even when nothing changed; an
  unknown id changes nothing (no upsert);
* delete is permanent, and only the first delete of an id succeeds;
* ``seq``, ``id`` and ``created_at`` never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.functions.ids import note_id
from jotbook.functions.payload import project_payloads
from jotbook.functions.times import stamp_times, to_millis
from jotbook.operators.ordered import global_rank


def response_columns(op, hit):
    """``code``, ``status`` and ``message`` columns for an (op, hit) pair."""
    code = status = message = None
    for (o, h), (c, s, m) in S.RESPONSES.items():
        cond = (op == o) & (hit if h else ~hit)
        code = F.when(cond, F.lit(c)) if code is None else code.when(cond, F.lit(c))
        status = F.when(cond, F.lit(s)) if status is None else status.when(cond, F.lit(s))
        message = (F.when(cond, F.lit(m)) if message is None else message.when(cond, F.lit(m)))
    return (code.cast("int").alias("code"), status.alias("status"),
            message.cast("string").alias("message"))


def insert_notes(notes: DataFrame, payloads: DataFrame, namespace: str,
                 key_col: str, created_col: str, first_seq: int) -> DataFrame:
    """New note rows for ``payloads``: one note per row, never deduplicated.

    ``seq`` starts at ``first_seq`` and increases with ``(created_col,
    key_col)``; it comes from a distributed sort (``global_rank``), so no
    single task sees all rows. ``id`` is derived from ``namespace`` and the stable
    ``key_col`` (not from seq), so reruns give the same ids. Of ``payloads``
    only the fields that clients may write, ``key_col`` and ``created_col``
    count.
    """
    ranked = global_rank(project_payloads(payloads, keep=(key_col, created_col)),
                         [created_col, key_col], "_rank")
    return (stamp_times(ranked, F.col(created_col), "created_at")
            .withColumn("seq", (F.lit(first_seq) + F.col("_rank") - 1).cast("bigint"))
            .withColumn("id", note_id(namespace, F.col(key_col)))
            .withColumn("edited_at", F.lit(None).cast("timestamp_ntz"))
            .drop("_rank"))


def update_notes(notes: DataFrame, edits: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Apply a batch of replacements: per id the edit with the highest seq wins.

    Edits are reduced per id before the join (partial aggregation of one
    struct per id), so a hot id costs one row per map task.
    """
    latest = edits.groupBy("id").agg(F.max_by(
        F.struct("title", "tags", "body", F.col(ts_col).alias("at")), "seq").alias("_edit"))
    joined = notes.join(latest, "id", "left")
    edited = F.col("_edit").isNotNull()
    return joined.select(
        "seq", "id",
        *[F.when(edited, F.col(f"_edit.{c}")).otherwise(F.col(c)).alias(c) for c in S.PAYLOAD_FIELDS],
        "created_at",
        F.when(edited, to_millis(F.col("_edit.at"))).otherwise(F.col("edited_at")).alias("edited_at"))


def delete_notes(notes: DataFrame, deletes: DataFrame) -> DataFrame:
    """Notes whose id no delete request names (an anti join)."""
    return notes.join(deletes.select("id").where(F.col("id").isNotNull()).distinct(),
                      "id", "left_anti").select(*S.NOTE_COLUMNS)


def request_outcomes(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """Response for each keyed request (get, update, delete) against ``notes``.

    get and update hit when the id is stored; a delete hits only when it is
    the lowest-seq delete of a stored id. The first delete per id is found
    with an aggregate (min seq per id) instead of a window, so repeated
    deletes of a hot id are combined map-side.
    """
    stored = notes.select(F.col("id").alias("_sid")).distinct()
    first_delete = (requests.where(F.col("op") == "delete")
                    .groupBy("id").agg(F.min("seq").alias("_first_delete")))
    judged = (requests.join(stored, F.col("id") == F.col("_sid"), "left")
              .join(first_delete, "id", "left"))
    stored_hit = F.col("_sid").isNotNull()
    hit = F.when(F.col("op") == "delete", stored_hit & (F.col("seq") == F.col("_first_delete"))) \
        .otherwise(stored_hit)
    return judged.select("seq", "op", "id", *response_columns(F.col("op"), hit))
