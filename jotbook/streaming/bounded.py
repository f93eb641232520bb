"""Emit each command's outcome once, final, within a lateness bound.

A line that reaches the log more than ``lateness`` after its request is left
out. Log files land in the order in which their lines arrived, so once lines of
a later time than that have come, the outcomes of a request time are final and
are emitted. When the input has ended, ``emit_rest`` emits what is still open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.operators.mutate import response_columns
from jotbook.streaming.apply import EFFECTS_DDL, apply_stream
from jotbook.streaming.sinks import latest_per_key, read_batches, write_batch

OUTCOME_DDL = ("seq bigint, ts timestamp_ntz, op string, id string, code int, status string, message string, "
               "note_id string")
PROGRESS_DDL = "final timestamp_ntz"
LATENESS = dt.timedelta(hours=1)


def _final_before(spark: SparkSession, root: str, upto: int | None = None) -> dt.datetime:
    """Request time before which all outcomes are final, after a batch."""
    found = read_batches(spark, f"{root}/progress", PROGRESS_DDL, upto=upto).agg(F.max("final")).first()[0]
    return found or dt.datetime(1, 1, 1)


def _outcomes(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime | None,
              upto: int | None = None) -> DataFrame:
    """Final outcomes of the commands of a span of request time. Parquet
    statistics skip the files of other times."""
    rows = read_batches(spark, f"{root}/effects", EFFECTS_DDL, upto=upto).where(
        F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    rows = latest_per_key(rows.select("seq", "ts", "op", "id", "code", "_batch"), ["seq"])
    return rows.select("seq", "ts", "op", "id", *response_columns(F.col("op"), F.col("code") < 400),
                       F.when(F.col("op") == "create", F.col("id")).alias("note_id"))


def bounded_outcomes(spark: SparkSession, source: str, notes: DataFrame, root: str, *,
                     lateness: dt.timedelta = LATENESS, files_per_batch: int | None = None,
                     available_now: bool = True):
    """Run the stream; ``emitted_outcomes`` reads what it has emitted under ``root``."""
    def accept(rows: DataFrame, batch_id: int) -> DataFrame:
        start = _final_before(spark, root, batch_id - 1)
        newest = rows.agg(F.max("ingested_at")).first()[0]
        final = max(start, newest - lateness) if newest else start
        write_batch(spark.range(1).select(F.lit(final).cast("timestamp_ntz").alias("final")), f"{root}/progress", batch_id)
        return rows.where(F.col("ingested_at") <= F.col("ts") + F.lit(lateness))

    def publish(effects: DataFrame, batch_id: int, since: int) -> None:
        start, end = _final_before(spark, root, batch_id - 1), _final_before(spark, root, batch_id)
        write_batch(_outcomes(spark, root, start, end, batch_id), f"{root}/outcomes", batch_id)

    return apply_stream(spark, source, notes, root, files_per_batch=files_per_batch, available_now=available_now,
                        contents=False, accept=accept, publish=publish)


def emit_rest(spark: SparkSession, root: str) -> None:
    """Emit the outcomes that only more input could have changed; call it when the
    input has ended."""
    _outcomes(spark, root, _final_before(spark, root), None).write.mode("append").parquet(f"{root}/outcomes/_batch=-1")


def emitted_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Everything emitted so far, one row per command."""
    return latest_per_key(read_batches(spark, f"{root}/outcomes", OUTCOME_DDL), ["seq"])
