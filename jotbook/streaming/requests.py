"""Streaming readers and ingestion of the request log.

Sinks are append-only revision folders (``jotbook.streaming.sinks``); a
micro-batch replayed after a restart appends identical rows, which readers
collapse by seq, so the final content is exactly once.

Log files land in a folder in arrival order; lines can come hours late and
twice, possibly in different micro-batches. Repeated deliveries are dropped
by a streaming ``dropDuplicates`` on seq, whose state (every seq seen, kept
in the RocksDB state store) is checkpointed with the stream's progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.operators.delivery import distinct_deliveries
from jotbook.plans.ingest import classify_requests
from jotbook.streaming.sinks import read_batches, write_batch

COMMANDS_DDL = ("seq bigint, ts timestamp_ntz, op string, id string, title string, "
                "tags array<string>, body string")
QUARANTINE_DDL = "seq bigint, method string, path string, payload string, reason string"


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw log as a stream, read with its explicit schema.

    ``source`` is a folder or glob of Parquet files; ``files_per_batch``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(S.NOTE_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def table_source(folder: str) -> str:
    """The request log table of a folder as a stream source (file or folder)."""
    return f"{folder.rstrip('/')}/note_requests*.parquet"


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_stream(spark: SparkSession, source: str, root: str, *,
                  files_per_batch: int | None = None, available_now: bool = True):
    """Continuously ingest the log into ``{root}/commands`` and
    ``{root}/quarantine``, exactly once across restarts.

    Returns the streaming query (already finished with ``available_now``).
    """
    classified = classify_requests(request_stream(spark, source, files_per_batch))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("reason").isNull()).select(*S.COMMAND_COLUMNS),
                    f"{root}/commands", batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()).select(
            "seq", "method", "path", "payload", "reason"), f"{root}/quarantine", batch_id)
        batch.unpersist()

    builder = classified.writeStream.foreachBatch(each_batch)
    return _run(builder, f"{root}/_checkpoint", available_now)


def ingested_commands(spark: SparkSession, root: str) -> DataFrame:
    """The commands sink's content (one row per seq)."""
    return distinct_deliveries(read_batches(spark, f"{root}/commands", COMMANDS_DDL).drop("_batch"), "seq")


def ingested_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine sink's content (one row per seq)."""
    return distinct_deliveries(read_batches(spark, f"{root}/quarantine", QUARANTINE_DDL).drop("_batch"), "seq")
