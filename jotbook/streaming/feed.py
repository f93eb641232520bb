"""The change feed of the log as a stream of revisions.

A late command can change what was published: a late create makes updates that
had missed count, a late delete withdraws the updates after it. Each
micro-batch therefore publishes a revision for every write whose outcome it
computed: the change, or that there is none (``withdrawn``). A consumer that
applies revisions in batch order holds the same feed as a batch replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.streaming.apply import apply_stream, with_contents
from jotbook.streaming.sinks import latest_per_key, read_batches, write_batch

FEED_DDL = ("seq bigint, ts timestamp_ntz, op string, id string, title string, tags array<string>, body string, "
            "withdrawn boolean")


def feed_stream(spark: SparkSession, source: str, notes: DataFrame, root: str, *,
                files_per_batch: int | None = None, available_now: bool = True):
    """Run the feed from ``source`` over the seed ``notes``; writes ``{root}/feed``."""
    def publish(effects: DataFrame, batch_id: int, since: int) -> None:
        writes = with_contents(spark, root, effects.where(F.col("op").isin("create", "update", "delete")), batch_id, since)
        write_batch(writes.select("seq", "ts", "op", "id", "title", "tags", "body",
                                  (F.col("code") >= 400).alias("withdrawn")), f"{root}/feed", batch_id)

    return apply_stream(spark, source, notes, root, files_per_batch=files_per_batch, available_now=available_now,
                        publish=publish)


def current_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed after all published revisions."""
    return latest_per_key(read_batches(spark, f"{root}/feed", FEED_DDL), ["seq"]).where(~F.col("withdrawn")).drop("withdrawn")
