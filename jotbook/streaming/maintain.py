"""Keep a notes table current from the request stream.

The final state of a note depends only on commutative facts about its
commands, so it is kept as a streaming aggregate per id, order-free:

* its create (the smallest create seq),
* its latest delete seq,
* its latest update (by seq).

A note born at ``born_seq`` (its seed row or create) is gone when its
latest delete is later than ``born_seq``, and shows its latest update when
that came after ``born_seq``. A late create, or updates that arrived before
it, therefore end as the full replay says, and a delete is never undone by
a later-arriving update. The aggregate combines map-side within each
micro-batch, holds one state row per note (RocksDB state store), and its
changed rows are written per batch; merging them with the seed table gives
the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.operators.replay import merge_facts, note_facts
from jotbook.plans.ingest import classify_rows
from jotbook.streaming.requests import _run, request_stream
from jotbook.streaming.sinks import latest_per_key, read_batches, write_batch

_VERSION = "struct<seq:bigint,ts:timestamp_ntz,title:string,tags:array<string>,body:string>"
CHANGES_DDL = (f"id string, _orphan bigint, born {_VERSION}, last_delete bigint, "
               f"last_update {_VERSION}")


def maintain_stream(spark: SparkSession, source: str, root: str, *,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Run the per-note aggregate stream; writes ``{root}/changes`` revisions."""
    # Smallest and largest seqs are the same with repeated deliveries, so these stay in.
    commands = classify_rows(request_stream(spark, source, files_per_batch)).where(F.col("reason").isNull())
    per_note = note_facts(commands, keep_orphans=True)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/changes", batch_id)

    builder = per_note.writeStream.outputMode("update").foreachBatch(each_batch)
    return _run(builder, f"{root}/_checkpoint", available_now)


def current_table(spark: SparkSession, notes: DataFrame, root: str) -> DataFrame:
    """The seed table merged with the latest per-note aggregates."""
    changes = latest_per_key(read_batches(spark, f"{root}/changes", CHANGES_DDL), ["id", "_orphan"])
    return merge_facts(notes, changes)
