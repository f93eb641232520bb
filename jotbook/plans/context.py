"""Shared inputs of the log jobs, built once per run.

The typed commands are materialized (written once as Parquet to the shared
checkpoint folder, which cuts lineage) because every log job reads them
several times; the judged commands (each with its hit flag and response)
are materialized for the same reason.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jotbook.operators.ordered import SeqBuckets
from jotbook.operators.replay import judge, lifecycle, replay_states
from jotbook.plans.ingest import classify_requests, commands_of, quarantine_of
from jotbook.session import materialize, scratch_path
from jotbook.sources import read_note_requests, read_notes


def publish(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


class LogRun:
    """The notes export and the request log of one folder, replayed.

    Without ``content``, what is written and replayed holds no payload, title,
    tags or body: enough for every report on which commands hit or missed.
    """

    def __init__(self, spark: SparkSession, folder: str, notes: DataFrame | None = None,
                 commands: DataFrame | None = None, content: bool = True):
        self.spark = spark
        self.folder = folder
        self._notes = notes
        self._commands = commands
        self._content = content

    @cached_property
    def notes(self) -> DataFrame:
        return self._notes if self._notes is not None else read_notes(self.spark, self.folder)

    @cached_property
    def classified(self) -> DataFrame:
        rows = classify_requests(read_note_requests(self.spark, self.folder))
        if not self._content:
            rows = rows.select("seq", "ts", "remote_addr", "op", "id", "reason")
        return materialize(rows, "classified")

    @cached_property
    def commands(self) -> DataFrame:
        if self._commands is not None:
            return self._commands
        return commands_of(self.classified)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine_of(self.classified)

    @cached_property
    def life(self) -> DataFrame:
        return materialize(lifecycle(self.notes, self.commands), "lifecycle")

    @cached_property
    def judged(self) -> DataFrame:
        return materialize(judge(self.commands, self.life), "judged")

    @cached_property
    def buckets(self) -> SeqBuckets:
        return SeqBuckets.fit(self.commands)

    @cached_property
    def states(self) -> DataFrame:
        return replay_states(self.notes, self.commands, self.judged, self.buckets)
