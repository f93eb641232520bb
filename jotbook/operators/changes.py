"""A note store that is changed without being rewritten.

The store is a base table and small levels of changes (``jotbook.sources.levels``). A batch of
requests looks up only the notes that it names and adds what became of them; a deleted
note leaves a row that says so. Readers put the levels together. When the changes have
grown to a good part of the base, all of it becomes a new base.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook import schema as S
from jotbook.operators.mutate import delete_notes, update_notes
from jotbook.session import materialize
from jotbook.sources.levels import add_level, levels, merge_levels, newest, only_ids, read_levels
from jotbook.streaming.sinks import BATCH

STORED_DDL = ("seq bigint, id string, title string, tags array<string>, body string, created_at timestamp_ntz, "
              "edited_at timestamp_ntz, gone boolean, _batch bigint")
# Changes are merged into the base once they are this share of its rows.
COMPACT_AT = 0.25


def _level(notes: DataFrame, batch: int, gone: bool = False) -> DataFrame:
    return notes.select(*S.NOTE_COLUMNS, F.lit(gone).alias("gone"), F.lit(batch).cast("bigint").alias(BATCH))


def create_store(notes: DataFrame, root: str) -> None:
    """Lay out ``notes`` as the base of a new store under ``root``."""
    add_level(_level(notes, -1), root, notes.count(), -1)


def stored_notes(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """The notes stored after batch ``upto`` (-1: the base alone).

    Each level gives the notes that no newer one holds. Only ids of changes meet the
    base, so its contents stay where they are.
    """
    parts, newer = [], []
    for level in levels(spark, root, upto):
        rows = read_levels(spark, [level], STORED_DDL)
        if newer:
            rows = rows.join(reduce(DataFrame.union, newer).distinct(), "id", "left_anti")
        parts.append(rows.where("not gone").select(*S.NOTE_COLUMNS))
        newer.append(read_levels(spark, [level], STORED_DDL).select("id"))
    return reduce(DataFrame.unionByName, parts)


def change_store(spark: SparkSession, root: str, batch: int, edits: DataFrame, deletes: DataFrame,
                 ts_col: str = "ts") -> None:
    """Apply one batch of replacements and deletions (numbered from 0) to the store.

    As for a whole table, the last edit of a note counts, unknown ids change nothing, and a
    note that is deleted is gone for good. A batch that is run again changes nothing more.
    """
    named = materialize(edits.select("id").union(deletes.select("id")).where("id is not null").distinct(), "named")
    found = materialize(newest(only_ids(read_levels(spark, levels(spark, root, batch - 1), STORED_DDL), named), BATCH)
                        .join(named, "id", "left_semi").where("not gone").select(*S.NOTE_COLUMNS), "found")
    removed = found.join(deletes.select("id"), "id", "left_semi")
    changed = materialize(_level(update_notes(delete_notes(found, deletes), edits, ts_col), batch)
                          .unionByName(_level(removed, batch, gone=True)), "changed")
    if changed.isEmpty():
        return
    add_level(changed, root, changed.count(), batch)
    merge_levels(spark, root, STORED_DDL, batch, BATCH)
    *changes, base = levels(spark, root, batch)
    if sum(level.n_rows for level in changes) > COMPACT_AT * base.n_rows:
        notes = materialize(stored_notes(spark, root, batch), "base")
        add_level(_level(notes, batch), root, notes.count(), batch, since=-1)
