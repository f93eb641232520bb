"""A store changed in batches: equal to whole tables, and written in proportion to the changes."""

import datetime as dt
import os
import random
import tempfile

import duckdb

from jotbook import schema as S
from jotbook.operators import changes
from jotbook.operators.mutate import delete_notes, update_notes
from jotbook.sources.levels import levels
from tests.test_levels import size

AT = dt.datetime(2024, 3, 1)
EDITS = "seq bigint, id string, title string, tags array<string>, body string, ts timestamp_ntz"


def notes_table(spark, n):
    return spark.createDataFrame([(k, f"note{k:012d}", f"t{k}", ["a"], os.urandom(200).hex(), AT, None) for k in range(n)],
                                 S.NOTES)


def test_changes_equal_whole_tables(spark):
    rng = random.Random(6)
    notes = notes_table(spark, 300).cache()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes.create_store(notes, root)
    want, compacted = notes, False
    for batch in range(4):
        edits = [(k, rng.choice([None, "unknown", *[f"note{n:012d}" for n in range(0, 300, 7)]]), f"b{batch}", None, f"{k}",
                  AT + dt.timedelta(hours=k)) for k in range(40)]
        gone = [(f"note{n:012d}",) for n in rng.sample(range(0, 300, 7), 3)] + [(None,)]
        edits, deletes = spark.createDataFrame(edits, EDITS), spark.createDataFrame(gone, "id string")
        for _ in range(2 if batch == 1 else 1):  # a batch may be run again
            changes.change_store(spark, root, batch, edits, deletes)
        want = spark.createDataFrame(update_notes(delete_notes(want, deletes), edits).collect(), S.NOTES)
        assert sorted(changes.stored_notes(spark, root, batch).collect()) == sorted(want.collect())
        compacted |= len(levels(spark, root, batch)) == 1
    assert compacted
    assert sorted(changes.stored_notes(spark, root, -1).collect()) == sorted(notes.collect())


def test_a_small_batch_leaves_the_rest_alone(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes.create_store(notes_table(spark, 20_000), root)
    before = size(root)
    edits = spark.createDataFrame([(k, f"note{k * 100:012d}", "new", None, "x", AT) for k in range(200)], EDITS)
    changes.change_store(spark, root, 0, edits, spark.createDataFrame([], "id string"))
    assert size(root) - before < 0.02 * before
    assert changes.stored_notes(spark, root, 0).where("title = 'new'").count() == 200
