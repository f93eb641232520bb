"""Tables by id: lookups and batches cost what they touch, not what is stored."""

import os
import tempfile

from pyspark.sql import functions as F

from jotbook.sources import levels as L

DDL = "id string, seq bigint, body string, _batch bigint"


def store(spark, n, batch=-1, step=1):
    return spark.range(0, n, step).select(
        F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16).alias("id"), F.col("id").alias("seq"),
        F.repeat(F.sha2(F.col("id").cast("string"), 512), 4).alias("body"), F.lit(batch).cast("bigint").alias("_batch"))


def rows_scanned(df):
    """Rows that the Parquet scan of a plan without exchanges gives out."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def size(folder):
    return sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(folder) for name in names)


def test_lookup_skips_what_cannot_match(spark):
    for n in (20_000, 200_000):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
        L.write_by_id(store(spark, n), path, n)
        table = spark.read.schema(DDL).parquet(path)
        wanted = store(spark, 20_000, step=4_000)
        found = L.only_ids(table, wanted)
        assert {row.seq for row in found.collect()} == {0, 4_000, 8_000, 12_000, 16_000}
        assert rows_scanned(found) <= 5 * 1_000
        missing = spark.createDataFrame([("nowhere",)], "id string")
        assert rows_scanned(L.only_ids(table, missing)) == 0


def test_many_ids_are_found_too(spark, monkeypatch):
    monkeypatch.setattr(L, "IDS_PER_FILTER", 50)
    monkeypatch.setattr(L, "MOST_IDS", 700)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    L.write_by_id(store(spark, 5_000), path, 5_000)
    for step in (10, 5):
        assert L.only_ids(spark.read.parquet(path), store(spark, 5_000, step=step)).count() == 5_000 // step


def test_batches_write_what_they_change(spark):
    """Over a store ten times as large, equal batches write as much."""
    written = []
    for n in (3_000, 30_000):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        L.add_level(store(spark, n), root, n, -1)
        before = size(root)
        for batch in range(17):
            if batch != 5:  # a batch may change nothing
                L.add_level(store(spark, 3_000, batch, step=30 + batch), root, 100, batch)
                L.merge_levels(spark, root, DDL, batch, "_batch")
        written.append(size(root) - before)
        found = L.levels(spark, root, 16)
        assert [(level.since, level.batch) for level in found] == [(16, 16), (8, 15), (0, 7), (-1, -1)]
        assert [(level.since, level.batch) for level in L.levels(spark, root, 9)] == [(9, 9), (8, 8), (0, 7), (-1, -1)]
        got = {row.seq: row.last for row in L.newest(L.read_levels(spark, found, DDL), "_batch")
               .select("seq", F.col("_batch").alias("last")).collect()}
        want = {seq: max([b for b in range(17) if b != 5 and seq < 3_000 and seq % (30 + b) == 0], default=-1) for seq in range(n)}
        assert got == want
    assert written[1] < 1.2 * written[0]
