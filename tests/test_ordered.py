"""Global ranks and seq buckets when the rows fill many partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from jotbook.operators.ordered import SeqBuckets


@pytest.fixture
def many_partitions(spark):
    """Sorts end in many partitions, which adaptive execution merges by their size."""
    names = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "60k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
             "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def _notes(spark, n):
    at = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
    return spark.range(n).select(
        (F.col("id") * 7 % n).alias("seq"), F.lpad(F.col("id").cast("string"), 16, "0").alias("id"),
        F.lit("t").alias("title"), F.array(F.lit("x")).alias("tags"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), (F.col("id") % 9).cast("int")).alias("body"),
        at.alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("edited_at"))


def test_an_outlying_seq_does_not_widen_the_buckets(spark):
    log = spark.range(10_000).select(F.col("id").alias("seq")).union(spark.range(1).select(F.lit(2 ** 50)))
    buckets = SeqBuckets.fit(log, rows_per_bucket=1000)
    sizes = log.groupBy(buckets.of(F.col("seq"))).count().collect()
    assert len(sizes) >= 10 and max(r["count"] for r in sizes) <= 2000
