"""Revision sinks for micro-batch outputs.

Each micro-batch appends its rows under ``_batch=<id>``; nothing is ever
deleted. A batch replayed after a restart appends the same rows again, so
readers take one row per key: the row of the latest batch (later batches
may revise earlier answers, as a late command can change the outcome of
commands after it), and copies of that row are identical.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's rows (a replayed batch appends identical rows)."""
    df.write.mode("append").option("compression", "zstd").parquet(f"{root}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str, upto: int | None = None,
                 after: int | None = None) -> DataFrame:
    """All rows written so far, optionally only of batches after ``after`` and up
    to ``upto``; no rows if nothing was written yet."""
    try:
        df = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    df = df if upto is None else df.where(F.col(BATCH) <= upto)
    return df if after is None else df.where(F.col(BATCH) > after)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch for each key (an aggregate, combined map-side)."""
    values = [c for c in df.columns if c not in keys and c != BATCH]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
