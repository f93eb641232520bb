"""A table by id on shared storage, kept as sorted levels of changes.

A level holds one row per id: what a span of batches made of it. Each batch adds a
small level with the ids that it changed, and every eighth such level the last eight are
merged into one, every 64th the last 64, and so on. So a row is written again a few times
in its life, never because other ids change, and a reader meets few levels.

Files are cut and sorted by id and carry Bloom filters and short pages, so that looking up
some ids reads the pages that can hold them, however large the table is. The list of
levels is itself append-only; a batch that is run again adds an equal level, and readers
follow one of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.streaming.sinks import BATCH, read_batches, write_batch

ROWS_PER_FILE = 250_000
FAN = 8
# Ids that are looked up by pushed filters, in filters of at most IDS_PER_FILTER; beyond that, whole levels are read.
MOST_IDS, IDS_PER_FILTER = 20_000, 1_000
LIST_DDL = "since bigint, n_rows bigint, path string"


class Level(NamedTuple):
    """What the batches from ``since`` to ``batch`` made of each id."""
    since: int
    batch: int
    n_rows: int
    path: str


def write_by_id(rows: DataFrame, path: str, n_rows: int) -> None:
    """Write ``rows`` so that a few ids are found without reading the rest.

    ``n_rows`` (about) sets the number of files, which grows with the table.
    """
    (rows.repartitionByRange(max(1, -(-n_rows // ROWS_PER_FILE)), "id").sortWithinPartitions("id")
     .write.mode("errorifexists").option("parquet.bloom.filter.enabled#id", "true")
     .option("parquet.bloom.filter.expected.ndv#id", str(max(1, min(n_rows, ROWS_PER_FILE))))
     .option("parquet.page.row.count.limit", "1000").option("compression", "zstd").parquet(path))


def _among(ids: list[str]) -> Column:
    """Whether ``id`` is one of ``ids``, as a balanced tree of short lists."""
    if len(ids) <= IDS_PER_FILTER:
        return F.col("id").isin(ids)
    half = len(ids) // 2
    return _among(ids[:half]) | _among(ids[half:])


def only_ids(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``table`` whose id occurs in ``wanted``, which must not repeat ids.

    Up to ``MOST_IDS`` ids reach the scan as a filter on sorted files.
    """
    table.sparkSession.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", str(IDS_PER_FILTER))
    ids = sorted(row[0] for row in wanted.select("id").limit(MOST_IDS + 1).collect())
    return table.where(_among(ids)) if len(ids) <= MOST_IDS else table.join(wanted.select("id"), "id", "left_semi")


def add_level(rows: DataFrame, root: str, n_rows: int, batch: int, since: int | None = None) -> None:
    """Add what a batch (or those from ``since`` on) made of each id, one row each."""
    path = f"{root}/level-{uuid.uuid4().hex}"
    write_by_id(rows, path, n_rows)
    write_batch(rows.sparkSession.range(1).select(
        F.lit(batch if since is None else since).cast("bigint").alias("since"), F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(path).alias("path")), f"{root}/list", batch)


def levels(spark: SparkSession, root: str, upto: int) -> list[Level]:
    """The fewest levels that hold all changes up to a batch, the newest first."""
    listed = [Level(row["since"], row[BATCH], row["n_rows"], row["path"])
              for row in read_batches(spark, f"{root}/list", LIST_DDL, upto=upto).collect()]
    found: list[Level] = []
    for level in sorted(listed, key=lambda level: (-level.batch, level.since, level.path)):
        if not found or level.batch < found[-1].since:
            found.append(level)
    return found


def read_levels(spark: SparkSession, found: list[Level], schema: str) -> DataFrame:
    """The rows of several levels; an id may be in each of them."""
    return spark.read.schema(schema).parquet(*(level.path for level in found)) if found else spark.createDataFrame([], schema)


def newest(rows: DataFrame, order: str) -> DataFrame:
    """For each id the row with the highest ``order``."""
    values = F.struct(*(name for name in rows.columns if name != "id"))
    return rows.groupBy("id").agg(F.max_by(values, order).alias("_last")).select("id", "_last.*")


def merge_levels(spark: SparkSession, root: str, schema: str, batch: int, order: str) -> None:
    """Merge the last levels after a batch, if it ends a span of 8, 64, 512 ... batches."""
    width = 1
    while (batch + 1) % (width * FAN) == 0:
        width *= FAN
    since = batch + 1 - width
    merged = [level for level in levels(spark, root, batch) if level.since >= since]
    if len(merged) > 1:
        rows = newest(read_levels(spark, merged, schema), order)
        add_level(rows, root, sum(level.n_rows for level in merged), batch, since)


def earlier(batch: int) -> Iterator[int]:
    """Batches to go back to, ever further: the one before, 4 before, 16 before, ..., -1."""
    back = 1
    while batch - back > -1:
        yield batch - back
        back *= 4
    yield -1
