"""Session settings, tables and numpy helpers that several operators use."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.session import configure, materialize
from jotbook.sources.tables import read_table

# Rows handed to a Python worker at once. Documents can be long, so a batch is
# kept small enough that a worker holds megabytes of text, not gigabytes.
ROWS_PER_BATCH = 250


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's job settings and bound what a Python worker gets at once."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Prepare the session and read one table of the folder."""
    return read_table(prepare(spark), folder, name)


def in_cells(keyed: DataFrame, rows: int) -> DataFrame:
    """Deal out rows so that any two with equal ``key`` meet in one cell of limited size.

    The rows of a key stay together, except that a key with more than ``rows``
    rows is cut into blocks by ``node``, and each pair of blocks gets a cell.
    Returns ``keyed`` without ``key``, with ``cell``, ``block`` and ``across``,
    partitioned and sorted by ``cell``. Rows of a cell are to be compared if
    ``comparable`` says so.
    """
    large = materialize(keyed.groupBy("key").count().where(F.col("count") > rows)
                        .select("key", F.ceil(F.col("count") / rows).cast("int").alias("blocks")), "large-keys")
    return (keyed.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("across", F.col("block") != F.col("other"))
            .withColumn("cell", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
            .drop("key", "blocks", "other").repartition("cell").sortWithinPartitions("cell"))


def comparable(table: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether rows i and j of a cell meet here: two blocks that share a cell meet
    only across, since each has a cell of its own."""
    block, across = table["block"].to_numpy(), table["across"].to_numpy()
    return (block[i] != block[j]) | ~across[i]


def whole_runs(batches: Iterable[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows that
    never split the rows of one key value."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        held += batch.num_rows
        if held < rows:
            continue
        table = pa.Table.from_batches(waiting)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            waiting = table.slice(cut).to_batches()
            held -= cut
    if waiting:
        yield pa.Table.from_batches(waiting)


def run_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of positions i < j with equal values in the sorted ``keys``,
    as index arrays, one distance j - i at a time."""
    n = len(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:n])
    last = np.r_[first[1:], n][:len(first)]
    left = np.repeat(last, last - first) - np.arange(n)
    i, distance = np.flatnonzero(left > 1), 1
    while len(i):
        yield i, i + distance
        distance += 1
        i = i[left[i] > distance]


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[k] and b[k] for every k; ``root`` maps each position to
    the smallest position of its set, before and after."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while True:
            deeper = root[root]
            if np.array_equal(deeper, root):
                break
            root = deeper
