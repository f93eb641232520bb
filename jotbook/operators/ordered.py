"""Skew-safe ordered scans within a key.

Replaying a command log needs "the last write of this note before this
command" and similar running values. A window partitioned by note id would
put every command of a hot note (one note can draw a large share of all
traffic) into one task. Instead each key's rows are cut into seq buckets:

1. one aggregate per (key, bucket), partially combined map-side;
2. a window over that small summary carries each bucket's value in from the
   earlier (or later) buckets of the key;
3. a window partitioned by (key, bucket) finishes the scan inside a bucket.

A hot key is therefore spread over as many tasks as it has buckets, while
ordinary keys cost one extra aggregate. ``key`` may be empty for a scan over
the whole log (again partitioned by bucket, never a single task).

Buckets must never decrease as seq grows; ``seq_buckets`` derives them from
seq alone so this holds for any log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jotbook.session import materialize

BUCKET = "_bucket"
# Target number of rows per bucket over the whole log; a hot key never has
# more than this many rows in one bucket.
ROWS_PER_BUCKET = 200_000


class SeqBuckets:
    """Equal-width seq ranges sized so each holds about ``rows_per_bucket`` rows.

    The width comes from the span of the middle 98% of the rows, so a few
    outlying seqs do not widen the buckets of all others.
    """

    def __init__(self, origin: int, width: int):
        self.origin = int(origin)
        self.width = max(1, int(width))

    @classmethod
    def fit(cls, df: DataFrame, seq_col: str = "seq",
            rows_per_bucket: int = ROWS_PER_BUCKET) -> "SeqBuckets":
        """Measure the seq range with one small aggregate (four numbers)."""
        row = df.agg(F.min(seq_col).alias("lo"), F.count(F.lit(1)).alias("n"),
                     F.percentile_approx(seq_col, [0.01, 0.99], 10_000).alias("most")).first()
        if row is None or row["lo"] is None:
            return cls(0, 1)
        span = int(row["most"][1]) - int(row["most"][0]) + 1
        n_buckets = max(1, -(-int(row["n"]) // rows_per_bucket))
        return cls(int(row["lo"]), -(-span // n_buckets))

    def of(self, seq: Column) -> Column:
        """Bucket number; rows before the origin (seed rows) share bucket -1."""
        offset = seq - F.lit(self.origin)
        return F.when(offset < 0, F.lit(-1)).otherwise(
            F.floor(offset / F.lit(self.width))).cast("bigint")


def _keys(key):
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


def last_before(rows: DataFrame, key, value: str, out: str,
                seq: str = "seq", bucket: str = BUCKET,
                inclusive: bool = False) -> DataFrame:
    """Add ``out``: the non-null ``value`` of the key's latest row with a
    smaller seq (``inclusive``: smaller or equal), else NULL."""
    keys = _keys(key)
    val = F.col(value)
    summary = rows.groupBy(*keys, bucket).agg(
        F.max_by(val, F.when(val.isNotNull(), F.col(seq))).alias("_in_bucket"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(*keys, bucket, F.last("_in_bucket", ignorenulls=True)
                           .over(earlier).alias("_carry"))
    frame_end = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, bucket).orderBy(seq).rowsBetween(
        Window.unboundedPreceding, frame_end)
    return (rows.join(carry, on=[*keys, bucket], how="left")
            .withColumn(out, F.coalesce(F.last(val, ignorenulls=True).over(inside),
                                        F.col("_carry")))
            .drop("_carry"))


def first_after(rows: DataFrame, key, value: str, out: str,
                seq: str = "seq", bucket: str = BUCKET) -> DataFrame:
    """Add ``out``: the non-null ``value`` of the key's earliest row with a
    larger seq, else NULL.

    Scans run in descending order with frames that grow from the start, which
    Spark evaluates incrementally; a frame reaching to the unbounded end is
    recomputed for every row.
    """
    keys = _keys(key)
    val = F.col(value)
    summary = rows.groupBy(*keys, bucket).agg(
        F.min_by(val, F.when(val.isNotNull(), F.col(seq))).alias("_in_bucket"))
    later = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(*keys, bucket, F.last("_in_bucket", ignorenulls=True)
                           .over(later).alias("_carry"))
    inside = Window.partitionBy(*keys, bucket).orderBy(F.col(seq).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.join(carry, on=[*keys, bucket], how="left")
            .withColumn(out, F.coalesce(F.last(val, ignorenulls=True).over(inside),
                                        F.col("_carry")))
            .drop("_carry"))


def running_sum(rows: DataFrame, key, value: str, out: str,
                seq: str = "seq", bucket: str = BUCKET,
                inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one
    (``inclusive``) or strictly before it."""
    keys = _keys(key)
    summary = rows.groupBy(*keys, bucket).agg(F.sum(value).alias("_in_bucket"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(*keys, bucket, F.coalesce(
        F.sum("_in_bucket").over(earlier), F.lit(0)).alias("_carry"))
    frame_end = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, bucket).orderBy(seq).rowsBetween(
        Window.unboundedPreceding, frame_end)
    return (rows.join(carry, on=[*keys, bucket], how="left")
            .withColumn(out, F.col("_carry") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_carry"))


def sum_before_min_after(rows: DataFrame, sum_value: str, sum_out: str,
                         min_value: str, min_out: str,
                         seq: str = "seq", bucket: str = BUCKET) -> DataFrame:
    """Over the whole table in seq order, add ``sum_out`` (the sum of
    ``sum_value`` up to and including each row) and ``min_out`` (the minimum
    non-null ``min_value`` over the rows after it).

    Both scans share one summary per bucket and one join; only the summary
    (one row per bucket) is ever in one partition. The suffix minimum runs
    in descending order with a frame growing from the start, so it is
    incremental.
    """
    summary = rows.groupBy(bucket).agg(F.sum(sum_value).alias("_bs"), F.min(min_value).alias("_bm"))
    carry = summary.select(
        bucket,
        F.coalesce(F.sum("_bs").over(Window.orderBy(bucket).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_cs"),
        F.min("_bm").over(Window.orderBy(F.col(bucket).desc()).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_cm"))
    forward = Window.partitionBy(bucket).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy(bucket).orderBy(F.col(seq).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.join(carry, on=[bucket], how="left")
            .withColumn(sum_out, F.col("_cs") + F.coalesce(F.sum(sum_value).over(forward), F.lit(0)))
            .withColumn(min_out, F.least(F.min(min_value).over(backward), F.col("_cm")))
            .drop("_cs", "_cm"))


_INDEX_BITS = 33  # of a monotonically increasing id: the row's place in its partition


def global_rank(df: DataFrame, order_cols, out: str) -> DataFrame:
    """Add ``out``: the 1-based rank of each row in ``order_cols`` order.

    A distributed sort (range partitioning) orders the rows, and the sorted
    table is written once with each row's partition and place in it. Counts
    and rows are both read from that table: sorting again for the counts
    could cut the partitions elsewhere. Each row's rank is its place plus the
    rows of the partitions before, one count per partition broadcast back, so
    no task ever sees all rows. The order columns must identify a row
    uniquely for the rank to be deterministic.
    """
    mid = F.col("_mid")
    placed = materialize(df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()), "sorted")
    ranked = (placed.withColumn("_part", F.shiftright(mid, _INDEX_BITS))
              .withColumn("_idx", mid.bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))))
    sizes = ranked.groupBy("_part").agg((F.max("_idx") + 1).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (ranked.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
            .drop("_mid", "_part", "_idx", "_off"))
