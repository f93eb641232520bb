"""Timestamps: millisecond stamping and the service's ISO-8601 format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_millis(at: Column) -> Column:
    """Truncate to whole milliseconds, keeping a zone-less timestamp."""
    return F.date_trunc("millisecond", at).cast("timestamp_ntz")


def stamp_times(df, at, col: str = "ts"):
    """Set ``col`` at millisecond precision from a column or one batch instant."""
    value = at if isinstance(at, Column) else F.lit(at)
    return df.withColumn(col, to_millis(value.cast("timestamp_ntz")))


def iso(at: Column) -> Column:
    """Render a UTC wall-clock timestamp like ``2024-03-01T09:05:07.120Z``."""
    return F.date_format(at, ISO_MILLIS)


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return F.floor(micros / F.lit(1000)).cast("bigint")
