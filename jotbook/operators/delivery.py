"""Drop repeated deliveries of input lines.

Copies of a line are identical in every column and share its key, so one row
per key is kept. The rows are first shuffled by key and deduplicated after
the exchange: with few copies, a map-side combine would sort every input
partition for almost no reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_deliveries(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` (any copy: copies are identical)."""
    return df.repartition(key).dropDuplicates([key])
