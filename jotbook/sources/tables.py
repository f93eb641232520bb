"""Parquet readers for the four note tables.

Each reader passes the table's schema explicitly, so Spark does no
inference and a file with a changed layout fails at read time. Column
pruning and filter pushdown still apply: callers select and filter the
returned DataFrame and Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jotbook import schema as S
from jotbook.session import configure


def read_table(spark: SparkSession, folder: str, name: str,
               table_schema: StructType | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` (a file or a folder of files).

    Every job starts here, so this also applies the library's job settings.
    """
    reader = configure(spark).read
    if table_schema is not None:
        reader = reader.schema(table_schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The store export: one row per stored note."""
    return read_table(spark, folder, "notes", S.NOTES)


def read_note_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The raw request log, with repeated deliveries and stray rows."""
    return read_table(spark, folder, "note_requests", S.NOTE_REQUESTS)


def read_batch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk get/update/delete requests submitted against the store export."""
    return read_table(spark, folder, "batch_requests", S.BATCH_REQUESTS)


def read_import_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of uploaded JSON files, one note body per line."""
    return read_table(spark, folder, "import_bodies", S.IMPORT_BODIES)
