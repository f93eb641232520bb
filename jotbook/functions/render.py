"""Render notes and responses as the service's JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jotbook.functions.times import iso

_JSON_OPTIONS = {"ignoreNullFields": "true"}


def note_object(title: Column, tags: Column, body: Column, note_id: Column,
                created_at: Column, edited_at: Column) -> Column:
    """The note as a struct with the service's keys in order.

    ``createAt`` and ``updateAt`` both hold the creation time (the service
    writes ``updateAt`` once at create); ``updatedAt`` holds the edit time and
    exists only on edited notes.
    """
    created = iso(created_at)
    return F.struct(
        title.alias("title"), tags.alias("tags"), body.alias("body"),
        note_id.alias("id"), created.alias("createAt"), created.alias("updateAt"),
        iso(edited_at).alias("updatedAt"))


def to_compact_json(obj: Column) -> Column:
    """Compact JSON text; keys with NULL values are omitted."""
    return F.to_json(obj, _JSON_OPTIONS)


def note_line(df) -> Column:
    """One JSON line for a notes-shaped row."""
    return to_compact_json(note_object(F.col("title"), F.col("tags"), F.col("body"),
                                       F.col("id"), F.col("created_at"), F.col("edited_at")))
