"""Readers for the note tables, always with explicit schemas."""

from jotbook.sources.tables import (
    read_batch_requests,
    read_import_bodies,
    read_note_requests,
    read_notes,
    read_table,
)

__all__ = ["read_table", "read_notes", "read_note_requests",
           "read_batch_requests", "read_import_bodies"]
