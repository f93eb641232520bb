"""Schemas of the tables the package reads and writes, and the service's
response values.

Every job reads its inputs with these explicit schemas, so a changed file
fails loudly instead of being silently re-typed.
"""

from pyspark.sql import types as T

PAYLOAD_FIELDS = ("title", "tags", "body")

TAGS_TYPE = T.ArrayType(T.StringType())

NOTES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("tags", TAGS_TYPE),
    T.StructField("body", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("edited_at", T.TimestampNTZType()),
])

NOTE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("assigned_id", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("remote_addr", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

BATCH_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

IMPORT_BODIES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# A typed API command: op is create, list, get, update or delete.
COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("tags", TAGS_TYPE),
    T.StructField("body", T.StringType()),
])

OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("note_id", T.StringType()),
])

NOTE_COLUMNS = [f.name for f in NOTES.fields]
COMMAND_COLUMNS = [f.name for f in COMMANDS.fields]

# Response values of the note service, by (op, hit): code, status, message.
# The messages are part of the API (clients match on them), so they stay in
# the service's language, Indonesian.
RESPONSES = {
    ("create", True): (201, "success", "Catatan berhasil ditambahkan"),
    ("create", False): (500, "fail", "Catatan gagal ditambahkan"),
    ("list", True): (200, "success", None),
    ("get", True): (200, "success", None),
    ("get", False): (404, "fail", "Catatan tidak ditemukan"),
    ("update", True): (200, "success", "Catatan berhasil diperbarui"),
    ("update", False): (404, "fail", "Gagal memperbarui catatan. Id tidak ditemukan"),
    ("delete", True): (200, "success", "Catatan berhasil dihapus"),
    ("delete", False): (404, "fail", "Catatan gagal dihapus. Id tidak ditemukan"),
}

# Response to a request that cannot be applied at all (bad op, id or body).
REJECTED = (400, "fail", None)

KEYED_OPS = ("get", "update", "delete")
WRITE_OPS = ("create", "update")
