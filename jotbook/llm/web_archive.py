"""Web pages in WARC records, packed in ZIP archives that are read by range.

An archive is a ZIP file whose members are stored, not compressed: the WARC
data (``archive/data.warc.gz``, each record compressed by itself) and an index
of it (``indexes/index.cdxj``). A reader needs the end of the file for the list
of members, the index, and then any range of records; nothing is extracted.

Archives lie in a folder that all executors see: a local path or any address
that pyarrow's file systems open. Each task writes files of its own and only
those of finished tasks are listed, so a repeated task leaves no wrong rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jotbook.session import materialize

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
MOST_TASKS = 20_000  # beyond that, a task reads several ranges
_READ_BYTES = 1 << 16


def _open(path: str, to_write: bool = False):
    if re.match(r"(file:)?/", path):
        system, path = fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    else:
        system, path = fs.FileSystem.from_uri(path)
    if not to_write:
        return system.open_input_file(path)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


class StoredMembers:
    """The members of a ZIP file, by its central directory (ZIP64 included).

    ``file`` needs ``size()`` and ``read_at(count, position)``.
    """

    def __init__(self, file):
        self.file = file
        size = file.size()
        start = max(0, size - (22 + 0xFFFF))  # the end record and the longest comment
        tail = file.read_at(size - start, start)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError("not a ZIP file: it has no end of central directory")
        length, begin = struct.unpack_from("<II", tail, at + 12)
        if start + at >= 20:
            mark, _, record, _ = struct.unpack("<4sIQI", file.read_at(20, start + at - 20))
            if mark == b"PK\x06\x07":
                length, begin = struct.unpack_from("<QQ", file.read_at(56, record), 40)
        self.members = dict(self._entries(file.read_at(length, begin)))

    @staticmethod
    def _entries(directory: bytes) -> Iterator[tuple[str, tuple[int, int, int]]]:
        """Name, and method, size and position of the local header, of every member."""
        at = 0
        while directory[at:at + 4] == b"PK\x01\x02":
            flags, method = struct.unpack_from("<HH", directory, at + 8)
            packed, size, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            title = directory[at + 46:at + 46 + name]
            more, at = directory[at + 46 + name:at + 46 + name + extra], at + 46 + name + extra + comment
            while len(more) >= 4:
                kind, length = struct.unpack_from("<HH", more)
                if kind == 1:  # the values that do not fit into 32 bits, in this order
                    wide = iter(struct.unpack_from(f"<{length // 8}Q", more, 4))
                    size = next(wide) if size == 0xFFFFFFFF else size
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    header = next(wide) if header == 0xFFFFFFFF else header
                more = more[4 + length:]
            yield title.decode("utf-8" if flags & 0x800 else "cp437"), (method, packed, header)

    def span(self, name: str) -> tuple[int, int]:
        """Where a stored member's bytes begin and end in the file."""
        method, size, header = self.members[name]
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        name_length, extra_length = struct.unpack("<HH", self.file.read_at(4, header + 26))
        begin = header + 30 + name_length + extra_length
        return begin, begin + size


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit with the headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _pack(rows, path: str, date: str, archive_bytes: int) -> tuple[int, bool]:
    """Write records to one archive until it is full or the rows end; returns how
    many, and whether there may be more."""
    index, at, count = [], 0, 0
    with _open(path, to_write=True) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(DATA, "w", force_zip64=True) as data:
            for page, url, payload, refers_to in rows:
                record = gzip.compress(_record(page, url, payload, refers_to, date), 6, mtime=0)
                data.write(record)
                index.append(json.dumps({"page": page, "url": url, "offset": at, "length": len(record)}))
                at, count = at + len(record), count + 1
                if at >= archive_bytes:
                    break
        archive.writestr(INDEX, "".join(f"{line}\n" for line in index))
    return count, at >= archive_bytes


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every page and return the archives: ``path``, ``records``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is a response and the others revisit it. Null payloads count as
    empty. Pages without an id are responses, as are repeated rows of that
    largest id.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    digests = materialize(rows.select("page", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
                          .where((F.col("size") >= least_bytes) & F.col("page").isNotNull()), "payloads")
    first = (digests.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    revisits = (digests.join(first, "digest").where("page < refers_to").select("page", "refers_to", "digest"))
    # A repeated id may name different payloads, so the digest is part of the key.
    told = (rows.withColumn("digest", F.sha1("payload")).join(revisits.distinct(), ["page", "digest"], "left")
            .select("page", "url", "payload", "refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        more = True
        while more:
            path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
            count, more = _pack(rows, path, date, archive_bytes)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return materialize(told.mapInArrow(write, "path string, records bigint"), "archives")


def _ranges(path: str, range_bytes: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of whole records, by the index; without one, all records at once."""
    with _open(path) as file:
        archive = StoredMembers(file)
        begin, end = archive.span(DATA)
        start = begin
        if INDEX in archive.members:
            first, last = archive.span(INDEX)
            for line in file.read_at(last - first, first).splitlines():
                entry = json.loads(line)
                after = begin + entry["offset"] + entry["length"]
                if after - start >= range_bytes:
                    yield path, start, after
                    start = after
        if start < end:
            yield path, start, end


def _records(file, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records between two positions."""
    unpack, parts, waiting = zlib.decompressobj(31), [], b""
    while waiting or start < end:
        if not waiting:
            waiting = file.read_at(min(_READ_BYTES, end - start), start)
            start += len(waiting)
        parts.append(unpack.decompress(waiting))
        waiting = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the last record is cut off")


def parse_record(record: bytes) -> dict:
    """Page, type, payload (of a response), its size and digest, and what it refers to."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    page, other = (re.search(r"<urn:page:(-?\d*)>", fields.get(k, "<urn:page:>"))[1]
                   for k in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"record of page {page}: the payload does not match its digest")
    return {"page_id": int(page) if page else None, "record_type": fields["WARC-Type"],
            "refers_to": int(other) if other else None, "payload_bytes": size, "payload_digest": digest,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def read_archives(archives: DataFrame, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each record of the archives at ``path``: ``page_id``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (base32
    SHA-1; of a revisit, those of the payload that it refers to) and ``payload``.

    Ranges of records are read by many tasks. A payload that does not match its
    digest is an error.
    """
    def list_ranges(batches):
        for batch in batches:
            found = [x for path in batch["path"].to_pylist() for x in _ranges(path, range_bytes)]
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "begin", "end"), x)) for x in found], schema=pa.schema(
                [("path", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))

    kinds = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for path, begin, end in zip(*(column.to_pylist() for column in batch.columns)):
                with _open(path) as file:
                    rows, held = [], 0
                    for record in _records(file, begin, end):
                        rows.append(parse_record(record))
                        held += len(record)
                        if not with_payload:
                            rows[-1]["payload"] = None
                        if held >= range_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    ranges = materialize(archives.select("path").mapInArrow(list_ranges, "path string, begin bigint, end bigint"), "ranges")
    # A number of partitions keeps adaptive execution from merging them: the table of ranges is small, their records are not.
    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS))).mapInArrow(
        read, "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
              "payload binary")
