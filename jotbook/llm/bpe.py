"""Byte-level BPE encoding and decoding with the tiktoken library.

The vocabulary is a local file of ranks: one line per token, the token's bytes
in base64 and its rank. Long texts are cut where no match of the split pattern
can reach across, so that the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

# How texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match holds a letter and then another kind of character, a digit and then
# another kind, or a blank after a non-blank. Only ASCII neighbours are used.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])|(?<=[A-Za-z])(?=[!-@\[-`{-~])|(?<=[0-9])(?=[!-/:-~])")
PIECE_CHARS = 50_000
MAX_VOCABULARY_BYTES = 64 << 20


def read_ranks(path: str) -> bytes:
    """The rank file's content. It is sent to every worker, so its size is checked."""
    with open(path, "rb") as file:
        content = file.read(MAX_VOCABULARY_BYTES + 1)
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has over {MAX_VOCABULARY_BYTES} bytes; that is no vocabulary")
    return content


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once in each worker."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """``text`` in pieces of ``size`` characters or a little more, cut at safe boundaries."""
    cut, found = 0, []
    while len(text) - cut > size:
        boundary = _BOUNDARY.search(text, cut + size)
        if not boundary:
            break
        found.append(text[cut:boundary.start()])
        cut = boundary.start()
    return [*found, text[cut:]]


def encode_text(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of one text; strings of special tokens are ordinary text."""
    ids = [np.array(encoder.encode_ordinary(piece), np.int32) for piece in pieces(text)]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, and ``ids``, the text's
    tokens. A null text counts as empty and has none. Other columns are ignored."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def scan(batches):
        encoder = encoding(ranks.value)
        for batch in batches:
            found = [encode_text(encoder, text or "") for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, np.int32)]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(scan, StructType([chosen.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ids stand for. They are
    bytes because single tokens may end inside a character; null ids give null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def scan(batches):
        decoder = encoding(ranks.value)
        for batch in batches:
            texts = [None if ids is None else decoder.decode_bytes(ids) for ids in batch[ids_col].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(scan, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
