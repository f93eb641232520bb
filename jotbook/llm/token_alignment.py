"""Align the tokens that two tokenizers make of the same texts.

The first is a byte-level BPE tokenizer (a JSON file), the second a piece
tokenizer with byte fallback (a SentencePiece model), which puts a space before
each text. Both then cover the same bytes, so every token of one overlaps
tokens of the other. For each token start, an as-of merge finds the other
side's token that covers it; both directions together give all overlaps. Where
tokens of both sides end, a group ends.

No token of either side reaches across a space that follows another character,
so texts are cut there, and each distinct piece of a block of texts is encoded
and merged once. A block is a few million characters of text. Its pairs of token
ids are numbered, and the totals of the whole corpus come back to the block,
where its documents wait with the numbers of their pairs.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from jotbook.llm.bpe import PATTERN, read_ranks
from jotbook.llm.shared import ROWS_PER_BATCH
from jotbook.session import materialize

BLOCK_CHARS = 12_000_000
_PIECES_AT_ONCE = 50_000
# A space after another character; one at the very end stays with its piece.
_CUT = re.compile(r"(?s)(?<=\S) (?=.)")
_MARKS = ",|;\n"
# A pair of ids is one number: the first times PAIR plus the second.
PAIR = 1 << 32


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (byte for byte in range(256) if byte not in own)
    return {chr(byte): byte for byte in own} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Pieces(NamedTuple):
    """What is known of each piece. ``whole`` tells whether both sides cover its
    bytes; if not, it has no tokens. ``links`` holds the codes of all pieces' links in turn."""
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    whole: np.ndarray
    groups: np.ndarray
    links: np.ndarray


class Aligner:
    """Both tokenizers, by their files' contents."""

    def __init__(self, bpe_json: bytes, piece_model: bytes):
        described = json.loads(bpe_json)
        to_byte = byte_characters()
        special = {token["id"] for token in described["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, token)): number
                 for token, number in described["model"]["vocab"].items() if number not in special}
        # Without special tokens, their strings in a text are ordinary text.
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("the piece model has pieces that reach across a space")
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode()
                        for k, name in enumerate(names)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)
        self.most = max(len(self.a_sizes), len(self.b_sizes))
        self.written = np.array([f"{k}{mark}" for mark in _MARKS for k in range(self.most)], object)

    def align(self, pieces: list[str]) -> Pieces:
        """Encode and merge pieces, each with a space before it."""
        parts = [self._align(pieces[k:k + _PIECES_AT_ONCE]) for k in range(0, max(1, len(pieces)), _PIECES_AT_ONCE)]
        return Pieces(*map(np.concatenate, zip(*parts)))

    def _align(self, pieces: list[str]) -> Pieces:
        spaced = [f" {piece}" for piece in pieces]
        ids_a = [self.a.encode_ordinary(text) for text in spaced]
        ids_b = self.b.encode(pieces, num_threads=1) if pieces else []
        whole = np.array([b"".join(map(self.b_bytes.__getitem__, ids)) == text.encode()
                          for ids, text in zip(ids_b, spaced)], bool)
        for k in np.flatnonzero(~whole):
            ids_a[k], ids_b[k] = [], []
        a, b = self._tokens(ids_a, self.a_sizes), self._tokens(ids_b, self.b_sizes)
        # The token that covers each start of the other side; equal starts count once.
        onto_b = pd.merge_asof(a, b, on="start", by="piece", suffixes=("_a", "_b"))
        onto_a = pd.merge_asof(b, a.assign(a_start=a["start"]), on="start", by="piece", suffixes=("_b", "_a"))
        links = pd.concat([onto_b, onto_a[onto_a["a_start"] < onto_a["start"]]]).sort_values("piece", kind="stable")
        last_a, last_b = np.isin(a["end"], b["end"]), np.isin(b["end"], a["end"])
        groups = np.full(len(pieces), "", object)
        groups[whole] = self._write(a, b, last_a, last_b)
        count = functools.partial(np.bincount, minlength=len(pieces))
        return Pieces(count(a["piece"]), count(b["piece"]), count(a["piece"][last_a]), count(links["piece"]), whole,
                      groups, self.code(links["id_a"].to_numpy(np.int64), links["id_b"].to_numpy(np.int64)))

    @staticmethod
    def _tokens(ids: list[list[int]], sizes: np.ndarray) -> pd.DataFrame:
        """One row per token: its piece, its id, and its place in the bytes of all pieces."""
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
        end = np.cumsum(sizes[flat])
        return pd.DataFrame({"piece": np.repeat(np.arange(len(ids)), counts), "id": flat, "start": end - sizes[flat],
                             "end": end})

    def _write(self, a: pd.DataFrame, b: pd.DataFrame, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """The groups of each piece that has tokens, such as ``5,7|3;8|4``."""
        def numbered(last: np.ndarray) -> np.ndarray:
            return np.cumsum(last) - last

        closes = b["piece"].to_numpy()[last_b]
        ends_piece = np.r_[closes[1:] != closes[:-1], True][:len(closes)]
        mark_b = np.zeros(len(b), np.int64)
        mark_b[last_b] = np.where(ends_piece, _MARKS.index("\n"), _MARKS.index(";"))
        order = np.argsort(np.r_[numbered(last_a) * 2, numbered(last_b) * 2 + 1], kind="stable")
        places = np.r_[a["id"] + last_a * _MARKS.index("|") * self.most, b["id"] + mark_b * self.most][order]
        return "".join(self.written[places].tolist()).split("\n")[:-1]

    def code(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A pair of ids as one number."""
        return a * PAIR + b


@functools.lru_cache(maxsize=2)
def aligner(bpe_json: bytes, piece_model: bytes) -> Aligner:
    """The tokenizers of two files' contents, built once in each worker."""
    return Aligner(bpe_json, piece_model)


def _blocks(batches: Iterable[pa.RecordBatch], both: Aligner, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Gather documents until a block is full, and align it."""
    docs: list = []
    texts: list[np.ndarray] = []
    number: dict[str, int] = {}
    held = 0
    for batch in batches:
        for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            docs.append(doc)
            texts.append(np.array([number.setdefault(piece, len(number)) for piece in _CUT.split(text)] if text else [],
                                  np.int64))
            held += len(text)
            if held >= BLOCK_CHARS:
                yield from _align_block(both, docs, texts, list(number), schema)
                docs, texts, number, held = [], [], {}, 0
    if docs:
        yield from _align_block(both, docs, texts, list(number), schema)


def _align_block(both: Aligner, docs: list, texts: list[np.ndarray], pieces: list[str],
                 schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row with the block's pairs of ids and their counts, and one for each document."""
    block = uuid.uuid4().hex
    known = both.align(pieces)
    codes, numbers = np.unique(known.links, return_inverse=True)
    begin = np.cumsum(known.n_links) - known.n_links
    totals = np.zeros(len(codes), np.int64)
    rows = []
    for doc, text in zip(docs, texts):
        row = {"block": block, "is_doc": True, "id": doc, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0,
               "groups_sha256": "", "pairs": [], "times": []}
        if len(text) and known.whole[text].all():
            size = known.n_links[text]
            links = np.repeat(begin[text] - np.cumsum(size) + size, size) + np.arange(size.sum())
            pairs, times = np.unique(numbers[links], return_counts=True)
            totals[pairs] += times
            row |= {name: int(getattr(known, name)[text].sum()) for name in ("n_a", "n_b", "n_groups", "n_links")}
            row |= {"groups_sha256": hashlib.sha256(";".join(known.groups[text]).encode()).hexdigest(),
                    "pairs": pairs, "times": times}
        rows.append(row)
        if len(rows) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist([*rows, {"block": block, "is_doc": False, "pairs": codes, "times": totals}], schema)


def _add_up(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """For rows sorted by block, with each block's totals first: the sums of every document."""
    totals = best = np.zeros(0, np.int64)
    for batch in batches:
        docs, n_best, count_sum = [], [], []
        for k, is_doc in enumerate(batch["is_doc"].to_pylist()):
            pairs, times = (batch[name][k].values.to_numpy() for name in ("pairs", "times"))
            if is_doc:
                docs.append(k)
                n_best.append(int(times[best[pairs]].sum()))
                count_sum.append(int(times @ totals[pairs]))
            else:
                totals, best = np.abs(times), times < 0
        sums = {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
        chosen = batch.take(pa.array(docs, pa.int64()))
        yield pa.RecordBatch.from_arrays([sums[name] if name in sums else chosen[name] for name in schema.names],
                                         schema=schema)


def align_tokens(docs: DataFrame, bpe_json: str, piece_model: str, key: str = "doc_id") -> DataFrame:
    """How the tokens of two tokenizers meet in every text of ``docs``.

    ``bpe_json`` and ``piece_model`` are the tokenizers' files. Returns per
    document ``key``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links
    (pairs of tokens that share a byte), ``groups_sha256`` (of the groups' ids, such
    as ``5,7|3;8|4``), and how common its links are: a pair of ids counts as often as
    links of all documents hold it. ``n_best`` links have a pair that no other of the same
    second id exceeds, and ``count_sum`` adds up the counts of all links.

    A text that is null or empty, or whose bytes the piece tokenizer does not keep, has no
    tokens: zeros and an empty digest. Repeated rows each count; a key may be
    null; other columns of ``docs`` do not matter. An empty table gives no rows.
    """
    files = docs.sparkSession.sparkContext.broadcast((read_ranks(bpe_json), read_ranks(piece_model)))
    kind = docs.schema[key].dataType
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = StructType([StructField("id", kind), *(StructField(name, LongType()) for name in counts),
                          StructField("groups_sha256", StringType())])
    blocked = StructType([StructField("block", StringType()), StructField("is_doc", BooleanType()), *aligned,
                          StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(LongType()))])
    summed = StructType([*aligned, StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def encode(batches):
        return _blocks(batches, aligner(*files.value), to_arrow_schema(blocked))

    def add_up(batches):
        return _add_up(batches, to_arrow_schema(summed))

    # The ids of the blocks are random, so what is written once is all that is used.
    blocks = materialize(docs.select(F.col(key).alias("id"), "text").mapInArrow(encode, blocked), "aligned-blocks")
    pairs = (blocks.where("not is_doc")
             .select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair"))
             .select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times")))
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair") % PAIR)
    totals = totals.join(totals.groupBy("b").agg(F.max("total").alias("most")), "b")
    # A total below zero marks a pair that none of the same second id exceeds.
    marked = totals.select("pair", F.when(F.col("total") == F.col("most"), -F.col("total"))
                           .otherwise(F.col("total")).alias("total"))
    back = (pairs.join(marked, "pair").groupBy("block")
            .agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("found"))
            .select("block", F.lit(False).alias("is_doc"), F.array().cast("array<bigint>").alias("pairs"),
                    F.col("found.total").alias("times")))
    return (blocks.where("is_doc").unionByName(back, allowMissingColumns=True).repartition("block")
            .sortWithinPartitions("block", "is_doc").mapInArrow(add_up, summed).withColumnRenamed("id", key))
