"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A document's 64-bit fingerprint holds, for each bit, the majority over the
hashes of its word shingles. Fingerprints link when they differ in at most
``max_bits`` (3) bits.

Finding the links. The 64 bits form a ring of four 16-bit segments. If two
fingerprints differ in at most 3 bits, some segment starts a chain whose
cumulative differences stay within the proportional budget 3/4 per segment:
none in the first segment, at most one over the first two, at most two over
the first three. A pair that can pass therefore agrees in one segment and in
one half of the next, which makes 24-bit keys to look up by; the rest of the
chain condition prunes the pairs found before the full comparison.

Large groups. Copies share a fingerprint and are one row here. A key that many
near copies share is cut into blocks, compared block against block in separate
tasks, and each comparison returns a spanning forest, never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jotbook.llm.components import connected_components
from jotbook.llm.shared import comparable, in_cells, run_pairs, unite, whole_runs
from jotbook.session import materialize

SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16
MAX_BITS = 3
BLOCK_ROWS = 4096
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of UTF-8 ``text``: A-Z lower-cased, words parted by ASCII blanks,
    shingles with repeats, XXH64; 0 for a text without words."""
    words = text.lower().split()  # bytes: both touch ASCII only
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, _SHINGLES_AT_ONCE):
        stop = min(last, start + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(b" ".join(words[i:i + shingle_words]), SEED) for i in range(start, stop)],
                          np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """One row per document: ``id`` and ``simhash`` (the 64 bits as a signed bigint).

    A null text counts as empty. Other columns are ignored.
    """
    def scan(batches):
        for batch in batches:
            values = [fingerprint(x or b"", shingle_words) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "simhash"])

    chosen = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return chosen.mapInArrow(scan, "id bigint, simhash bigint")


def _chain_keys(simhash):
    """The 24-bit keys of a fingerprint: each segment with either half of the next one."""
    keys = []
    for i in range(SEGMENTS):
        following = (i + 1) % SEGMENTS
        segment = F.shiftrightunsigned(simhash, i * SEGMENT_BITS).bitwiseAND(F.lit(0xFFFF))
        for half in (0, 1):
            bits = F.shiftrightunsigned(simhash, following * SEGMENT_BITS + 8 * half).bitwiseAND(F.lit(0xFF))
            keys.append(F.lit((2 * i + half) << 24) + F.shiftleft(segment, 8) + bits)
    return F.array(*keys)


def in_budget(difference: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Whether the ring of segments has a chain of every length, from one start,
    whose differing bits stay within ``length * max_bits / SEGMENTS``."""
    apart = [np.bitwise_count((difference >> np.uint64(i * SEGMENT_BITS)) & np.uint64(0xFFFF)).astype(np.int16)
             for i in range(SEGMENTS)]
    passed = np.zeros(len(difference), bool)
    for start in range(SEGMENTS):
        total, holds = np.zeros(len(difference), np.int16), np.ones(len(difference), bool)
        for length in range(1, SEGMENTS + 1):
            total = total + apart[(start + length - 1) % SEGMENTS]
            holds &= total * SEGMENTS <= length * max_bits
        passed |= holds
    return passed


def _forest(batches, max_bits: int):
    """Links that connect what each run of one cell connects."""
    for table in whole_runs(batches, "cell"):
        node, bits = table["node"].to_numpy(), table["simhash"].to_numpy().view(np.uint64)
        root = np.arange(len(node))
        for i, j in run_pairs(table["cell"].to_numpy()):
            new = (root[i] != root[j]) & comparable(table, i, j)
            i, j = i[new], j[new]
            difference = bits[i] ^ bits[j]
            near = in_budget(difference, max_bits)
            i, j, difference = i[near], j[near], difference[near]
            near = np.bitwise_count(difference) <= max_bits
            root = unite(root, i[near], j[near])
        linked = np.flatnonzero(root != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])


def links(nodes: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between ``nodes`` (``node``, distinct ``simhash``) that connect all
    fingerprints within ``max_bits`` differing bits, and no others."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits")
    keyed = nodes.select("node", "simhash", F.explode(_chain_keys(F.col("simhash"))).alias("key"))
    return in_cells(keyed, block_rows).mapInArrow(lambda batches: _forest(batches, max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of the group. Null and empty texts
    share fingerprint zero and are linked like any others. Repeated rows give
    repeated results. A row without an id takes part in no group's smallest id;
    its component_id is null if its group has no id at all.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = prints.groupBy("simhash").agg(F.min("id").alias("node"))
    groups = connected_components(links(nodes.where("node is not null"), max_bits))
    of_print = nodes.join(groups, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of_print, "simhash").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the near copies: the document with the smallest id of each
    group stays. Rows that repeat an id stay or go together; rows without an id stay."""
    copies = materialize(near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
                         .where("doc_id > component_id").select(F.col("doc_id").alias(id_col)), "near-copies")
    return docs.join(copies, id_col, "left_anti")
