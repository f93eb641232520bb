"""A trie of conversations: what many of them have in common from their first turn on.

A node is a distinct sequence of first turns, known by a digest of 128 bits. Digests
and counts of nodes come from ordinary grouping. Sums over subtrees are worked out in
shards, each a few hundred thousand turns of whole conversations: a minimal perfect
hash gives every distinct prefix of a shard a slot in flat arrays, and values move from each
slot to its parent's, deepest first. A node's own value is put in where the smallest
conversation that holds it lies, so it is in one shard only, and the sums of
all shards add up to those of the whole trie, however many conversations share a prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jotbook.llm.shared import whole_runs
from jotbook.operators.ordered import global_rank
from jotbook.session import materialize

SHARD_TURNS = 500_000
# A longer conversation is cut into parts of so many turns, which may lie in different shards.
PART_TURNS = 100_000
# Ids that end at one node are joined as text in ranges of so many numbers.
IDS_AT_ONCE = 10_000
NODE = ["p1", "p2"]
PARENT = ["q1", "q2"]


class Slots:
    """Numbers 0 to n - 1 for n distinct digests: a minimal perfect hash.

    On each level, the digests left are thrown at twice as many places, and those alone
    at a place stay there. A slot keeps its digest, so that a strange one is told apart.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = np.zeros((2, len(first)), np.int64)
        left, taken = np.arange(len(first)), 0
        while len(left):
            place = self._place(first[left], second[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            number = np.cumsum(alone) - 1 + taken
            self.levels.append((alone, number))
            stays = alone[place]
            self.held[:, number[place[stays]]] = first[left[stays]], second[left[stays]]
            taken += int(stays.sum())
            left = left[~stays]

    @staticmethod
    def _place(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (first.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = ((mixed ^ (mixed >> np.uint64(31))) + second.view(np.uint64)) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that have none."""
        slot, left = np.full(len(first), -1), np.arange(len(first))
        for level, (alone, number) in enumerate(self.levels):
            place = self._place(first[left], second[left], level, len(alone))
            stays = alone[place]
            slot[left[stays]] = number[place[stays]]
            left = left[~stays]
        known = np.flatnonzero(slot >= 0)
        strange = (self.held[0, slot[known]] != first[known]) | (self.held[1, slot[known]] != second[known])
        slot[known[strange]] = -1
        return slot


def _add_up(batches: Iterable[pa.RecordBatch], values: list[str]) -> Iterator[pa.RecordBatch]:
    """For turns with values, sorted by ``cell``: the sums over the subtree of each distinct prefix of a shard."""
    for shard in whole_runs(batches, "cell", SHARD_TURNS):
        p1, p2, q1, q2, depth, top, carried = (shard[name].to_numpy() for name in (*NODE, *PARENT, "depth", "top", "carried"))
        order = np.lexsort((carried, p2, p1))
        new = np.r_[True, (np.diff(p1[order]) != 0) | (np.diff(p2[order]) != 0)]
        each = order[new]
        slots = Slots(p1[each], p2[each])
        slot, n = slots.find(p1, p2), len(each)
        sums = [np.zeros(n, np.int64) for _ in values]
        for name, total in zip(values, sums):
            np.add.at(total, slot, shard[name].to_numpy())
        parent, level = np.empty(n, np.int64), np.empty(n, np.int64)
        parent[slot[each]] = np.where(top[each], -1, slots.find(q1[each], q2[each]))
        level[slot[each]] = depth[each]
        deepest = np.argsort(-level, kind="stable")
        for here in np.split(deepest, np.flatnonzero(np.diff(level[deepest])) + 1):
            here = here[parent[here] >= 0]
            for total in sums:
                np.add.at(total, parent[here], total[here])
        yield pa.RecordBatch.from_arrays([*map(pa.array, (*slots.held, *sums))], [*NODE, *values])


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's texts, which come in order and are never held together."""
    node, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        for p1, p2, text in zip(*(batch[name].to_pylist() for name in (*NODE, "text"))):
            if node == (p1, p2):
                running.update(b",")
            else:
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (p1, p2), hashlib.sha256()
            running.update(text.encode())
        yield _ended(done)
    if node:
        yield _ended([(*node, running.hexdigest())])


def _ended(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = pa.int64(), pa.int64(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                                      [*NODE, "ends_sha256"])


def number_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns numbered from 1, with digests in place of what was said.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; returns ``conv_id``, ``depth``, the digests
    ``c1`` and ``c2`` of role and text, and ``n_bytes`` of the text. Turns without a
    number come first, equal numbers are ordered by role and text, and repeated rows stay.
    A null role or text counts as empty. Rows without a ``conv_id`` belong to no conversation.
    """
    said = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranked = global_rank(said, ["conv_id", "turn", "role", "text"], "rank").select(
        "conv_id", "rank", F.xxhash64("role", "text").alias("c1"), F.xxhash64("text", F.lit(1), "role").alias("c2"),
        F.octet_length("text").cast("bigint").alias("n_bytes"))
    first = ranked.groupBy("conv_id").agg(F.min("rank").alias("first"))
    return ranked.join(first, "conv_id").select("conv_id", (F.col("rank") - F.col("first") + 1).alias("depth"),
                                                "c1", "c2", "n_bytes")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each first ``depth`` turns of each conversation, none included: its
    digest, that of its parent, and whether the conversation ends there.

    A prefix's digest is the exclusive or of its turns' digests, which hold their place. So
    the parts of a long conversation can be digested apart.
    """
    zero = F.lit(0).cast("bigint")
    begun = conversations.select("conv_id").distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("h1"), zero.alias("h2"), zero.alias("n_bytes"))
    rows = turns.select("conv_id", "depth", F.xxhash64("depth", "c1", "c2").alias("h1"),
                        F.xxhash64("c2", "depth", "c1").alias("h2"), "n_bytes").unionByName(begun)
    rows = rows.withColumn("part", F.floor(F.col("depth") / PART_TURNS))
    parts = Window.partitionBy("conv_id").orderBy("part")
    before = (rows.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"),
                                                  F.max("depth").alias("last"))
              .select("conv_id", "part", *(F.coalesce(F.bit_xor(name).over(parts.rowsBetween(
                  Window.unboundedPreceding, -1)), zero).alias(f"before_{name}") for name in ("h1", "h2")),
                      F.max("last").over(Window.partitionBy("conv_id")).alias("last")))
    inside = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def digest(name: str) -> Column:
        return F.bit_xor(name).over(inside).bitwiseXOR(F.col(f"before_{name}"))

    found = rows.join(before, ["conv_id", "part"]).withColumns({"p1": digest("h1"), "p2": digest("h2")})
    return found.select("conv_id", "part", "depth", *NODE, F.col("p1").bitwiseXOR(F.col("h1")).alias("q1"),
                        F.col("p2").bitwiseXOR(F.col("h2")).alias("q2"), "n_bytes", (F.col("depth") == F.col("last")).alias("ends"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of all conversations.

    ``turns`` is as ``number_turns`` returns it: no number is missing or twice in a conversation.
    ``conversations`` names all conversations by ``conv_id``, also those without turns (default: those of ``turns``).

    Returns the smallest conversation that holds the node (``conv_id``), its ``depth`` (0: the root), its
    parent's ``conv_id``, the numbers of conversations that begin with it, of its children and
    of the childless nodes below it or itself, ``saved_tokens`` (the bytes of text that sharing
    saves in its subtree), and ``ends_sha256`` (of the ids that end there, in order, joined by commas).
    No conversations give no rows. Other columns do not matter.
    """
    zero = F.lit(0).cast("bigint")
    prefixes = materialize(_prefixes(turns, turns if conversations is None else conversations), "prefixes")
    nodes = materialize(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("q1").alias("q1"), F.max("q2").alias("q2"),
        F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"), F.count_if("ends").alias("n_ends")), "nodes")

    # Values lie where a node's smallest conversation does. The first turn of a part has no parent there;
    # what a part and those after it sum up to is carried to the end of the part before.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
                       (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("n_leaves"))
    values = ["n_leaves", "saved_tokens"]
    valued = (prefixes.join(own, ["conv_id", "depth"], "left")
              .select("conv_id", "part", "depth", *NODE, *PARENT, *(F.coalesce(name, zero).alias(name) for name in values)))
    later = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, 0)
    carried = (valued.where("part > 0").groupBy("conv_id", "part")
               .agg(F.min_by(F.struct("depth", *PARENT), "depth").alias("top"), *(F.sum(name).alias(name) for name in values))
               .select("conv_id", (F.col("part") - 1).alias("part"), (F.col("top.depth") - 1).alias("depth"),
                       F.col("top.q1").alias("p1"), F.col("top.q2").alias("p2"), zero.alias("q1"), zero.alias("q2"),
                       *(F.sum(name).over(later).alias(name) for name in values)))
    cells = (valued.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
             .withColumns({"cell": F.xxhash64("conv_id", "part"), "top": F.col("depth") % PART_TURNS == 0})
             .drop("conv_id", "part").repartition("cell").sortWithinPartitions("cell"))
    sums = cells.mapInArrow(lambda batches: _add_up(batches, values),
                            "p1 bigint, p2 bigint, n_leaves bigint, saved_tokens bigint")
    children = nodes.where("depth > 0").select(F.col("q1").alias("p1"), F.col("q2").alias("p2"), zero.alias("n_leaves"),
                                               zero.alias("saved_tokens"), F.lit(1).cast("bigint").alias("n_children"))
    totals = (sums.withColumn("n_children", zero).unionByName(children).groupBy(*NODE)
              .agg(*(F.sum(name).alias(name) for name in (*values, "n_children"))))

    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda one: one.cast("string"))
    ended = (prefixes.where("ends").groupBy(*NODE, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("range"))
             .agg(F.array_join(ids, ",").alias("text")).repartition(*NODE).sortWithinPartitions(*NODE, "range")
             .mapInArrow(_digest_ends, "p1 bigint, p2 bigint, ends_sha256 string"))
    parents = nodes.select(F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, NODE).join(ended, NODE, "left")
            .withColumns({name: F.when(F.col("depth") > 0, F.col(name)) for name in PARENT}).join(parents, PARENT, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *values,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
