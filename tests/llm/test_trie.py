"""The prefix trie against a plain trie of nested sequences."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from jotbook.llm import prefix_trie as trie


def plain(conversations):
    """Node rows from {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, convs in members.items())


def rows(found):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in found.collect())


def test_trie_of_random_conversations(spark, monkeypatch):
    rng = random.Random(3)
    said = {conv: [(rng.choice("ua"), rng.choice(["", "é", "yes"])) for _ in range(rng.randrange(1, 9))] for conv in range(0, 900, 3)}
    said |= {conv: said[3] for conv in range(9_000, 31_000, 500)}
    said |= {40_000: [("u", str(k % 7)) for k in range(60)], 40_001: [("u", str(k % 7)) for k in range(45)] + [("a", "x")]}
    given = [(conv, turn * 2, role or None, text or None, 9) for conv, turns in said.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(given)
    given.append((None, 1, "u", "lost", 9))
    numbered = trie.number_turns(spark.createDataFrame(given, "conv_id bigint, turn bigint, role string, text string, depth int"))
    names = spark.createDataFrame([(conv,) for conv in (*said, 50_000)] * 2, "conv_id bigint")
    want = plain(said | {50_000: []})
    for part in (7, 100_000):
        monkeypatch.setattr(trie, "PART_TURNS", part)
        assert rows(trie.prefix_trie(numbered, names)) == want


def test_turns_in_order(spark):
    given = [(1, 5, "u", "b"), (1, None, "u", "z"), (1, 5, "a", "c"), (1, 5, "a", "c"), (2, 0, None, None)]
    turns = trie.number_turns(spark.createDataFrame(given, "conv_id bigint, turn bigint, role string, text string"))
    assert rows(trie.prefix_trie(turns)) == plain({1: [("u", "z"), ("a", "c"), ("a", "c"), ("u", "b")], 2: [("", "")]})
    assert trie.prefix_trie(turns.where("false")).count() == 0


def test_slots_are_a_minimal_perfect_hash():
    rng = np.random.default_rng(1)
    first, second = rng.integers(-2**63, 2**63, (2, 5_000))
    first[:100] = first[0]  # digests may agree in one half
    slots = trie.Slots(first, second)
    assert sorted(slots.find(first, second)) == list(range(5_000))
    assert (slots.find(second, first) == -1).all() and len(slots.find(first[:0], second[:0])) == 0
    assert (trie.Slots(first[:0], second[:0]).find(first, second) == -1).all()
