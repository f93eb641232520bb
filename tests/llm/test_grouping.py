"""Near-duplicate texts and vectors, and what they share, against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from jotbook.llm import shared, simhash, vectors
from jotbook.llm.components import connected_components


def groups(n, links):
    """The smallest member of each node's group."""
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


def test_run_pairs_and_whole_runs():
    keys = np.array([1, 1, 1, 2, 5, 5])
    found = {(int(a), int(b)) for i, j in shared.run_pairs(keys) for a, b in zip(i, j)}
    assert found == {(0, 1), (1, 2), (0, 2), (4, 5)}
    assert list(shared.run_pairs(np.array([], int))) == []
    batches = [pa.RecordBatch.from_pydict({"k": x}) for x in ([1, 1], [], [1, 2], [2, 2], [3])]
    runs = [t["k"].to_pylist() for t in shared.whole_runs(batches, "k", 2)]
    assert sum(runs, []) == [1, 1, 1, 2, 2, 2, 3]
    assert all(not set(a) & set(b) for a, b in zip(runs, runs[1:]))


def test_unite_matches_union_find():
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    root = np.arange(60)
    for part in (links[:20], links[20:]):
        root = shared.unite(root, *np.array(part).T)
    assert root.tolist() == groups(60, links)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    df = spark.createDataFrame([*links, (None, 5), (300, None)], "x bigint, y bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {i: r for i, r in enumerate(groups(301, links)) if r != i or any(
        i in link and link[0] != link[1] for link in links)}
    assert connected_components(df.where("false")).count() == 0


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", words) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block_rows", [simhash.BLOCK_ROWS, 8])
def test_near_duplicates_match_all_pairs(spark, block_rows, monkeypatch):
    monkeypatch.setattr(simhash.links, "__defaults__", (simhash.MAX_BITS, block_rows))
    rng = random.Random(1)
    vocabulary = [f"w{i}É" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "A b", "a  b", "x y", "x\x1cy"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=400)
        for _ in range(12):
            changed = list(words)
            changed[rng.randrange(400)] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, fingerprint string")
    prints = [plain_fingerprint(t) for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(near) > 100
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == groups(len(texts), near)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (9, "something else here"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id or 0 for r in simhash.one_per_group(docs).collect()) == [0, 3, 3, 4, 9]
    assert simhash.one_per_group(docs.where("false")).count() == 0


def test_budget_holds_for_every_close_pair():
    rng = np.random.default_rng(0)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in range(2000)]
    assert simhash.in_budget(np.array(flips, np.uint64)).all()
    far = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    assert simhash.in_budget(far).mean() < 0.01


@pytest.mark.parametrize("block_rows", [vectors.BLOCK_ROWS, 16])
def test_vectors_match_brute_force(spark, block_rows, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 32))
    rows = []
    for i in range(400):
        point = centres[rng.integers(40)] + rng.normal(size=32) * rng.choice([0.05, 0.2])
        rows.append((i, (point * rng.uniform(0.1, 9)).tolist(), int(rng.integers(3))))
    rows += [(i, rows[0][1], rows[0][2]) for i in range(400, 460)]  # a very common vector
    odd = [(500, None, 1), (501, [0.0] * 32, 1), (502, [float("nan")] * 32, 1), (503, [1.0, None], 1), (504, [], 1),
           (505, rows[0][1], None), (506, [1.0, 2.0], 1), (507, [2.0, 4.0], 1), (508, [float("inf")] * 32, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.near_vectors(df).collect()}
    assert len(got) == len(rows) + len(odd)
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in rows])
    near = (unit @ unit.T >= vectors.MIN_COSINE) & (label[:, None] == label)
    links = near.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert found[0] >= 60
    for i in (*range(500, 506), 508):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert got[507].component_id == 506 and not got[507].kept and got[506].n_links == 1
    assert vectors.near_vectors(df.where("false")).count() == 0


def test_near_vectors_ignores_other_columns(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1, 9), (2, [1.0, 0.0], 1, 9), (None, [1.0, 0.0], 1, 9)],
                               "vec_id bigint, embedding array<float>, label int, node int")
    got = vectors.near_vectors(df.withColumn("key", F.lit("x"))).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False)]
