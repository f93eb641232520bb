"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation learned from a sample turns vectors into balanced binary codes:
close vectors get codes that differ in few bits. Substrings of the codes key
several tables, so that a close pair agrees in at least one of them with high
probability; the pairs found are then ranked by the original vectors. Nothing
below the threshold is linked, and how many of the true links are found is
measured against brute force in the tests.

Equal vectors are one row in the tables, however many there are. A crowded key
is compared in blocks, and each comparison returns counts and a spanning forest
of its links, never the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jotbook.llm.components import connected_components
from jotbook.llm.shared import comparable, in_cells, run_pairs, unite, whole_runs
from jotbook.session import materialize

MIN_COSINE = 0.93
SAMPLE_ROWS = 20_000
ROTATIONS, CODE_BITS, KEY_BITS = 3, 64, 16
ITERATIONS = 50
BLOCK_ROWS = 2048
_PAIRS_AT_ONCE = 1 << 16


@dataclass
class Quantiser:
    """Learned projections to binary codes, one matrix for each rotation."""
    mean: np.ndarray
    projections: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, rotations: int = ROTATIONS, bits: int = CODE_BITS, seed: int = 7) -> Quantiser:
        """Principal directions, turned so that the signs lose as little as possible."""
        random = np.random.default_rng(seed)
        unit = _unit(sample if len(sample) else np.zeros((1, 1)))
        mean = unit.mean(axis=0)
        _, _, directions = np.linalg.svd(unit - mean, full_matrices=False)
        directions = directions[:bits].T
        reduced = (unit - mean) @ directions
        found = []
        for _ in range(rotations):
            turn = np.linalg.qr(random.normal(size=(reduced.shape[1],) * 2))[0]
            for _ in range(ITERATIONS):
                left, _, right = np.linalg.svd(np.where(reduced @ turn >= 0, 1.0, -1.0).T @ reduced)
                turn = (left @ right).T
            found.append(directions @ turn)
        return cls(mean, found)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, the substrings of its codes; longer vectors are cut
        and shorter ones filled up for this."""
        known = np.zeros((len(vectors), len(self.mean)))
        width = min(known.shape[1], vectors.shape[1])
        known[:, :width] = vectors[:, :width]
        known = _unit(known) - self.mean
        parts = []
        for projection in self.projections:
            code = known @ projection >= 0
            for start in range(0, code.shape[1], KEY_BITS):
                part = code[:, start:start + KEY_BITS]
                parts.append(part @ (1 << np.arange(part.shape[1])))
        return np.stack(parts, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny)


def _matrix(column) -> np.ndarray:
    """Rows of an Arrow list column in double precision, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _counted_links(batches, least: float):
    """For each vector of a cell that has links there: how many, and a smaller
    vector of its group."""
    for table in whole_runs(batches, "cell", 4 * BLOCK_ROWS):
        node, copies, number, kind = (table[c].to_numpy() for c in ("node", "copies", "number", "kind"))
        unit, keys = _unit(_matrix(table["vector"])), _matrix(table["keys"])
        root, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        for every_i, every_j in run_pairs(table["cell"].to_numpy()):
            for part in range(0, len(every_i), _PAIRS_AT_ONCE):
                i, j = every_i[part:part + _PAIRS_AT_ONCE], every_j[part:part + _PAIRS_AT_ONCE]
                # A pair that several tables hold counts in the first of them.
                first = (number[i] == number[j]) & ((keys[i] == keys[j]).argmax(axis=1) == number[i])
                fits = first & (kind[i] == kind[j]) & comparable(table, i, j)
                i, j = i[fits], j[fits]
                near = np.einsum("pd,pd->p", unit[i], unit[j]) >= least
                i, j = i[near], j[near]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root = unite(root, i, j)
        linked = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (node, links, node[root])],
                                         ["node", "links", "other"])


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = MIN_COSINE, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Group vectors of one label that are linked by a cosine of ``least`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable, itself included) and
    ``kept`` (whether that is its own). Rows whose label is null or whose vector
    is null, empty, zero or has a null or non-finite component are linked with
    nothing, as are vectors of different lengths. Repeated rows are vectors of
    their own. Rows without an id are linked with nothing and kept.

    The codes are learned from at most about ``sample_rows`` vectors; every
    vector is indexed and looked up.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                        & finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors share a node, the smallest of their ids.
    nodes = materialize(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"),
                                                              F.count(F.lit(1)).alias("copies")), "vectors")
    share = sample_rows / max(1, nodes.count())
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share * 1_000_000).select("vector")
    quantiser = vectors.sparkSession.sparkContext.broadcast(Quantiser.fit(_matrix(drawn.toArrow()["vector"])))

    def add_keys(batches):
        for batch in batches:
            keys = quantiser.value.keys(_matrix(batch["vector"])).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    coded = nodes.withColumn("kind", F.xxhash64("label", F.size("vector"))).select("kind", "vector", "node", "copies")
    coded = coded.mapInArrow(add_keys, f"kind bigint, vector {nodes.schema['vector'].dataType.simpleString()}, "
                                       "node bigint, copies bigint, keys array<int>")
    keyed = (coded.select("*", F.posexplode("keys").alias("number", "part"))
             .withColumn("key", F.xxhash64("kind", "number", "part")).drop("part"))
    found = materialize(in_cells(keyed, BLOCK_ROWS).mapInArrow(
        lambda batches: _counted_links(batches, least), "node bigint, links bigint, other bigint"), "vector-links")
    groups = connected_components(found.select("node", "other"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    of_node = (nodes.join(totals, "node", "left").join(groups, "node", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                       F.coalesce("component", "node").alias("_group")))
    found = F.col("vec_id").isNotNull() & F.col("_links").isNotNull()
    return (rows.join(of_node, ["label", "vector"], "left")
            .select("vec_id", F.when(found, F.col("_links")).otherwise(F.lit(0)).cast("bigint").alias("n_links"),
                    F.when(found, F.col("_group")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
