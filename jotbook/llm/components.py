"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jotbook.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as columns ``node`` and ``component``.

    ``links`` has two bigint columns, the ends of each link; repeated links,
    links of a node to itself and links with a null end are allowed and add
    nothing. ``component`` is the smallest node reachable. Nodes without a
    link to another node are absent.

    Each round is two aggregates and joins over the links, written to the
    shared work folder; a node with very many links is combined map-side and
    its join partition can be split. The number of rounds grows with the
    logarithm of the longest chain. Only a count and a checksum reach the
    driver.
    """
    first, second = links.columns
    edges = materialize(links.select(F.greatest(first, second).cast("bigint").alias("a"),
                                     F.least(first, second).cast("bigint").alias("b"))
                        .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") > F.col("b")))
                        .distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = mark
        edges = materialize(_small_star(_large_star(edges)), "links")
