"""Connected components of a link table, for households and copy groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    that a link joins to another one.

    Each round rewires the links twice: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  Chains
    shorten by a constant factor a round, so a chain of hundreds of nodes
    settles in about ten rounds, and there is no cap on rounds: the loop ends
    when a round changes nothing.  No node's links are ever gathered in one
    row; a node with very many links is a skewed join key, which adaptive
    execution splits.  Links with a NULL end, and from a node to itself, join
    nothing.  The links are checkpointed every round.
    """
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    edges = checkpoint(pairs.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")).distinct())
    before = _digest(edges)
    while before[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        roots = both.groupBy("u").agg(F.min("v").alias("root")).select("u", F.least("u", "root").alias("root"))
        larger = _joined(both.where("v > u"), roots, "u").select(F.col("v").alias("hi"), F.col("root").alias("lo"))
        roots = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = _joined(larger, roots, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        edges = checkpoint(
            smaller.where("hi != lo").unionByName(roots.select("hi", F.col("root").alias("lo"))).distinct())
        after = _digest(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _joined(edges: DataFrame, roots: DataFrame, node: str) -> DataFrame:
    """Edges with the root of one end.

    The roots come grouped by node.  The hash as a second key has them dealt
    out anew, and only then can a node with very many edges be split."""
    keyed = [df.withColumn("_key", F.xxhash64(node)) for df in (edges, roots)]
    return keyed[0].join(keyed[1], ["_key", node]).drop("_key")


def _digest(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest, equal only for equal link sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
