"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.session import materialize


def _hook(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the least of them.

    Either every larger neighbour (``larger_only``), or the node itself and its
    smaller neighbours. Taking turns, the two shorten every path without losing
    a connection, and no node's neighbours are gathered in one place.
    """
    around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if larger_only:
        around = around.unionByName(around.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    joined = around.join(least, "node")
    if larger_only:
        pointed = joined.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        pointed = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return pointed.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b).

    A component is named by its least node. Nodes are longs; links to null or
    to the node itself are ignored.
    """
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003))
    links = materialize(links.filter("a <> b"), "component-links")
    before, now = None, links.select(state.alias("s")).first().s
    while now != before:
        links = materialize(_hook(_hook(links, True), False), "component-links")
        before, now = now, links.select(state.alias("s")).first().s
    named = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.unionByName(named.select(F.col("component").alias("node"), "component").distinct())
