"""Connected components by alternating large-star and small-star steps.

Every step replaces links by links to a lower neighbour and keeps the
components as they are, until each node links straight to the least node of
its component.  The rounds grow with the logarithm of the longest chain,
whatever order the ids have along it, so there is no limit on them.  The
minima are aggregates with a map-side partial step and the links are written
to the shared folder every round: a key shared by a third of all nodes
costs one partial row per task, and a lost executor replays no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brewlake.sources.tables import stored


def components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) where component is the least node of its component.

    ``edges`` holds (node, key) pairs; nodes that share a key are linked.
    Nodes without keys do not appear.
    """
    e = stored(edges.select(F.col(node).alias("n"), F.col(key).alias("k")) \
        .where(F.col("n").isNotNull() & F.col("k").isNotNull()).distinct(), "component-keys")
    least = e.groupBy("k").agg(F.min("n").alias("m"))
    found = connected(e.join(least, "k").select("n", "m"), "n", "m")
    return e.select("n").distinct().join(found.withColumnRenamed("node", "n"), "n", "left").select(
        F.col("n").alias(node), F.coalesce("component", "n").alias("component"))


def connected(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link between two different nodes.

    ``component`` is the least node reachable.  Links from a node to itself
    and links with a null end are ignored.
    """
    links, state = _kept(_downward(pairs.select(F.col(a).alias("n"), F.col(b).alias("m"))))
    before = None
    while state != before:
        before = state
        links, state = _kept(_small_star(_large_star(links)))
    roots = links.select(F.col("m").alias("n"), "m").distinct()
    return links.union(roots).select(F.col("n").alias("node"), F.col("m").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its greater to its lesser node."""
    return links.where(F.col("n") != F.col("m")) \
        .select(F.greatest("n", "m").alias("n"), F.least("n", "m").alias("m")).distinct()


def _kept(links: DataFrame) -> tuple[DataFrame, dict]:
    """The links as a stored table, with their count and hash sum.

    Both stay equal once a round changes nothing.
    """
    seen = Observation()
    links = stored(links.observe(seen, F.count(F.lit(1)).alias("links"), F.sum(
        F.xxhash64("n", "m").cast("decimal(38,0)")).alias("sum")), "component-links")
    return links, seen.get


def _large_star(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least node around it."""
    both = links.union(links.select(F.col("m").alias("n"), F.col("n").alias("m")))
    least = both.groupBy("n").agg(F.min("m").alias("low"))
    return both.join(least, "n").where(F.col("m") > F.col("n")) \
        .select(F.col("m").alias("n"), F.least("n", "low").alias("m")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every lesser neighbour of a node, and the node, to the least of them."""
    least = links.groupBy("n").agg(F.min("m").alias("low"))
    return _downward(links.join(least, "n").select(F.col("m").alias("n"), F.col("low").alias("m"))
                     .union(least.select("n", F.col("low").alias("m"))))
