"""Connected components of links between ids, however long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.sinks.tables import Scratch


def _tops(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow ``parents (node, root)`` to the end: each step doubles how far every node looks.

    A parent is smaller than its node, so there are no loops.
    """
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        looked = parents.join(above, "root", "left").select("node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        parents = scratch.store(looked, "parents")
        if parents.where("moved").isEmpty():
            return parents.drop("moved")
        parents = parents.drop("moved")


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)`` that isn't its component's smallest, the root.

    Every node with a smaller neighbour hangs itself below the smallest one.
    That makes trees, and each node then finds the top of its tree. Links
    between two trees go on to the next round as links between their tops.
    Links of a node to itself, repeated ones and loops change nothing; those
    with a NULL are left out.
    """
    found = None
    while True:
        links = scratch.store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        if found is not None and links.isEmpty():
            return found
        tops = _tops(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), scratch)
        top_of = lambda name: tops.select(F.col("node").alias(name), F.col("root").alias(f"{name}_top"))
        if found is None:
            found = tops
        else:
            moved = found.join(top_of("root"), "root", "left").select("node", F.coalesce("root_top", "root").alias("root"))
            found = scratch.store(moved.unionByName(tops), "found")
        ends = links.join(top_of("a"), "a").join(top_of("b"), "b", "left")
        links = ends.select(F.col("a_top").alias("a"), F.coalesce("b_top", "b").alias("b"))
