"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is
    named by its smallest node.

    Alternates large-star and small-star steps until the links no longer
    change.  Both steps attach a node's neighbours to the smallest of them
    through an aggregate and a join whose two sides are shuffled for it alone,
    so that adaptive execution can split a node with very many links over
    several tasks.  The number of links never grows.  Nulls and links from a
    node to itself are ignored; no links give no rows.
    """
    links, state = _written(_ordered(links))
    before = None
    while state != before:
        before = state
        links, state = _written(_small_star(_large_star(links)))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Attach the larger neighbours of every node to its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(_shuffled_anew(smallest), "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(_shuffled_anew(smallest), "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(smallest).distinct()


def _shuffled_anew(smallest: DataFrame) -> DataFrame:
    """``smallest`` with its key computed again.  Spark would join the aggregate
    where it lies, and can split a join only if both sides were shuffled for it."""
    return smallest.select(F.bitwise_not(F.bitwise_not("a")).alias("a"), "root")


def _written(links: DataFrame) -> tuple[DataFrame, dict]:
    """The links, stored, and figures that are equal only for equal links (but
    for hash collisions), taken while writing."""
    seen = Observation()
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    links = stored(links.observe(seen, F.count(F.lit(1)).alias("links"), total.alias("total")), "links")
    return links, seen.get
