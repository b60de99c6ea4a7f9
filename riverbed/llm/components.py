"""Connected components of a graph of links, by stars that grow and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.spread import join_groups, stored


def _to_least(links: DataFrame, total: int) -> DataFrame:
    """Each link (``node``, ``other``) with ``least``, the least node among the neighbours of ``node``."""
    least = stored(links.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("degree")))
    return join_groups(links, least, "node", "degree", total)


def _larger_to_least(links: DataFrame, total: int) -> DataFrame:
    """Links every neighbour above a node to the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    found = _to_least(both, 2 * total).where(F.col("other") > F.col("node"))
    return found.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()


def _smaller_to_least(links: DataFrame, total: int) -> DataFrame:
    """Links a node and its neighbours, all of them below it, to the least of these."""
    found = _to_least(links, total)
    moved = found.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return moved.where(F.col("node") != F.col("other")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node of its component, as ``root``, for every ``node`` that isn't its own root.

    ``links`` has whole numbers ``node`` > ``other``; repeats don't matter.  Each round links nodes to
    ever smaller ones, until every component is a star around its least node.  The number of rounds
    grows with the logarithm of the longest chain, and links never outnumber those given.
    """
    state, links = None, stored(links.distinct())
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("root"))
        state = now
        grown = stored(_larger_to_least(links, now[0]))
        links = stored(_smaller_to_least(grown, now[0]))
