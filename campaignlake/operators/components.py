"""Connected components of a link table, by alternating star contractions.

Each round points every node's larger neighbours at its smallest one, then
every node's smaller neighbours likewise, until the table no longer changes.
The rounds grow with the logarithm of the longest path. A node with very many
links costs one row per link and task: minima are aggregated before the
shuffle, and the join back to the links can be split where a node is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def _contract(links: DataFrame, smaller: bool) -> DataFrame:
    if smaller:
        sided = links
    else:
        sided = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = sided.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = sided.join(lowest, "a")
    if smaller:
        # Each node and all its smaller neighbours move to the smallest.
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a long, b long).

    Returns (node, component): one row for every node that has a link to
    another node, with the smallest node it can reach. Repeated links, links
    in both directions and links from a node to itself are harmless; rows with
    a null end are ignored. An empty table gives an empty result.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links, "links")
    before = None
    while True:
        links = written(_contract(_contract(links, smaller=False), smaller=True), "links")
        # Order-independent digest of the table; two equal ones mean no change.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
