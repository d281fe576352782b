"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.columns import saved


def _stars(pairs: DataFrame) -> DataFrame:
    """Links each node's neighbours, and the node itself, to the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return pairs.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of ``links`` (columns ``a``, ``b``) can reach.

    Each round hangs the larger neighbours of every node, then its smaller ones, on the
    smallest node around it. Links stay as many or become fewer, and chains shorten
    to half at least; the rounds end when nothing moves. Nodes without a link to another node
    do not appear. Every round is saved to the shared checkpoint folder.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        inner = _stars(outer)
        links = saved(inner.select("a", F.col("least").alias("b")).unionByName(inner.select(F.col("b").alias("a"), F.col("least").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
