"""Connected components of a graph held as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import stored

#: A node is a hub if it has more than one in so many of all links.
HUB_SHARE = 1000


def _ways(links: DataFrame) -> DataFrame:
    """Each link in both directions."""
    return links.select("a", "b").union(links.select("b", "a"))


def _told(links: DataFrame, lowest: DataFrame, n_links: int) -> DataFrame:
    """The links (a, b) with the value ``low`` of their node ``a``.

    Nodes with more than their share of all links, of which there can be 2,000 at most, are
    broadcast, so the links of a hub stay spread over all tasks.
    """
    many = F.col("degree") * HUB_SHARE > n_links
    hubs = F.broadcast(lowest.where(many).select("a", "low"))
    others = links.join(hubs, "a", "left_anti").join(lowest.where(~many).select("a", "low"), "a")
    return links.join(hubs, "a").select("a", "b", "low").union(others.select("a", "b", "low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component): for each node of the links (a, b), the smallest node it is connected with.

    Links are rewired until each node points straight at its component's smallest node: in
    turn, every node hands its larger neighbours, then its smaller ones, to the smallest
    node it knows. The number of links never grows, and few passes are needed even for long
    chains. Each pass is stored, so a lost executor repeats one pass at most.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before, n_links = None, links.count()
    while True:
        near = _ways(links)
        lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count(F.lit(1)).alias("degree"))
        larger = _told(near, lowest, n_links).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low")).where("a != b").distinct()
        links = stored(smaller, "links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before, n_links = now, now[0]
