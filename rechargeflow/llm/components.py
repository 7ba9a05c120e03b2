"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import settle


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
    return (
        both.where(F.col("low") > F.col("node")).join(smallest, "node")
        .select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("low").alias("root"))
    moved = (
        links.join(smallest, "node").where(F.col("low") > F.col("root"))
        .select(F.col("low").alias("node"), F.col("root").alias("low"))
    )
    return moved.unionByName(smallest.select("node", F.col("root").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node except the roots; a root is its component's smallest node.

    ``links`` has two comparable columns, one row per link in either direction;
    self-links, repeated links and links with a null end are ignored. Alternates
    the large-star and small-star steps, which shorten chains of any length in a
    logarithmic number of rounds and never gather a component in one task. Each
    round is kept in the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = settle(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select("node", F.col("low").alias("root"))
        before = state
        links = settle(_small_star(_large_star(links)))
