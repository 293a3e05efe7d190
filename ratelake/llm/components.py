"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node with a link, the smallest node it can reach.

    `links` has two columns of nodes; direction and repeats don't matter. Rounds
    of two steps pull every node to the smallest one it knows: first the larger
    neighbours of each node, then the smaller ones. The links never grow in
    number, and the rounds needed grow with the logarithm of the longest chain.
    Links stay distributed; each round is written to the checkpoint folder.
    """
    a, b = links.columns
    edges = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 2**40)).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select(F.col("low"), F.col("low")).distinct()
            )
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low"), F.col("high"))
        )
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        pulled = (
            both.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        lowest = pulled.groupBy("high").agg(F.min("low").alias("root"))
        closer = pulled.join(lowest, "high")
        edges = checkpointed(
            closer.select("high", F.col("root").alias("low"))
            .union(closer.where("low != root").select("low", "root"))
            .distinct()
        )
