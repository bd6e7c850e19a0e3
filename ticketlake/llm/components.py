"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.session import checkpointed


def _to_lowest(links: DataFrame) -> DataFrame:
    """Per node the lowest of its lower neighbours."""
    return links.groupBy("node").agg(F.min("to").alias("lowest"))


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; ``root`` is its group's lowest node.

    ``links`` has two columns of one orderable type.  Rows with a null end or
    two equal ends link nothing.  Each round re-hangs every neighbourhood on
    its lowest member, first the higher neighbours, then the lower ones, until
    nothing moves; the number of rounds grows with the logarithm of the longest
    chain.  Neighbourhoods are reduced to their minimum before the shuffle, so
    a node with very many links is never gathered in one place.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = checkpointed(links.where(a != b)
                         .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    before = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = _to_lowest(both).select("node", F.least("node", "lowest").alias("lowest"))
        higher = (both.join(lowest, "node").where(F.col("to") > F.col("node"))
                  .select(F.col("to").alias("node"), F.col("lowest").alias("to")).distinct())
        lower = higher.join(_to_lowest(higher), "node")
        links = checkpointed(
            lower.select(F.col("to").alias("node"), F.col("lowest").alias("to"))
            .unionByName(lower.select("node", F.col("lowest").alias("to")))
            .where(F.col("node") != F.col("to")).distinct())
        after = _digest(links)
        if after == before:
            return links.select("node", F.col("to").alias("root"))
        before = after
