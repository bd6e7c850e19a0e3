"""Shards of equal size from a consistent-hash ring with bounded loads.

Every shard owns many places on a ring.  A row belongs to the first shard
clockwise from the hash of its id; where that shard is full, it goes on to the
next one.  The ring is cut into equal arcs, and only the number of rows per arc
is needed to decide how many rows of it each shard takes, so the driver holds a
table of fixed size and the rows are numbered within their arcs.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARC_BITS = 12
PLACES = 64


def clockwise_shards(shards: int, arcs: int, places: int = PLACES) -> list[list[int]]:
    """For every arc all shards in the order in which its rows meet them.

    A shard's places depend on its number alone, so they stay when shards are added.
    """
    owners: list[list[int]] = [[] for _ in range(arcs)]
    for shard in range(shards):
        for arc in Random(shard).sample(range(arcs), places):
            owners[arc].append(shard)
    order, ahead = [[] for _ in range(arcs)], []
    for arc in [*reversed(range(arcs)), *reversed(range(arcs))]:
        ahead = owners[arc] + [s for s in ahead if s not in owners[arc]]
        order[arc] = ahead
    return order


def fill_shards(arc_rows: list[int], order: list[list[int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each arc go where: (arc, first, end, shard, place of the first in the shard).

    All rows first try the nearest shard, then all that found no room the next one.
    """
    used, taken, runs = [0] * len(room), [0] * len(arc_rows), []
    for hop in range(len(room)):
        for arc, rows in enumerate(arc_rows):
            shard = order[arc][hop]
            count = min(rows - taken[arc], room[shard] - used[shard])
            if count:
                runs.append((arc, taken[arc], taken[arc] + count, shard, used[shard]))
                used[shard] += count
                taken[arc] += count
    return runs


def shard_room(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that fit into each shard: without slack, sizes differ by one at most."""
    if slack:
        return [int(rows * (1 + slack) / shards) + 1] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` per row of ``docs``.

    ``size`` is the text's UTF-8 length plus one, ``text_crc32`` its unsigned
    checksum; a null text counts as empty.  ``slot`` numbers a shard's rows
    from zero.  ``slack`` is the share by which a shard may exceed the mean;
    more of it moves fewer rows when documents or shards are added.  Equal rows
    get slots of their own; rows without an id are placed by their text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    point = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text_crc32")))
    rows = rows.withColumn("point", point).withColumn(
        "arc", F.shiftrightunsigned("point", 64 - ARC_BITS).cast("int"))
    counts = {r["arc"]: r["count"] for r in rows.groupBy("arc").count().collect()}
    arc_rows = [counts.get(arc, 0) for arc in range(1 << ARC_BITS)]
    runs = fill_shards(arc_rows, clockwise_shards(shards, 1 << ARC_BITS),
                       shard_room(sum(arc_rows), shards, slack))
    plan = docs.sparkSession.createDataFrame(runs, "arc int, first int, end int, shard int, start long")
    in_arc = Window.partitionBy("arc").orderBy("point", "id", "size", "text_crc32")
    return (rows.withColumn("rank", F.row_number().over(in_arc) - 1)
            .join(F.broadcast(plan), "arc").where("rank >= first and rank < end")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("rank") - F.col("first")).alias("slot")))
