"""Incident families: each ticket's chain of parent tickets up to its root.

Chains are resolved by pointer jumping: every round replaces each unresolved
ticket's ancestor pointer by that ancestor's own pointer, doubling the
distance covered, so a chain of depth d resolves in about log2(d) rounds of
one distributed join each.  Each round is checkpointed to the shared
checkpoint folder so lineage stays short and a lost executor only repeats
one round.  A ticket whose chain revisits a ticket never resolves; rounds stop
as soon as a round resolves nothing, and such tickets get NULL root and depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.session import checkpointed


def parent_links(bronze: DataFrame, key: str = "incident_id",
                 parent: str = "parent_id") -> DataFrame:
    """One row per distinct ticket with its counted parent link (or NULL).

    When a ticket's rows name several parents the smallest text wins; a link
    counts only when the parent is itself a ticket of the table.
    """
    tickets = bronze.select(key).distinct()
    named = (bronze.filter(F.col(parent).isNotNull())
             .groupBy(key).agg(F.min(parent).alias("parent")))
    counted = named.join(tickets.select(F.col(key).alias("parent")), "parent", "left_semi")
    return tickets.join(counted, key, "left")


def resolve_roots(links: DataFrame, key: str = "incident_id") -> DataFrame:
    """(key, root_id, depth) for every ticket of ``links`` (key, parent)."""
    state = links.select(
        F.col(key).alias("id"),
        F.coalesce("parent", key).alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("root"),
    )
    # A ticket is done when its ancestor pointer reaches a root.
    roots = state.filter("root").select(F.col("id").alias("anc"))
    state = checkpointed(state.join(roots.withColumn("done", F.lit(True)), "anc", "left")
                         .select("id", "anc", "dist", F.coalesce("done", F.lit(False)).alias("done")))
    # Resolved tickets are looked up but never written again.
    settled, open_ = state.filter("done"), state.filter("not done")
    left = open_.count()
    while left:
        lookup = settled.unionByName(open_).select(
            F.col("id").alias("anc"), F.col("anc").alias("next_anc"),
            F.col("dist").alias("next_dist"), F.col("done").alias("next_done"))
        moved = checkpointed(open_.join(lookup, "anc", "left")
                             .select("id", F.col("next_anc").alias("anc"),
                                     (F.col("dist") + F.col("next_dist")).alias("dist"),
                                     F.col("next_done").alias("done")))
        settled, open_ = settled.unionByName(moved.filter("done")), moved.filter("not done")
        before, left = left, open_.count()
        if left == before:
            break
    state = settled.unionByName(open_)
    return state.select(
        F.col("id").alias(key),
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def family_sizes(roots: DataFrame) -> DataFrame:
    """Families with at least two tickets: size, deepest depth, direct children."""
    return (roots.filter(F.col("root_id").isNotNull())
            .groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("family_size"),
                 F.max("depth").cast("int").alias("max_depth"),
                 F.count_if(F.col("depth") == 1).alias("direct_children"))
            .filter(F.col("family_size") >= 2))
