"""Connected components as iterated DataFrame joins.

Every round has two steps.  In the first, each node links its larger
neighbours to the smallest node it knows; in the second, it links its smaller
neighbours and itself to that node.  Chains get shorter by a constant factor,
so the number of rounds grows with the logarithm of the longest chain, and it
has no limit: the loop ends when a round changes nothing.

Each step is one partially aggregated group-by and one join.  The aggregated
side is stored before the join, so that adaptive execution can split the rows
of a node with very many links.  Edges are stored in the session's shared
checkpoint folder: lineage stays short and a lost executor costs the current
step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node of its component.

    ``edges`` has two columns of one ordered type; direction, repeats and links
    of a node to itself don't matter, and rows with a null are left out.
    Returns ``node`` and ``component``, one row per node with a link to another.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges, before = stored(edges.where("u > v").distinct(), "links"), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "links-least")
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u")
        edges = stored(larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        least = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "links-least")
        smaller = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        # a round that changes nothing leaves every node linked to its smallest
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    component = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return component.union(component.select("component", "component").distinct())


def bipartite_components(edges: DataFrame, left: list[str], right: str) -> DataFrame:
    """Label every left node with the smallest right id in its component.

    Left nodes (say accounts) link to right nodes (say holder ids).  ``edges``
    has the ``left`` key columns and a non-null ``right`` column.  Returns one
    row per left node in ``edges``: the ``left`` columns and ``label``.
    """
    e = stored(edges.select(*left, right).distinct(), "links")
    first = stored(e.groupBy(*left).agg(F.min(right).alias("_first")), "links")
    links = e.join(first, left).where(F.col(right) != F.col("_first")).select(right, "_first")
    groups = stored(connected_components(links), "links")
    labelled = first.join(groups, first["_first"] == groups["node"], "left")
    return labelled.select(*left, F.coalesce("component", "_first").alias("label"))
