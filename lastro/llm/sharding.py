"""Balanced label propagation: shards of even size that keep linked documents together.

Documents with the same link key are linked.  They start spread evenly over
the shards.  In each round every linked document looks at its neighbours and
wants to go to the shard that holds most of them.  Quotas for each pair of
shards let as many go as the capacities allow.  The rounds end when nobody can
move.  Documents without links then fill every shard up to its exact size.

Only table operations are used: joins, groupings and windows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.operators.stored import stored


def numbered(df: DataFrame, by: list[str], name: str, buckets: int) -> DataFrame:
    """Number the rows within ``by`` from 0 without gaps.

    A window per value of ``by`` would put all its rows into one task.  Rows
    are therefore numbered within buckets, and each bucket starts where the
    one before it ends.
    """
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64("_row"), F.lit(buckets)).cast("int"))
    rows = stored(rows.withColumn("_at", F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy("_row"))), "numbered")
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # one row per bucket and value of ``by``, which the callers keep to pairs of shards
    sizes = rows.groupBy(*by, "_bucket").count()
    begins = sizes.select(*by, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    joined = rows.join(begins, [*by, "_bucket"])
    return joined.withColumn(name, F.col("_begin") + F.col("_at") - 1).drop("_bucket", "_at", "_begin")


def quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many of the wanted moves (from, to) may happen so that no shard gets more than its room and what leaves it."""
    allowed = dict(wanted)
    full = True
    while full:
        full = False
        for shard, free in enumerate(room):
            into = [m for m in allowed if m[1] == shard]
            out = sum(n for m, n in allowed.items() if m[0] == shard)
            excess = sum(allowed[m] for m in into) - out - free
            for move in sorted(into, key=allowed.get, reverse=True):
                cut = min(max(excess, 0), allowed[move])
                allowed[move] -= cut
                excess -= cut
                full |= cut > 0
    return {m: n for m, n in allowed.items() if n}


def _pick(shard: Column, values: list) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (shard + 1).cast("int"))


def balanced_shards(docs: DataFrame, link: Column, shards: int = 8) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0).

    The numbers of rows of any two shards differ by one at most.  Rows with
    equal, non-null ``link`` are linked and share a shard as far as sizes
    allow; a group larger than a shard is spread.  A few groups may stay split
    where all shards that they lie in are full.
    Repeated rows and null ids count like all others.  Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced, and all others are kept.  They should be
    narrow, because they are written once per step.
    """
    # the caller's columns travel in one struct, so that none meets a name used here
    rows = stored(docs.select(F.struct("*").alias("_doc"), link.alias("_link"), F.monotonically_increasing_id().alias("_row")), "shard-rows")
    total = rows.count()
    # buckets and the rows in each grow alike
    buckets = math.isqrt(total) + 1
    rows = numbered(rows, [], "_number", buckets).withColumn("shard", (F.col("_number") % shards).cast("int"))
    groups = rows.groupBy("_link").count().where("count > 1 AND _link IS NOT NULL").select("_link", F.lit(True).alias("_linked"))
    rows = stored(rows.join(stored(groups, "shard-links"), "_link", "left").drop("_number"), "shard-start")
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    single = rows.where("_linked IS NULL").drop("shard")
    linked = rows.where("_linked")

    while True:
        load = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
        load = [load.get(s, 0) for s in range(shards)]
        held = linked.groupBy("_link", "shard").count()
        # every group's neighbours by shard, at most one entry per shard
        votes = stored(held.groupBy("_link").agg(F.collect_list(F.struct("count", (-F.col("shard")).alias("to"))).alias("_votes")), "shard-votes")
        # while all shards are full, documents can still change places
        room = [n < c for n, c in zip(load, capacity)] if load != capacity else [True] * shards
        is_open = F.array(*map(F.lit, room))
        ballot = linked.join(votes, "_link")
        own = F.filter("_votes", lambda v: v["to"] == -F.col("shard"))[0]
        best = F.array_max(F.filter("_votes", lambda v: F.element_at(is_open, 1 - v["to"])))
        # neighbours in a full shard can't be joined, so of equals the open shard wins
        better = (best > own) | (~_pick(F.col("shard"), room) & (best["count"] >= own["count"]))
        ballot = ballot.withColumn("_to", F.when(better, -best["to"]).otherwise(F.col("shard"))).drop("_votes")
        ballot = stored(ballot, "shard-ballot")
        wanted = {(r["shard"], r["_to"]): r["count"] for r in ballot.where("shard != _to").groupBy("shard", "_to").count().collect()}
        allowed = quotas(wanted, [c - n for c, n in zip(capacity, load)])
        if not allowed:
            break
        going = numbered(ballot.where("shard != _to"), ["shard", "_to"], "_turn", buckets)
        limit = F.lit(0)
        for (source, target), n in allowed.items():
            limit = F.when((F.col("shard") == source) & (F.col("_to") == target), n).otherwise(limit)
        moved = going.withColumn("shard", F.when(F.col("_turn") < limit, F.col("_to")).otherwise(F.col("shard"))).drop("_turn")
        linked = stored(moved.unionByName(ballot.where("shard = _to")).drop("_to"), "shard-moved")

    fill = numbered(single, [], "_turn", buckets)
    shard, upto = F.lit(shards - 1), sum(capacity) - sum(load)
    for s in reversed(range(shards)):
        shard = F.when(F.col("_turn") < upto, s).otherwise(shard)
        upto -= capacity[s] - load[s]
    placed = fill.withColumn("shard", shard.cast("int")).drop("_turn").unionByName(linked)
    placed = numbered(placed, ["shard"], "slot", buckets)
    return placed.select(F.col("_doc").dropFields("shard", "slot").alias("_doc"), "shard", "slot").select("_doc.*", "shard", "slot")
