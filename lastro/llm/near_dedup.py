"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A fingerprint has 64 bits.  Two fingerprints that differ in at most d bits
agree exactly on at least one of d + 1 blocks of bits, so every fingerprint
goes to one shard per block, named by the block's bits.  A shard puts its
fingerprints into a BK-tree: the children of a node are keyed by their Hamming
distance to it, and a search for neighbours within d follows only the edges
whose key is within d of the distance to the node.  A shard gives back one
link from each fingerprint to its group there, never all pairs, and connected
components join the shards' groups.

Equal fingerprints count once, so copies of one text cost nothing.  A shard
with more than ``SHARD_LIMIT`` fingerprints is cut into parts, and each pair of
parts is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.stored import free_prefix, stored
from lastro.operators.graph import connected_components

SHARD_LIMIT = 20_000
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash over shingles of words, repeats included.

    Lower-cases A-Z and takes words between ASCII white space.  A bit is set if
    it is set in over half of the shingles' XXH64 values.  Fewer words than a
    shingle make one shingle; no word gives zero.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    begins, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    digest = xxhash.xxh64_intdigest
    values = np.array([digest(joined[a:b], SEED) for a, b in zip(begins, ends[shingle - 1 :])] or [digest(joined, SEED)], np.uint64)
    total = np.zeros(64, np.int64)
    for at in range(0, len(values), 4096):
        bits = np.unpackbits(values[at : at + 4096].astype(">u8").view(np.uint8)).reshape(-1, 64)
        total += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * total > len(values)).tobytes(), "big")


class Forest:
    """One BK-tree per shard, built and searched for many values at once."""

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        """``values`` are distinct within a shard; the first of each shard is its root."""
        self.values = values
        self.child = np.full((len(values), 65), -1, np.int32)
        order = np.argsort(shard, kind="stable")
        self.shards, first = np.unique(shard[order], return_index=True)
        self.roots = order[first]
        parent = self.roots[np.searchsorted(self.shards, shard)]
        item = np.flatnonzero(parent != np.arange(len(values)))
        parent = parent[item]
        while item.size:  # all values go down one edge per round
            edge = np.bitwise_count(values[item] ^ values[parent]).astype(np.int64)
            new = self.child[parent, edge] < 0
            self.child[parent[new][::-1], edge[new][::-1]] = item[new][::-1]  # the first at a free edge becomes its node
            parent = self.child[parent, edge]
            down = parent != item
            item, parent = item[down], parent[down].astype(np.int64)

    def near(self, values: np.ndarray, shard: np.ndarray, radius: int, block: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (number of the searched value, node) within ``radius``, in bounded batches."""
        at = np.minimum(np.searchsorted(self.shards, shard), len(self.shards) - 1)
        asked = np.flatnonzero(self.shards[at] == shard)
        stack = [(asked[i : i + block], self.roots[at[asked[i : i + block]]]) for i in range(0, len(asked), block)]
        while stack:
            who, node = stack.pop()
            distance = np.bitwise_count(values[who] ^ self.values[node]).astype(np.int64)
            hit = distance <= radius
            yield who[hit], node[hit]
            edges = distance[:, None] + np.arange(-radius, radius + 1)
            below = np.where((edges >= 0) & (edges <= 64), self.child[node[:, None], np.clip(edges, 0, 64)], -1)
            row, column = np.nonzero(below >= 0)
            who, node = who[row], below[row, column].astype(np.int64)
            stack += [(who[i : i + block], node[i : i + block]) for i in range(0, len(who), block)]


def _group(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a and b; ``parent`` leads to a group's smallest number."""
    while a.size:
        for side in (a, b):
            while (up := parent[side] != side).any():
                parent[side[up]] = parent[parent[side[up]]]
                side[up] = parent[side[up]]
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        parent[a] = b
        a, b = a.copy(), b.copy()


def _links(values: np.ndarray, shard: np.ndarray, member: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold each shard's groups together.  ``member``: in the tree; the others only search it."""
    inside = np.flatnonzero(member)
    forest = Forest(values[inside], shard[inside])
    parent = np.arange(len(values))
    for who, node in forest.near(values, shard, radius):
        _group(parent, who.copy(), inside[node])
    while (parent[parent] != parent).any():
        parent = parent[parent]
    linked = np.flatnonzero(parent != np.arange(len(values)))
    return values[linked], values[parent[linked]]


def near_links(prints: DataFrame, radius: int = 3, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``radius`` bits, directly or through others.

    ``prints`` has distinct, non-null fingerprints in a long column ``fingerprint``.
    """
    edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
    blocks = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"),
        )
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    placed = prints.select("fingerprint", F.explode(F.array(*blocks)).alias("key"))
    # how many parts a shard needs, and so how many pairs of parts
    large = placed.groupBy("key").count().where(F.col("count") > shard_limit)
    parts = stored(large.select("key", F.ceil(F.col("count") / shard_limit).alias("parts")), "simhash-large-shards")
    placed = placed.join(parts, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    # part i meets part j <= i in the task (j, i): as members of the tree of j and as those who search it
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.struct(F.least(own, other).alias("tree"), F.greatest(own, other).alias("seeker")),
    )
    spread = placed.select("fingerprint", "key", own.alias("own"), F.explode(pairs).alias("pair"))
    shard = F.xxhash64("key", "pair")
    rows = spread.select("fingerprint", shard.alias("shard"), (F.col("own") == F.col("pair.tree")).alias("member"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[np.ndarray]) -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*parts)]
            a, b = _links(columns[0].view(np.uint64), columns[1], columns[2], radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

        held, count = [], 0
        for batch in batches:
            value, shard, member = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if count + len(value) > 100_000 and len(value):
                # the last shard may go on in the next batch
                last = int(np.searchsorted(shard, shard[-1]))
                if last or (held and held[-1][1][-1] != shard[-1]):
                    held.append((value[:last], shard[:last], member[:last]))
                    yield found(held)
                    value, shard, member, held, count = value[last:], shard[last:], member[last:], [], 0
            held.append((value, shard, member))
            count += len(value)
        if held:
            yield found(held)

    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most ``radius`` bits.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``fingerprint``
    (long, the bits as signed number) and ``component_id``, the smallest
    ``doc_id`` that links lead to, its own included.  Null and empty texts have
    fingerprint zero and are linked like others.  Repeated rows come out
    repeated; a null ``doc_id`` names no component unless its group has no
    other.  An empty table gives an empty result.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    printed = stored(docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {key}, fingerprint long"), "simhash-fingerprints")
    first = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = connected_components(near_links(first.select("fingerprint"), radius))
    labelled = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = stored(labelled.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "simhash-groups")
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = stored(labelled.join(smallest, "component").select("fingerprint", "component_id"), "simhash-components")
    return printed.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller ``doc_id``; columns as in ``docs``.

    Rows that share a ``doc_id`` but have different texts are judged each on their own.
    """
    digest = F.xxhash64("text")
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", digest.alias("digest")))
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), shingle, radius)
    name = free_prefix(docs) + "dropped"
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(name)).distinct()
    # Once stored, the ids have a known size.  Where it is small, Spark sends
    # them to the texts; otherwise it joins by merging.
    dropped = stored(dropped, "simhash-dropped")
    same = (docs["doc_id"] == dropped[name]["doc_id"]) & (F.xxhash64(docs["text"]) == dropped[name]["digest"])
    return docs.join(dropped, same, "left_anti")
