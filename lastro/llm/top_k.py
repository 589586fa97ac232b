"""Exact top-k inner products in three phases with a uniform threshold.

A vector is cut into slices, and its score is the sum of its slices' scores.

1. *Gather*: per slice, the rows with the best scores of that slice alone.
   Their whole scores give a safe cutoff: the k-th best of them.
2. *Collect*: a whole score that reaches the cutoff has at least one slice
   that reaches the cutoff divided by the number of slices.  Only such entries
   are looked at again, against this one threshold.
3. *Resolve*: their whole scores decide.

Queries go out in blocks of ``QUERY_BLOCK``; each block meets all rows where
they lie.  A task sends at most k entries per query, also when very many rows
tie.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.operators.stored import stored

QUERY_BLOCK, QUERIES_AT_ONCE, ROWS_AT_ONCE = 16_384, 512, 4096
SLICES = 2
SCALE = 1024


def whole_numbers(ids: pa.Array, vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``floor(1024 * x)`` of every component, as matrix, with the rows' ids.

    Leaves out rows without id or vector and vectors that hold null or
    non-finite values.  Shorter vectors count as filled up with zeros.
    """
    size = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0), np.int64)
    flat = vectors.flatten()
    value = np.asarray(flat.cast(pa.float64()).to_numpy(zero_copy_only=False), np.float64)
    of = np.repeat(np.arange(len(size)), size)
    good = np.asarray(vectors.is_valid()) & np.asarray(ids.is_valid())
    good[of[~np.isfinite(value)]] = False
    width = width or int(size.max(initial=1)) or 1
    at = np.arange(len(value)) - np.repeat(np.cumsum(size) - size, size)
    out = np.zeros((len(size), width))
    fits = (at < width) & good[of]
    out[of[fits], at[fits]] = np.floor(SCALE * value[fits])
    return np.asarray(ids.fill_null(0))[good], out[good]


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best entries of each query, ties to the smaller row."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], row[rank < k], score[rank < k]


class Block:
    """A block of queries and what it looks for in a block of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.edges = np.linspace(0, vectors.shape[1], SLICES + 1).astype(int)

    def slices(self, part: slice, rows: np.ndarray) -> np.ndarray:
        """Scores by slice, query and row; sums below 2^53 are exact as doubles."""
        asked = self.vectors[part]
        if np.abs(asked).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] >= 2**53:
            asked, rows = asked.astype(np.int64), rows.astype(np.int64)
        return np.stack([asked[:, a:b] @ rows[:, a:b].T for a, b in zip(self.edges, self.edges[1:])])

    def gathered(self, part: slice, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries among the best k + 1 of a slice; one may be the query itself."""
        k = min(self.k + 1, len(ids))
        listed = np.zeros(scores.shape[1:], bool)
        for own in scores:
            np.put_along_axis(listed, np.argpartition(own, len(ids) - k, axis=1)[:, len(ids) - k :], True, axis=1)
        return np.nonzero(listed)

    def search(self, pick: Callable) -> Callable:
        """A function for ``mapInArrow`` that keeps each query's k best among the entries that ``pick`` chooses."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
            for batch in batches:
                all_ids, all_rows = whole_numbers(batch.column(0), batch.column(1), self.vectors.shape[1])
                for at in range(0, len(all_ids), ROWS_AT_ONCE):
                    ids, rows = all_ids[at : at + ROWS_AT_ONCE], all_rows[at : at + ROWS_AT_ONCE]
                    found = [held]
                    for q in range(0, len(self.ids), QUERIES_AT_ONCE):
                        part = slice(q, q + QUERIES_AT_ONCE)
                        scores = self.slices(part, rows)
                        query, row = pick(self, part, ids, scores)
                        other = self.ids[part][query] != ids[row]
                        query, row = query[other], row[other]
                        found.append((query + q, ids[row], scores[:, query, row].sum(0).astype(np.int64)))
                    held = _best(*map(np.concatenate, zip(*found)), self.k)
            columns = [held[0], self.ids[held[0]], held[1], held[2]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "query_id", "vec_id", "score"])

        return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k rows with the largest integer inner product.

    Both tables need ``vec_id`` (long) and ``embedding``; a component x counts
    as ``floor(1024 * x)``.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``.  A query never finds rows
    with its own id, and gets fewer than k rows if there are no more.  Vectors
    that are null or hold null or non-finite components take no part.  Rows
    that repeat a ``vec_id`` are found each on their own.  Queries that repeat
    one are asked once for each different vector, and each has its own ranks.
    """
    rows = vectors.select("vec_id", "embedding")
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    asked = queries.where("vec_id IS NOT NULL").where(finite).select("vec_id", "embedding").distinct()
    blocks = max(1, math.ceil(asked.count() / (QUERY_BLOCK * 0.9)))
    block_of = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    kind, out = "query long, query_id long, vec_id long, score long", []
    for i in range(blocks):
        table = asked.where(block_of == i).toArrow().combine_chunks()
        ids, matrix = whole_numbers(*(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in table.columns))
        block = Block(ids.astype(np.int64), matrix, k)

        listed = rows.mapInArrow(block.search(Block.gathered), kind).withColumn("rank", F.row_number().over(by_score))
        cutoff = {r.query: r.score for r in listed.where(F.col("rank") == k).collect()}
        # a query with fewer entries takes all rows
        least = np.array([cutoff.get(q, -math.inf) for q in range(len(block.ids))])

        def sufficient(block: Block, part: slice, ids: np.ndarray, scores: np.ndarray, least: np.ndarray = least):
            query, row = np.nonzero((scores >= least[part, None] / SLICES).any(0))
            enough = scores[:, query, row].sum(0) >= least[part][query]
            return query[enough], row[enough]

        found = rows.mapInArrow(block.search(sufficient), kind).withColumn("rank", F.row_number().over(by_score))
        found = found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        out.append(found if blocks == 1 else stored(found, "top-k"))
    return reduce(DataFrame.unionByName, out)
