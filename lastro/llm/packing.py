"""Packing of tokenised documents into fixed windows by the sum-of-squares rule.

Documents arrive one by one.  Whole windows are cut off long documents; the
rest of a document goes to the fill level for which the sum over all levels of
(number of partly filled windows at that level) squared becomes smallest.  A
level array holds these numbers.  The rule keeps windows spread over many
levels, so that later documents find one that they fill exactly.

Every partition packs its own rows, which needs no shuffle.  At its end the
partly filled windows are poured together, cutting documents where a window is
full, so that a partition leaves one partly filled window at most.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.llm.bpe import codec

NONE = np.int64(1 << 60)


class SumOfSquares:
    """Online packing of lengths into windows of ``capacity``."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.level = np.zeros(capacity + 1, np.int64)  # partly filled windows by fill level
        self.at_level: dict[int, list[int]] = defaultdict(list)
        self.windows = 0

    def place(self, length: int) -> tuple[int, int]:
        """The window that takes ``length`` more, and its fill before."""
        before, after = self.level[: self.capacity + 1 - length], self.level[length:]
        # Raising a window from one level to another changes the sum of
        # squares by 2 * (after - before + 1).  Full windows don't count, and
        # a new window leaves no level.
        change = np.where(before > 0, after - before + 1, NONE) * 2
        change[-1] = 1 - 2 * before[-1] if before[-1] else NONE
        change[0] = 2 * after[0] + 1 if length < self.capacity else 0
        fill = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals the fullest
        if fill:
            window = self.at_level[fill].pop()
            self.level[fill] -= 1
        else:
            window, self.windows = self.windows, self.windows + 1
        if fill + length < self.capacity:
            self.level[fill + length] += 1
            self.at_level[fill + length].append(window)
        return window, fill


def pack(lengths: Iterator[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document number, start, length, window, offset) of all documents, each window complete before its pieces come."""
    rule = SumOfSquares(capacity)
    waiting: dict[int, list[tuple[int, int, int]]] = defaultdict(list)

    def closed(window: int) -> Iterator[tuple[int, int, int, int, int]]:
        offset = 0
        for doc, start, length in waiting.pop(window):
            yield doc, start, length, window, offset
            offset += length

    for doc, total in enumerate(lengths):
        start = 0
        while start < total:
            length = min(capacity, total - start)
            window, fill = rule.place(length)
            waiting[window].append((doc, start, length))
            if fill + length == capacity:
                yield from closed(window)
            start += length

    left, window, room = [p for w in sorted(waiting) for p in waiting[w]], rule.windows, capacity
    waiting.clear()
    for doc, start, length in left:
        while length:
            part = min(length, room)
            waiting[window].append((doc, start, part))
            start, length, room = start + part, length - part, room - part
            if not room:
                yield from closed(window)
                window, room = window + 1, capacity
    if waiting:
        yield from closed(window)


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Tokenise all documents, end each with ``end_id``, and pack them.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and is
    packed as its end token alone.  Returns one row per piece: ``doc_id``,
    ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``,
    ``offset`` and, unless ``with_ids`` is false, the token ``ids`` themselves.
    Repeated rows are packed each time; an empty table gives no pieces.
    Sequence numbers are unique but not gapless: the upper bits name the
    partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        c = codec(vocabulary)
        held: dict[int, list] = {}  # documents with pieces to come: id, token ids, tokens not yet given out

        def lengths() -> Iterator[int]:
            number = 0
            for batch in batches:
                keys = batch.column("doc_id").to_pylist()
                for key, ids in zip(keys, c.encode(t.as_py() for t in batch.column("text"))):
                    ids = np.append(ids, np.int32(end_id)).astype("<i4")
                    held[number] = [key, ids, len(ids)]
                    number += 1
                    yield len(ids)

        rows: list[tuple] = []
        for doc, start, length, window, offset in pack(lengths(), capacity):
            key, ids, left = held[doc]
            piece = ids[start : start + length]
            rows.append((key, start, length, zlib.crc32(piece.tobytes()), len(ids), first + window, offset, piece))
            if left == length:
                del held[doc]
            else:
                held[doc][2] = left - length
            if len(rows) == 1024:
                yield _batch(rows, kinds)
                rows = []
        if rows:
            yield _batch(rows, kinds)

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", ids array<int>" * with_ids
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _batch(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    *columns, pieces = zip(*rows)
    arrays = [pa.array(c, f.type) for c, f in zip(columns, kinds)]
    if len(kinds) > len(arrays):
        bounds = pa.array(np.r_[0, np.cumsum([len(p) for p in pieces])], pa.int32())
        arrays.append(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(pieces), pa.int32())).cast(kinds[-1].type))
    return pa.RecordBatch.from_arrays(arrays, schema=kinds)
