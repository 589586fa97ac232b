"""Removal of repeated passages with distributed suffix sorting.

A byte goes if it lies in a string of ``width`` bytes that also starts in a
document with a smaller id.  Sorting every suffix of a large corpus would move
each byte many times, so suffixes are sorted only where something may repeat:

1. Every window of ``width`` bytes has one anchor, the 16-byte string in it
   with the smallest hash.  Neighbouring windows mostly share it, and equal
   windows have equal anchors.  Blocks of documents send their anchors' hashes
   to buckets, which answer with one bit each: seen elsewhere or not.
2. Windows with a repeated anchor go to the anchor's bucket, neighbours as one
   string.  A block sends equal strings once, with their smallest document, so
   a passage that very many documents share stays small.  The bucket sorts the
   suffixes of all strings by their first 16 bytes at once, and then refines
   each group with a common beginning by 8 more bytes at a time.  Equal windows
   are then neighbours, and the bucket answers which of them begin in a smaller
   document.
3. Every block cuts out what its windows cover.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.operators.stored import stored
from lastro.session import scratch_path

# Small enough that a block's arrays take little memory, and large enough that
# a passage which many documents share is sent rarely.
BLOCK_BYTES, BLOCKS_PER_BUCKET, BLOCKS_PER_TASK = 1_000_000, 16, 16
# Anchors are short, so a bucket takes those of many blocks: fewer and larger messages.
BLOCKS_PER_ANCHOR_BUCKET = 32
ANCHOR = 16
STRETCH = 1 << 14
UPPER = np.uint64(0xFFFFFFFF00000000)
LAST = np.iinfo(np.int64).max
# HEAD[n] keeps the first n of eight bytes, read as one big-endian number.
HEAD = np.array([(2**64 - 1) >> 8 * (8 - n) << 8 * (8 - n) for n in range(9)], np.uint64)
RESULTS = ("kept", "n_bytes", "n_removed", "n_spans")


def _words(flat: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes from every position on as one number; ``flat`` ends with spare bytes."""
    return np.ndarray(len(flat) - 7, kind, flat, strides=(1,))


def _rolling_minimum(x: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[: len(x) - (width - step)], x[width - step :]) if width > step else x


def suffix_order(flat: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings that begin at ``start``; returns their order and, along it, numbers that equal strings share."""
    length = np.broadcast_to(np.asarray(length, np.int64), len(start))
    words = _words(flat, ">u8")
    most = int(length.max(initial=0))

    def word(which: np.ndarray, depth: int) -> np.ndarray:
        inside = np.clip(length[which] - depth, 0, 8)
        return words[np.where(inside > 0, start[which] + depth, 0)].astype(np.uint64) & HEAD[inside]

    everything = np.arange(len(start))
    first, second = word(everything, 0), word(everything, 8)
    order = np.lexsort((second, first))
    fresh = np.r_[True, (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])][: len(order)]
    for depth in [*range(16, most, 8), None]:  # at last, the length tells strings from those that go on with zeros
        begin = np.flatnonzero(fresh)
        size = np.diff(np.r_[begin, len(order)])
        tied = np.flatnonzero(np.repeat(size > 1, size))
        if not tied.size:
            break
        value = length[order[tied]] if depth is None else word(order[tied], depth)
        edge = np.flatnonzero(fresh[tied])
        branches = np.minimum.reduceat(value, edge) != np.maximum.reduceat(value, edge)
        group = np.repeat(np.arange(len(edge)), np.diff(np.r_[edge, len(tied)]))
        here = np.flatnonzero(branches[group])
        if here.size:
            inner = here[np.lexsort((value[here], group[here]))]
            order[tied[here]] = order[tied[inner]]
            value, group = value[inner], group[inner]
            fresh[tied[here[1:]]] |= (value[1:] != value[:-1]) | (group[1:] != group[:-1])
    return order, np.cumsum(fresh) - 1


class Texts:
    """The UTF-8 bytes of a block's texts, one after the other; text i ends at ``bounds[i + 1]``."""

    def __init__(self, batch: pa.RecordBatch):
        raw = [t.as_buffer() if t.is_valid else b"" for t in batch.column("text").cast(pa.binary())]
        self.flat = np.frombuffer(b"".join([*raw, bytes(16)]), np.uint8)
        self.bounds = np.r_[0, np.cumsum([len(t) for t in raw], dtype=np.int64)]
        # a document without id comes after all others
        self.ids = np.asarray(batch.column("doc_id").cast(pa.int64()).fill_null(LAST))


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of sixteen bytes, given as two numbers."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


class Windows(Texts):
    """The windows of a block of texts, as runs of neighbours with one anchor."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        super().__init__(batch)
        n = max(0, len(self.flat) - 16 - width + 1)
        words, reach = _words(self.flat, "<u8"), width - ANCHOR
        anchor = np.zeros(n, np.int64)
        for at in range(0, n, STRETCH):  # short stretches stay in the processor's cache
            end = min(at + STRETCH, n) + reach
            # upper half: hash; lower half: position, so that the first of equals wins
            key = _mix(words[at:end], words[at + 8 : end + 8]) & UPPER | np.arange(end - at, dtype=np.uint64)
            anchor[at : end - reach] = at + (_rolling_minimum(key, reach + 1) & ~UPPER).astype(np.int64)
        inside = np.ones(n, bool)  # windows that cross the end of a text don't count
        for end in self.bounds[1:].tolist():
            inside[max(0, end - width + 1) : end] = False
        change = np.flatnonzero(np.r_[n > 0, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]), n > 0][: n + 1])
        good = inside[change[:-1]]
        self.start, self.count = change[:-1][good], np.diff(change)[good]
        anchor = anchor[self.start]
        self.pivot = anchor - self.start
        # anchors have small hashes, so they are hashed again to fill all buckets alike
        first = _mix(words[anchor], words[anchor + 8])
        self.hash = _mix(first, first)
        self.doc = np.searchsorted(self.bounds, self.start, "right") - 1


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)]]


def _by_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket's part of the sorted hashes begins, and the end."""
    return np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "bucket": pa.int64(), "data": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[n]) for c, n in zip(zip(*rows), names)], names)


def _load(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def table_buckets(size: int, least: int, most: int) -> int:
    """In how many buckets to store blocks of ``size`` bytes together.

    With fewer buckets than a shuffle has partitions (``least``) Spark would
    shuffle the blocks again for each join.  Beyond ``most``, tasks get more
    blocks each.
    """
    return min(max(math.ceil(size / BLOCK_BYTES / BLOCKS_PER_TASK), least), most)


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in compressed blocks of about ``BLOCK_BYTES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.asarray(pc.binary_length(batch.column("text")).fill_null(0), np.int64)
            part = np.cumsum(size) // BLOCK_BYTES
            edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if a < b:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                        out.write_batch(batch.slice(a, b - a))
                    yield _batch([(number, sink.getvalue().to_pybytes())], ["block", "data"])
                    number += 1

    blocks = docs.mapInArrow(run, "block long, data binary")
    # Answers come back to the blocks twice.  Blocks stored in buckets stay
    # where they are for both joins, and only the answers move.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spark = docs.sparkSession
    parts = table_buckets(size, *(int(spark.conf.get(f"spark.sql.{name}")) for name in ("shuffle.partitions", "sources.bucketing.maxBuckets")))
    name = f"passage_blocks_{uuid.uuid4().hex}"
    writer = blocks.repartition(parts, "block").write.bucketBy(parts, "block").format("parquet")
    writer.option("path", scratch_path(spark, "passage-buckets")).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the plan keeps the files, which stay
    return table


def _send_anchors(width: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                hashes = _distinct(Windows(_load(data.as_py()), width).hash)
                edge = _by_bucket(hashes, bits)
                # the bucket is known, and 40 more bits tell hashes apart well enough for a first look
                short = (hashes << np.uint64(bits) >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
                rows = [(i, block, short[a:b].tobytes()) for i, (a, b) in enumerate(zip(edge, edge[1:])) if a < b]
                if rows:
                    yield _batch(rows, ["bucket", "block", "data"])

    return run


def _answer_anchors(sent: pa.Table) -> pa.Table:
    """One bit for each anchor of each block: does another block have it?"""
    data = sent.column("data").to_pylist()
    raw = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 5)
    value = np.zeros((len(raw), 8), np.uint8)
    value[:, :5] = raw
    value = value.view("<u8").ravel()
    order = np.argsort(value)
    ranked = value[order]
    same = np.r_[False, ranked[1:] == ranked[:-1], False]
    seen = np.zeros(len(value), bool)
    seen[order] = same[1:] | same[:-1]
    edge = np.r_[0, np.cumsum([len(d) // 5 for d in data])]
    bits = [np.packbits(seen[a:b]).tobytes() for a, b in zip(edge, edge[1:])]
    return pa.table({"block": sent.column("block"), "bucket": sent.column("bucket"), "data": pa.array(bits, pa.binary())})


def _gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    stop = np.cumsum(size)
    return flat[np.repeat(start - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)]


def _send_strings(width: int, anchor_bits: int, bits: int):
    """Send the strings of runs with a repeated anchor, and note in bucket -1 which run waits for which answer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            for block, data, answers in zip(batch.column("block").to_pylist(), batch.column("data"), batch.column("answers").to_pylist()):
                w = Windows(_load(data.as_py()), width)
                hashes = _distinct(w.hash)
                which = np.searchsorted(hashes, w.hash)
                repeated = np.zeros(len(hashes), bool)
                edge = _by_bucket(hashes, anchor_bits)
                for a in answers or []:
                    begin, end = edge[a["bucket"]], edge[a["bucket"] + 1]
                    repeated[begin:end] = np.unpackbits(np.frombuffer(a["data"], np.uint8), count=end - begin)
                # or two documents of this block have it
                low, high = np.full(len(hashes), len(w.ids)), np.full(len(hashes), -1)
                np.minimum.at(low, which, w.doc)
                np.maximum.at(high, which, w.doc)
                run_of = np.flatnonzero((repeated | (low != high))[which])
                if not run_of.size:
                    continue
                start, count, doc = w.start[run_of], w.count[run_of], w.ids[w.doc[run_of]]
                order, string = suffix_order(w.flat, start, count + width - 1)
                first = np.flatnonzero(np.r_[True, string[1:] != string[:-1]])
                least = np.minimum.reduceat(doc[order], first)
                one = order[first]
                # strings in the order of their buckets
                bucket = (w.hash[run_of][one] >> np.uint64(64 - bits)).astype(np.int64)
                by_bucket = np.argsort(bucket, kind="stable")
                place = np.empty_like(by_bucket)
                place[by_bucket] = np.arange(len(by_bucket))
                entry = np.empty(len(run_of), np.int64)
                entry[order] = place[string]
                one, least, bucket = one[by_bucket], least[by_bucket], bucket[by_bucket]
                later = doc > least[entry]  # an earlier document of this block has the whole string
                note = [start.astype("<i4"), entry.astype("<i4"), count.astype(np.uint8), later.astype(np.uint8)]
                rows = [(-1, block, squeeze(b"".join(x.tobytes() for x in note)))]
                edge = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
                for a, b in zip(edge, edge[1:]):
                    part = one[a:b]
                    size = count[part] + width - 1
                    text = _gather(w.flat, start[part], size)
                    head = [np.array([b - a], "<i8"), least[a:b].astype("<i8"), count[part].astype(np.uint8), w.pivot[run_of[part]].astype(np.uint8)]
                    rows.append((int(bucket[a]), block, squeeze(b"".join(x.tobytes() for x in [*head, text]))))
                yield _batch(rows, ["bucket", "block", "data"])

    return run


def _answer_strings(width: int):
    def answer(sent: pa.Table) -> pa.Table:
        """For each string of each block one bit per window: does it begin in a smaller document?"""
        least, count, pivot, text, many = [], [], [], [], []
        for data in sent.column("data").to_pylist():
            data = zstandard.ZstdDecompressor().decompress(data)
            n = int.from_bytes(data[:8], "little")
            many.append(n)
            least.append(np.frombuffer(data, "<i8", n, 8))
            count.append(np.frombuffer(data, np.uint8, n, 8 + 8 * n))
            pivot.append(np.frombuffer(data, np.uint8, n, 8 + 9 * n))
            text.append(np.frombuffer(data, np.uint8, -1, 8 + 10 * n))
        flat = np.concatenate([*text, np.zeros(16, np.uint8)])
        least, count, pivot = np.concatenate(least), np.concatenate(count).astype(np.int64), np.concatenate(pivot).astype(np.int64)
        size = count + width - 1
        start = np.cumsum(size) - size

        # equal strings of several blocks: all but the smallest document's are repeated in full
        order, string = suffix_order(flat, start, size)
        first = np.flatnonzero(np.r_[True, string[1:] != string[:-1]])
        smallest = np.minimum.reduceat(least[order], first)
        full = (np.uint64(1) << count.astype(np.uint64)) - np.uint64(1)
        bits = np.zeros(len(least), np.uint64)
        again = least[order] > smallest[string]
        bits[order[again]] = full[order[again]]

        # windows of different strings can be equal only if the anchors are
        one = order[first]
        by_anchor, anchor = suffix_order(flat, start[one] + pivot[one], ANCHOR)
        shared = np.bincount(anchor)[anchor] > 1
        one, owner = one[by_anchor[shared]], smallest[by_anchor[shared]]
        if one.size:
            found = np.zeros(len(one), np.uint64)
            # Equal windows have their anchor at the same place, so each place is
            # sorted on its own, which bounds the memory that a common anchor takes.
            for place in range(width - ANCHOR + 1):
                window = pivot[one] - place
                has = np.flatnonzero((window >= 0) & (window < count[one]))
                if has.size < 2:
                    continue
                by_text, group = suffix_order(flat, start[one[has]] + window[has], width)
                by_text = has[by_text]
                begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
                hit = by_text[np.minimum.reduceat(owner[by_text], begin)[group] < owner[by_text]]
                found[hit] |= np.uint64(1) << window[hit].astype(np.uint64)
            # the string's smallest document gets this answer; for others everything is repeated
            whole = np.zeros(len(first), np.uint64)
            whole[by_anchor[shared]] = found
            bits[order] |= whole[string]

        edge = np.r_[0, np.cumsum(many)]
        squeeze = zstandard.ZstdCompressor(3).compress
        data = [squeeze(bits[a:b].astype("<u8").tobytes()) for a, b in zip(edge, edge[1:])]
        return pa.table({"block": sent.column("block"), "bucket": sent.column("bucket"), "data": pa.array(data, pa.binary())})

    return answer


def _cut(width: int, schema: pa.Schema, as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for data, answers in zip(batch.column("data"), batch.column("answers").to_pylist()):
                docs = _load(data.as_py())
                w = Texts(docs)
                covered = np.zeros(len(w.flat) + 1, np.int32)  # how many windows begin less those that end
                answers = sorted(answers or [], key=lambda a: a["bucket"])
                if answers:
                    note = expand(answers[0]["data"])
                    n = len(note) // 10
                    start, entry = np.frombuffer(note, "<i4", n), np.frombuffer(note, "<i4", n, 4 * n)
                    count = np.frombuffer(note, np.uint8, n, 8 * n).astype(np.int64)
                    later = np.frombuffer(note, np.uint8, n, 9 * n) > 0
                    bits = np.frombuffer(b"".join(expand(a["data"]) for a in answers[1:]), "<u8")[entry]
                    bits = np.where(later, (np.uint64(1) << count.astype(np.uint64)) - np.uint64(1), bits)
                    of = np.repeat(np.arange(n), count)
                    window = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
                    gone = (bits[of] >> window.astype(np.uint64) & np.uint64(1)) > 0
                    begin = (start[of] + window)[gone]
                    np.add.at(covered, begin, 1)
                    np.add.at(covered, begin + width, -1)
                removed = np.cumsum(covered, dtype=np.int32)[: len(w.flat) - 16] > 0
                bounds = w.bounds
                total = np.r_[0, np.cumsum(removed)]
                starts = removed & ~np.r_[False, removed[:-1]][: len(removed)]
                starts[bounds[:-1][bounds[:-1] < len(starts)]] = removed[bounds[:-1][bounds[:-1] < len(starts)]]
                spans = np.r_[0, np.cumsum(starts)]
                n_removed = total[bounds[1:]] - total[bounds[:-1]]
                if as_text and len(removed):  # what is left of a character goes with the rest of it
                    character = np.flatnonzero(np.r_[True, (w.flat[1 : len(removed)] & 0xC0) != 0x80])
                    removed = np.repeat(np.logical_or.reduceat(removed, character), np.diff(np.r_[character, len(removed)]))
                left = (bounds - np.r_[0, np.cumsum(removed)][bounds]).astype(np.int32)
                kept = pa.Array.from_buffers(
                    pa.string() if as_text else pa.binary(), docs.num_rows, [None, pa.py_buffer(left.tobytes()), pa.py_buffer(w.flat[: len(removed)][~removed].tobytes())]
                )
                more = [kept.cast(schema.field("kept").type), np.diff(bounds), n_removed, spans[bounds[1:]] - spans[bounds[:-1]]]
                own = [docs.column(f.name).cast(f.type) for f in schema if f.name not in RESULTS]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(x) for x in more)], schema=schema)

    return run


def without_repeated_passages(docs: DataFrame, width: int = 50, as_text: bool = False) -> DataFrame:
    """Cut out every byte in a string of ``width`` bytes that also starts in a document with a smaller id.

    ``docs`` needs an integer ``doc_id`` and ``text``; all columns are kept.
    Adds ``kept`` (the remaining UTF-8 bytes; a cut may split a character, and
    with ``as_text`` the column is a string without such split characters),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs), in place of
    columns of these names.  Strings are judged on the input, overlaps count,
    and none crosses two documents.  A null text counts as empty.  A null
    ``doc_id`` comes after all others; rows with one id are one document and
    don't cut each other.  ``width`` may be 24 to 78.
    """
    columns = [c for c in docs.columns if c.lower() not in RESULTS]
    docs = docs.select(*(F.col(f"`{c}`") for c in columns))
    blocks = _blocks(docs)
    # the number of buckets follows the corpus, so that each fits a task at every size
    n_blocks = blocks.count()
    anchor_bits, bits = (max(1, math.ceil(math.log2(n_blocks / n + 1))) for n in (BLOCKS_PER_ANCHOR_BUCKET, BLOCKS_PER_BUCKET))
    kind = "bucket long, block long, data binary"
    reply = "block long, bucket long, data binary"

    def answered(answers: DataFrame) -> DataFrame:
        by_block = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "data")).alias("answers"))
        return blocks.join(by_block, "block", "left")

    anchors = blocks.mapInArrow(_send_anchors(width, anchor_bits), kind).groupBy("bucket").applyInArrow(_answer_anchors, reply)
    strings = stored(answered(anchors).mapInArrow(_send_strings(width, anchor_bits, bits), kind), "passage-strings")
    found = strings.where("bucket >= 0").groupBy("bucket").applyInArrow(_answer_strings(width), reply)
    notes = strings.where("bucket < 0").select("block", "bucket", "data")
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long").fields])
    return answered(notes.union(found)).mapInArrow(_cut(width, to_arrow_schema(schema), as_text), schema)
