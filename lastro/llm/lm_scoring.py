"""Cross-entropy difference between two n-gram language models.

The target model counts the documents one wants more of, the background model
counts all documents.  Both are models of word pairs with one vocabulary, one
order and one smoothing, so their losses can be compared word by word.  A
document's score is the mean difference of the two losses: the lower, the more
it reads like the target documents.

A document's own text is taken out of both models' counts while it is scored,
so target documents have no advantage over others of the same kind.

Every word and every pair of the corpus has its own counts, so the models grow
with the corpus and no machine holds them whole.  Documents are put into
blocks.  A block sends each different word and pair once, with its counts, to
the bucket that its hash belongs to.  The buckets add up what all blocks sent
and answer each block for what it asked, in the same order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.stored import stored

# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# A run of letters and digits; each character of the scripts above and each sign stands alone.
WORD = re.compile(rf"[^\W{UNSPACED}]+|\S")
EDGE = 1  # before and after a text
SMOOTHING = 0.1  # added to the count of every word
BACKING = 5.0  # how many pairs the estimate from single words counts for
BLOCK_BYTES, LONG_TEXT = 8_000_000, 1_000_000


class _Codes(dict):
    """Odd 64-bit hashes of words."""

    def __missing__(self, word: str) -> int:
        code = self[word] = xxhash.xxh64_intdigest(word.encode()) | 1
        return code


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed by byte position."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Put documents into compressed blocks, each closed by the document that brings it to ``limit`` bytes of text."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    number = TaskContext.get().partitionId() << 32

    def block(held: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=options) as writer:
            for part in held:
                writer.write_batch(part)
        return pa.RecordBatch.from_pydict({"block": [number], "bytes": [size], "docs": [sink.getvalue().to_pybytes()]})

    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        total = size + np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows and total[-1] >= limit:
            end = int(np.searchsorted(total, limit)) + 1
            yield block([*held, batch.slice(begin, end - begin)], int(total[end - 1]))
            held, begin, total, number = [], end, total - total[end - 1], number + 1
        if begin < batch.num_rows:
            held.append(batch.slice(begin))
        size = int(total[-1])
    if held:
        yield block(held, size)


class _Grams(NamedTuple):
    """The words of a block's documents, each text followed by ``EDGE``."""

    doc_id: pa.ChunkedArray
    is_target: np.ndarray
    length: np.ndarray  # words of each document
    keys: np.ndarray  # the different words (odd) and pairs (even), sorted
    word: np.ndarray  # where each word is among the keys
    pair: np.ndarray  # and where the pair of the word before and this one is


def _grams(docs: bytes) -> _Grams:
    table, codes, found = pa.ipc.open_stream(docs).read_all(), _Codes(), []
    for text in table.column("text"):
        text = text.as_py() or ""
        words = WORD.findall(text) if len(text) < LONG_TEXT else (m[0] for m in WORD.finditer(text))
        found += [np.fromiter(map(codes.__getitem__, words), np.uint64), np.array([EDGE], np.uint64)]
    length = np.array([len(f) + 1 for f in found[::2]])
    word = np.concatenate(found)
    pair = np.concatenate([word[-1:], word[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + word
    pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    pair = (pair ^ (pair >> np.uint64(32))) & ~np.uint64(1)
    keys, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
    is_target = pc.fill_null(table.column("is_target"), False).to_numpy().astype(np.int64)
    return _Grams(table.column("doc_id"), is_target, length, keys, at[: len(word)], at[len(word) :])


def _within(doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How often each entry's key occurs in its own document."""
    _, at, n = np.unique(doc * (key.max() + 1) + key, return_inverse=True, return_counts=True)
    return n[at]


def _asked(blocks: DataFrame, buckets: int) -> DataFrame:
    """What each block sends to each bucket: its keys and their counts in target documents and in all."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(batch.column("block").to_pylist(), batch.column("docs")):
                g = _grams(docs.as_py())
                wanted = np.repeat(g.is_target, g.length)
                both = np.concatenate([g.word, g.pair])
                background = np.bincount(both)
                target = np.bincount(both, np.concatenate([wanted, wanted])).astype(np.int64)
                bucket = ((g.keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                names, begins = np.unique(bucket, return_index=True)
                ranges = [slice(a, b) for a, b in zip(begins, [*begins[1:], len(bucket)])]
                columns = {
                    "bucket": names,
                    "block": [number] * len(names),
                    "keys": [_packed(np.diff(g.keys[r], prepend=np.uint64(0))) for r in ranges],
                    "target": [_packed(target[r]) for r in ranges],
                    "background": [_packed(background[r]) for r in ranges],
                }
                yield pa.RecordBatch.from_pydict(columns)

    return blocks.select("block", "docs").mapInArrow(ask, "bucket long, block long, keys binary, target binary, background binary")


def _answer(asked: pa.Table) -> pa.Table:
    """Add up a bucket's counts and give each block the sums of its keys.

    The first row also has the bucket's number of different words and the
    numbers of words in target documents and in all.
    """
    keys = [np.cumsum(_unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in asked.column("keys")]
    ends = np.cumsum([len(k) for k in keys])
    different, at = np.unique(np.concatenate(keys), return_inverse=True)
    is_word = different & np.uint64(1) == 1
    out = {"bucket": asked.column("bucket"), "block": asked.column("block")}
    first = {"words": int(is_word.sum())}
    for name in ("target", "background"):
        counts = np.concatenate([_unpacked(c.as_py(), np.int64) for c in asked.column(name)])
        sums = np.bincount(at, counts).astype(np.int64)
        first["all_" + name] = int(sums[is_word].sum())
        out[name] = [_packed(s) for s in np.split(sums[at], ends[:-1])]
    return pa.table(out | {name: [value] + [0] * (len(keys) - 1) for name, value in first.items()})


def cross_entropy_difference(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every whole document by target loss minus background loss, per word.

    ``docs`` needs ``doc_id``, ``text`` and a boolean ``is_target``, null
    meaning false.  Returns ``doc_id``, ``n_tokens`` (words, signs and the end
    of the text), ``target_loss``, ``background_loss`` (nats per token) and
    ``score``.  A null text counts as empty and has one token, its end.  Rows
    that repeat are counted and scored each time.  Without any target document
    the target model is uniform.  ``block_bytes`` of text are worked on at once.
    """
    rows = docs.select("doc_id", "text", "is_target")
    blocks = stored(rows.mapInArrow(partial(_blocks, limit=block_bytes), "block long, bytes long, docs binary"), "scored-documents")
    buckets = 1 + (blocks.agg(F.sum("bytes")).first()[0] or 0) // (2 * block_bytes)
    kind = "bucket long, block long, target binary, background binary, words long, all_target long, all_background long"
    answers = stored(_asked(blocks, buckets).groupBy("bucket").applyInArrow(_answer, kind), "language-models")
    words, *totals = (n or 0 for n in answers.agg(F.sum("words"), F.sum("all_target"), F.sum("all_background")).first())

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        g = _grams(block.column("docs")[0].as_py())
        answers = answers.sort_by("bucket")
        doc = np.repeat(np.arange(len(g.length)), g.length)
        own_word, own_pair = _within(doc, g.word), _within(doc, g.pair)
        # each text follows an edge, and has one itself
        before, own_before = np.roll(g.word, 1), np.roll(own_word, 1)
        losses = []
        for name, total, inside in (("target", totals[0], g.is_target[doc]), ("background", totals[1], 1)):
            counts = np.concatenate([_unpacked(c.as_py(), np.int64) for c in answers.column(name)])
            alone = (counts[g.word] - inside * own_word + SMOOTHING) / (total - inside * g.length[doc] + SMOOTHING * words)
            seen, context = counts[g.pair] - inside * own_pair, counts[before] - inside * own_before
            losses.append(np.bincount(doc, np.log((context + BACKING) / (seen + BACKING * alone))) / g.length)
        t, b = losses
        return pa.table([g.doc_id, g.length, t, b, t - b], ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_tokens long, target_loss double, background_loss double, score double"
    by_block = answers.select("bucket", "block", "target", "background").groupBy("block")
    return blocks.select("block", "docs").groupBy("block").cogroup(by_block).applyInArrow(score, schema)
