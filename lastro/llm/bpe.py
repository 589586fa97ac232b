"""Byte-level BPE encoding by speculation and verification.

Most words need no merge loop.  For all new words of a batch at once:

1. *Speculate*: the longest vocabulary entry at the word's start, then at the
   start of what is left, and so on.
2. *Verify*: a token sequence is what BPE gives exactly if every two
   neighbours, taken alone, come out of BPE unchanged.  ``_stay_apart`` tests
   all pairs with array operations.
3. *Merge*: only words with a failing pair go through exact merging.

Encoded words are remembered per worker process, about ``MEMORY_WORDS`` of
them; the memory only saves time.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMORY_BITS, MEMORY_WORDS = 20, 500_000
BLOCK_CHARS = 500_000
NEVER = np.int64(1 << 40)

# FIRST[n] keeps the first n of eight bytes.
FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

OTHER, LETTER, NUMBER, SPACE = range(4)
# The characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# English contractions that form a token of their own.
CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]


def default_vocabulary(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary below ``folder`` or ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[WHITE_SPACE] = SPACE
    return out


def _letters_of_bytes() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: itself if it
    is visible, else the next free character from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_starts(text: str, cuts: np.ndarray) -> np.ndarray:
    """Where the words begin that BPE never merges across.

    ``cuts`` are positions where a new text begins; no rule looks across one.
    A word is a run of letters, of digits or of other marks, with one space
    before it if there is one; longer white space stands apart, and so do
    English contractions.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    code = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kind = character_classes()[code]
    first = np.zeros(n + 1, bool)
    first[cuts] = True
    first[0] = first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    before_word = np.zeros(n, bool)  # the last white space before something else
    before_word[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n]
    start |= before_word
    start[1:][(before_word & (code == 32))[:-1]] = False
    for at in np.flatnonzero((code == 39) & start):
        for letters in CONTRACTIONS:
            end = at + 1 + len(letters)
            if text[at + 1 : end] == letters and not first[at + 1 : end].any():
                start[at + 1 : end] = False
                if end < n:
                    start[end] = True
                break
    return np.flatnonzero(start)


class Numbers:
    """Hash table from 128-bit keys to numbers, for whole arrays of keys at once."""

    def __init__(self, bits: int):
        self.low, self.high = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.uint64)
        self.number = np.full(1 << bits, -1, np.int32)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1

    def _slot(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        mixed = (low ^ (high * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> self.shift).astype(np.int64)

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Each key's number, or -1."""
        slot = self._slot(low, high)
        out = self.number[slot]
        live = np.flatnonzero((out >= 0) & ((self.low[slot] != low) | (self.high[slot] != high)))
        while live.size:
            slot[live] = at = (slot[live] + 1) & self.mask
            out[live] = self.number[at]
            live = live[(out[live] >= 0) & ((self.low[at] != low[live]) | (self.high[at] != high[live]))]
        return out

    def add(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> None:
        """Enter distinct new keys."""
        slot, live = self._slot(low, high), np.arange(len(low))
        while live.size:
            free = live[self.number[slot[live]] < 0]
            self.number[slot[free]] = number[free]  # of several for one slot the last stays
            won = free[self.number[slot[free]] == number[free]]
            self.low[slot[won]], self.high[slot[won]] = low[won], high[won]
            waits = np.ones(len(low), bool)
            waits[won] = False
            live = live[waits[live]]
            slot[live] = (slot[live] + 1) & self.mask


class Codec:
    """Encoder and decoder for one vocabulary file of the ``tokenizers`` format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = _letters_of_bytes()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for text, i in ids.items():
            self.bytes_of[i] = text.encode() if text in self.special else bytes(byte[c] for c in text)
        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        self.decimal = [str(i).encode() for i in range(size)]
        self.single = np.zeros(256, np.int64)
        for letter, b in byte.items():
            self.single[b] = ids[letter]

        # made[t]: when merging makes token t, and from which two parts
        self.made = np.full(size, -1, np.int64)
        self.left = np.zeros(size, np.int64)
        self.right = np.zeros(size, np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        a = np.array([ids[x] for x, _ in pairs], np.int64)
        b = np.array([ids[y] for _, y in pairs], np.int64)
        whole = np.array([ids[x + y] for x, y in pairs], np.int64)
        if len(set(whole.tolist())) < len(whole):
            raise ValueError(f"{path}: a token has two merges")
        self.made[whole], self.left[whole], self.right[whole] = np.arange(len(whole)), a, b
        self.pairs, self.whole = Numbers(18), np.r_[whole, -1]
        self.rank = np.r_[np.arange(len(whole)), NEVER]  # the last is that of no merge, -1
        self.pairs.add((a << 32 | b).view(np.uint64), np.zeros(len(a), np.uint64), np.arange(len(a)))
        usable = np.ones(size, bool)
        usable[whole] = self._stay_apart(a, b, np.arange(len(whole)))
        self._plant([i for t, i in ids.items() if usable[i] and t not in self.special])
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.short, self.long, self.known = Numbers(MEMORY_BITS), {}, 0
        self.tokens, self.offsets = np.zeros(1 << 16, np.int32), np.zeros(1 << 14, np.int64)

    # --- the three steps for new words ---------------------------------

    def _plant(self, tokens: list[int]) -> None:
        """Prefix tree: ``steps`` leads from a node and a byte to the next node, ``ends[node]`` is the token that ends there.

        A hash table, because a row of 256 places for each node would be almost empty and take most of the codec's memory.
        """
        below: dict[int, int] = {}
        ends = [-1]
        for t in tokens:
            node = 0
            for x in self.bytes_of[t]:
                found = below.get(node << 8 | x)
                if found is None:
                    found = below[node << 8 | x] = len(ends)
                    ends.append(-1)
                node = found
            ends[node] = t
        self.steps = Numbers(len(below).bit_length() + 1)
        self.steps.add(np.array(list(below), np.uint64), np.zeros(len(below), np.uint64), np.array(list(below.values()), np.int32))
        self.ends = np.array(ends, np.int32)

    def _step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The next node, or -1."""
        key = node.astype(np.uint64) << np.uint64(8) | byte
        return self.steps.find(key, np.zeros(len(key), np.uint64))

    def _longest(self, flat: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every byte position the longest token that starts there, and its length."""
        token, length = self.single[flat].astype(np.int32), np.ones(len(flat), np.int32)
        live = np.arange(len(flat))
        node = self._step(np.zeros(len(flat), np.int32), flat)
        depth = 1
        while True:
            inside = live + depth < end[live]
            live, node = live[inside], node[inside]
            node = self._step(node, flat[live + depth])
            live, node = live[node >= 0], node[node >= 0]
            if not live.size:
                return token, length
            depth += 1
            hit = self.ends[node] >= 0
            token[live[hit]], length[live[hit]] = self.ends[node[hit]], depth

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """When BPE merges a with b, and into which token."""
        key = (a << 32 | b).view(np.uint64)
        found = self.pairs.find(key, np.zeros(len(key), np.uint64))
        return self.rank[found], self.whole[found]

    def _stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge across the border between tokens a and b comes before ``until``.

        Goes back through the merges that made both tokens.  At each point two
        pieces touch at the border; they exist together until one of them is
        merged away, and merge with each other if that comes first.
        """
        ok = np.ones(len(a), bool)
        at = np.arange(len(a))
        until = np.full(len(a), NEVER) if until is None else until
        while at.size:
            rank, _ = self._merge_rank(a, b)
            crosses = rank < until
            ok[at[crosses]] = False
            go = ~crosses & ((self.made[a] >= 0) | (self.made[b] >= 0))
            at, a, b = at[go], a[go], b[go]
            later = self.made[a] > self.made[b]
            # of equal merges the left one comes first
            until = np.where(later, self.made[a], self.made[b] + 1)
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
        return ok

    def _merge(self, flat: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of all given words at once: each round applies every word's earliest merge."""
        token = self.single[flat]
        done_token, done_word = [], []
        while token.size:
            rank = np.full(len(token), NEVER)
            merged = np.zeros(len(token), np.int64)
            rank[:-1], merged[:-1] = self._merge_rank(token[:-1], token[1:])
            rank[:-1][word[:-1] != word[1:]] = NEVER
            begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[begin, len(word)])
            least = np.repeat(np.minimum.reduceat(rank, begin), size)
            over = least == NEVER
            done_token.append(token[over])
            done_word.append(word[over])
            hit = (rank == least) & ~over
            # in a row of overlapping hits every second one counts
            where = np.flatnonzero(hit)
            fresh = np.r_[True, np.diff(where) > 1] if where.size else np.zeros(0, bool)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(where)), 0)) if where.size else where
            where = where[(np.arange(len(where)) - run) % 2 == 0]
            token = token.copy()
            token[where] = merged[where]
            keep = ~over
            keep[where + 1] = False
            token, word = token[keep], word[keep]
        token, word = np.concatenate(done_token), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return token[order], word[order]

    def _learn(self, flat: np.ndarray, size: np.ndarray) -> None:
        """Encode new words, given by their bytes and lengths, and remember them under the next numbers."""
        stop = np.cumsum(size)
        longest, length = self._longest(flat, np.repeat(stop, size))
        at, word = stop - size, np.arange(len(size))
        found_at, found_word = [], []
        while at.size:
            found_at.append(at)
            found_word.append(word)
            at = at + length[at]
            more = at < stop[word]
            at, word = at[more], word[more]
        at, word = np.concatenate(found_at), np.concatenate(found_word)
        order = np.argsort(at)
        at, word = at[order], word[order]
        token = longest[at].astype(np.int64)

        near = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(token[near] << 32 | token[near + 1], return_inverse=True)
        fails = ~self._stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        wrong = np.zeros(len(size), bool)
        wrong[word[near[fails]]] = True
        if wrong.any():
            of = np.repeat(np.arange(len(size)), size)
            right_token, right_word = self._merge(flat[wrong[of]], of[wrong[of]])
            token = np.r_[token[~wrong[word]], right_token]
            word = np.r_[word[~wrong[word]], right_word]
            order = np.argsort(word, kind="stable")
            token, word = token[order], word[order]
        used, known = self.offsets[self.known], self.known
        self.known += len(size)
        self.tokens = _room(self.tokens, used + len(token))
        self.offsets = _room(self.offsets, self.known + 1)
        self.tokens[used : used + len(token)] = token
        self.offsets[known + 1 : self.known + 1] = used + np.cumsum(np.bincount(word, minlength=len(size)))

    # --- whole texts ------------------------------------------------------

    def encode_block(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        if self.known > MEMORY_WORDS or self.offsets[self.known] > 4 * MEMORY_WORDS:
            self._forget()
        text = "".join(texts)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        cuts, solid = ends, []
        if self._special and self._special.search(text):
            inner, at = [], 0
            for t, end in zip(texts, ends.tolist()):
                for m in self._special.finditer(t):
                    solid.append((at + m.start(), at + m.end()))
                    inner += solid[-1]
                at = end
            cuts = np.r_[ends, np.array(inner, np.int64)]
        start = word_starts(text, cuts)
        for a, b in solid:
            start = start[(start <= a) | (start >= b)]
        number = self._number(text, start)
        count = self.offsets[number + 1] - self.offsets[number]
        total = np.cumsum(count)
        ids = self.tokens[np.repeat(self.offsets[number] - total + count, count) + np.arange(total[-1] if total.size else 0)]
        if solid:
            at = np.searchsorted(start, [a for a, _ in solid])
            ids, count = _with_specials(ids, count, at, [self.special[text[a:b]] for a, b in solid])
            total = np.cumsum(count)
        upto = np.r_[0, total][np.searchsorted(start, ends)].tolist()
        return [ids[a:b] for a, b in zip([0, *upto], upto)]

    def _number(self, text: str, start: np.ndarray) -> np.ndarray:
        """The number of each word, under which its tokens are remembered."""
        raw = text.encode()
        if len(raw) > len(text):
            code = np.frombuffer(text.encode("utf-32-le"), "<u4")
            width = 1 + (code >= 0x80).astype(np.int8) + (code >= 0x800) + (code >= 0x10000)
            start = np.r_[0, np.cumsum(width, dtype=np.int64)][start]
        size = np.diff(np.r_[start, len(raw)])
        flat = np.frombuffer(raw + bytes(16), np.uint8)
        eight = np.ndarray(len(raw) + 9, "<u8", flat, strides=(1,))  # the eight bytes from each position on
        low = eight[start] & FIRST[np.minimum(size, 8)]
        high = eight[start + 8 * (size > 8)] & FIRST[np.clip(size - 8, 0, 7)] | size.astype(np.uint64) << np.uint64(56)
        number = self.short.find(low, high)
        is_long = size > 15
        number[is_long] = 0
        new = np.flatnonzero(number < 0)
        if new.size:
            order = new[np.lexsort((low[new], high[new]))]
            first = np.r_[True, (low[order[1:]] != low[order[:-1]]) | (high[order[1:]] != high[order[:-1]])]
            one = order[first]
            stop = np.cumsum(size[one])
            self.short.add(low[one], high[one], self.known + np.arange(len(one)))
            number[order] = self.known + np.cumsum(first) - 1
            self._learn(flat[np.repeat(start[one] - stop + size[one], size[one]) + np.arange(stop[-1])], size[one])
        where = np.flatnonzero(is_long)
        if where.size:
            words = [raw[a : a + n] for a, n in zip(start[where].tolist(), size[where].tolist())]
            new_words = [w for w in dict.fromkeys(words) if w not in self.long]
            if new_words:
                self.long.update(zip(new_words, range(self.known, self.known + len(new_words))))
                self._learn(np.frombuffer(b"".join(new_words), np.uint8), np.fromiter(map(len, new_words), np.int64))
            number[where] = [self.long[w] for w in words]
        return number

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text in turn; null counts as empty.  Works through blocks of texts, so that memory stays bounded."""
        block, chars = [], 0
        for t in texts:
            block.append(t or "")
            chars += len(block[-1])
            if chars >= BLOCK_CHARS:
                yield from self.encode_block(block)
                block, chars = [], 0
        if block:
            yield from self.encode_block(block)

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def _room(values: np.ndarray, size: int) -> np.ndarray:
    while len(values) < size:
        values = np.concatenate([values, np.zeros_like(values)])
    return values


def _with_specials(ids, count, at, special):
    """Replace what the words ``at`` were encoded as by one special token each."""
    of = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    ids, keep = ids.copy(), np.ones(len(ids), bool)
    keep[np.isin(of, at)] = False
    keep[first[at]] = True
    ids[first[at]] = special
    count = count.copy()
    count[at] = 1
    return ids[keep], count


@functools.cache
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once per Python process."""
    return Codec(path)


def encoded_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: Column | str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and give digests of both.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8).  A null text
    counts as empty; the digests are then those of the empty string.  Each row
    stands alone: repeated rows come out repeated, an empty table stays empty.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text") if isinstance(text, str) else text.alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(vocabulary)
        for batch in batches:
            n, ids_sha, text_sha = [], [], []
            for ids in c.encode(t.as_py() for t in batch.column("text")):
                ids = ids.tolist()
                n.append(len(ids))
                ids_sha.append(hashlib.sha256(b",".join(map(c.decimal.__getitem__, ids))).hexdigest())
                decoded = c.decode_bytes(ids).decode("utf-8", "replace")
                text_sha.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(digest, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("key", key)
