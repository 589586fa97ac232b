"""SentencePiece encoding that keeps track of where every piece comes from.

1. *Normalise*: at every character the longest key of the model's compiled
   character map is replaced.  Each resulting character remembers the byte of
   the source where its key begins.
2. *Encode*: characters merge into pieces, the best score first.  Where no
   piece has a space after another character, or a letter beside something
   else, texts fall apart into words.  New words of a block of texts are merged
   together with array operations, and remembered.  Characters without a piece
   become one piece for each byte.
3. *Project*: the characters that a piece spans lead back to its source bytes.

Texts are independent of each other, so nothing is shuffled.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_file

from lastro.llm.bpe import Numbers

MEMORY_WORDS, BLOCK_CHARS = 500_000, 1_000_000
LONG = 64  # longer words are merged one by one, in a time that grows little faster than they do
SPACE, LETTER, OTHER = "▁", r"[^\W\d_²³¹]", r"[\W\d_²³¹]"  # superscript digits are no letters
RESULTS = ("token_ids", "token_bounds", "decoded")
Piece = model_file.ModelProto.SentencePiece

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


def default_model(folder: str | None = None) -> str:
    """The 32k model below ``folder`` or ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Normalizer:
    """Longest-prefix replacement through a compiled character map, with the source of every character.

    The map is a double-array trie, stored after its size in bytes and before
    the replacements, which end with a zero byte each.  An entry of the array
    holds its label in bits 0 to 7 and 31, whether a key ends there in bit 8,
    and the distance to its children from bit 10 on, times 256 if bit 9 is set.
    """

    def __init__(self, spec):
        blob = spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little")
        self.trie = np.frombuffer(blob, "<u4", size // 4, 4).astype(np.int64) if blob else None
        self.replacements = blob[4 + size :]
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def _children(self, entry: np.ndarray) -> np.ndarray:
        return entry >> 10 << ((entry & 1 << 9) >> 6)

    def _matches(self, raw: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every start the length of the longest key there (0: none) and where its replacement begins."""
        length, value = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        live, depth = np.arange(len(start)), 0
        node = np.full(len(start), self._children(self.trie[:1])[0])
        while live.size:
            inside = start[live] + depth < len(raw)
            live, node = live[inside], node[inside]
            byte = raw[start[live] + depth]
            node = node ^ byte
            entry = self.trie[node]
            fits = (entry & (1 << 31 | 0xFF)) == byte
            live, node, entry = live[fits], node[fits], entry[fits]
            node, depth = node ^ self._children(entry), depth + 1
            ends = (entry >> 8 & 1) > 0
            length[live[ends]], value[live[ends]] = depth, self.trie[node[ends]] & 0x7FFFFFFF
        return length, value

    def _replaced(self, text: str, offset: np.ndarray) -> tuple[str, np.ndarray]:
        raw = np.frombuffer(text.encode(), np.uint8).astype(np.int64)
        length, value = self._matches(raw, offset[:-1])
        parts, sources, done = [], [], 0
        for at in np.flatnonzero(length).tolist():
            if at < done:  # inside the key before
                continue
            begin = value[at]
            new = self.replacements[begin : self.replacements.index(0, begin)].decode()
            parts += [text[done:at], new]
            sources += [offset[done:at], np.full(len(new), offset[at])]
            done = int(np.searchsorted(offset, offset[at] + length[at]))
        return "".join([*parts, text[done:]]), np.concatenate([*sources, offset[done:]])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters, and its end, the byte of the source where it begins."""
        if text.isascii():
            source = np.arange(len(text) + 1)
        else:
            code = np.frombuffer(text.encode("utf-32-le"), "<u4")
            source = np.r_[0, np.cumsum(1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000))]
        if self.trie is not None and text:
            text, source = self._replaced(text, source)
        if self.squeeze and text:
            space = np.frombuffer(text.encode("utf-32-le"), "<u4") == 32
            last = len(text.rstrip(" "))
            keep = np.flatnonzero(~(space & np.r_[True, space[:-1]])[:last])
            text, source = "".join(map(text.__getitem__, keep.tolist())), source[np.r_[keep, last]]
        if text and self.prefix:
            text, source = " " + text, np.r_[source[0], source]
        return text.replace(" ", SPACE), source


class Codec:
    """Encoder and decoder for one BPE model file with byte pieces."""

    def __init__(self, path: str):
        model = model_file.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        trainer = model.trainer_spec
        other = {p.type for p in model.pieces} - {Piece.NORMAL, Piece.UNKNOWN, Piece.CONTROL, Piece.BYTE}
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or other:
            raise ValueError(f"{path}: only BPE models with byte pieces and without user-defined or unused ones are read")
        self.normalizer = Normalizer(model.normalizer_spec)
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (trainer.bos_id, trainer.eos_id))
        self.rank = {p.piece: (-p.score, i) for i, p in enumerate(model.pieces) if p.type == Piece.NORMAL}
        self.surface, self.width = [], np.zeros(len(model.pieces), np.int64)
        self.is_byte, self.goes_on = np.zeros((2, len(model.pieces) + 1), bool)
        self.byte_piece = [0] * 256
        for i, p in enumerate(model.pieces):
            if p.type == Piece.BYTE:
                value = int(p.piece[1:-1], 16)
                self.byte_piece[value] = i
                self.is_byte[i], self.goes_on[i] = True, value & 0xC0 == 0x80
                self.surface.append(bytes([value]))
            else:
                text = {Piece.NORMAL: p.piece, Piece.UNKNOWN: trainer.unk_surface}.get(p.type, "")
                self.width[i] = len(text)
                self.surface.append(text.replace(SPACE, " ").encode())
        self.drops_space = np.array([p.piece.startswith(SPACE) and p.type == Piece.NORMAL for p in model.pieces])

        def absent(pattern: str) -> bool:
            return not any(map(re.compile(pattern).search, self.rank))

        words = "(?s:.+)"
        if absent(f"[^{SPACE}]{SPACE}"):
            words = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
            if absent(rf"{LETTER}{OTHER}|(?!{SPACE}){OTHER}{LETTER}"):
                words = rf"{SPACE}*(?:{LETTER}+|(?:(?!{SPACE}){OTHER})+)|{SPACE}+"
        self.split = re.compile(words).findall
        self.known: dict[str, bytes] = {}

        # characters as pieces; those without one as negative numbers, which never merge
        self.single = -1 - np.arange(0x110000)
        for piece, (_, i) in self.rank.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
        ways = [(self.rank[p[:n]][1] << 32 | self.rank[p[n:]][1], *found) for p, found in self.rank.items() for n in range(1, len(p)) if p[:n] in self.rank and p[n:] in self.rank]
        self.pairs = Numbers(18)
        self.pairs.add(np.array([w[0] for w in ways], np.uint64), np.zeros(len(ways), np.uint64), np.arange(len(ways)))
        self.cost, self.whole = np.array([*(w[1] for w in ways), np.inf]), np.array([*(w[2] for w in ways), -1])

    def merged(self, word: str) -> list[str]:
        """Merge neighbours, the best score first and of equal scores the left one."""
        part: list[str] = list(word)
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(part):
                found = self.rank.get(part[left] + part[right])
                if found:
                    heapq.heappush(queue, (found[0], left, right, part[left] + part[right]))

        for i in range(1, len(part)):
            offer(i - 1, i)
        while queue:
            _, left, right, text = heapq.heappop(queue)
            # one of the two may have merged with another since
            if not part[left] or not part[right] or after[left] != right or len(part[left]) + len(part[right]) != len(text):
                continue
            part[left], part[right] = text, ""
            after[left] = after[right]
            if after[right] < len(part):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in part if p]

    def _merged_together(self, words: list[str]) -> Iterator[bytes]:
        """As ``merged``, for many words at once: each round makes the next merge of every word."""
        token = self.single[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done = []
        while token.size:
            key = (token[:-1] << 32 | token[1:]).view(np.uint64)
            found = np.r_[self.pairs.find(key, np.zeros_like(key)), -1]
            found[:-1][(word[:-1] != word[1:]) | (token[:-1] < 0) | (token[1:] < 0)] = -1
            cost = self.cost[found]
            begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.repeat(np.minimum.reduceat(cost, begin), np.diff(np.r_[begin, len(word)]))
            ready = np.isinf(least)
            done.append((word[ready], token[ready]))
            hit = np.flatnonzero((cost == least) & ~ready)
            hit = hit[np.r_[True, word[hit[1:]] != word[hit[:-1]]][: len(hit)]]
            token[hit] = self.whole[found[hit]]
            ready[hit + 1] = True
            token, word = token[~ready], word[~ready]
        word, token = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, token = word[order], token[order]
        edge = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        has_bytes = set(word[token < 0].tolist())
        packed = token.astype("<u4").tobytes()
        for i, (a, b) in enumerate(zip(edge, edge[1:])):
            yield self._packed(token[a:b].tolist()) if i in has_bytes else packed[4 * a : 4 * b]

    def _packed(self, tokens: list[int]) -> bytes:
        ids = [i for t in tokens for i in ([t] if t >= 0 else map(self.byte_piece.__getitem__, chr(-1 - t).encode()))]
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        short = [w for w in words if len(w) <= LONG]
        if short:
            self.known.update(zip(short, self._merged_together(short)))
        for w in words:
            if len(w) > LONG:
                self.known[w] = self._packed([self.rank[p][1] if p in self.rank else -1 - ord(p) for p in self.merged(w)])

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids, and where each piece begins in the text's UTF-8 bytes, and the end; as packed 32-bit numbers."""
        block, chars = [], 0
        for text in texts:
            block.append(self.normalizer(text))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[tuple[str, np.ndarray]]) -> Iterator[tuple[bytes, bytes]]:
        if len(self.known) >= MEMORY_WORDS:
            self.known.clear()
        split = [self.split(text) for text, _ in block]
        self._learn(list(set().union(*split).difference(self.known)))
        for words, (_, source) in zip(split, block):
            yield self._with_bounds(b"".join(map(self.known.__getitem__, words)), source)

    def _with_bounds(self, packed: bytes, source: np.ndarray) -> tuple[bytes, bytes]:
        ids = np.frombuffer(packed, "<u4")
        # the last byte piece of a character stands for it, those before it for nothing
        stands = self.is_byte[ids] & ~self.goes_on[np.r_[ids[1:], len(self.width)]] if len(ids) else np.zeros(0, bool)
        bounds = source[np.r_[0, 0, np.cumsum(self.width[ids] + stands), -1]]
        bounds[-1] = bounds[-2]
        return self.begin + packed + self.end, bounds.astype("<u4").tobytes()

    def decode(self, packed: bytes) -> str:
        """The text of packed ids.  Bytes that form no character become U+FFFD each."""
        ids = np.frombuffer(packed, "<u4")
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        if self.normalizer.prefix or self.normalizer.squeeze:
            shown = np.flatnonzero((self.width[ids[:9]] > 0) | self.is_byte[ids[:9]])
            if shown.size and self.drops_space[ids[shown[0]]]:
                raw = raw[1:]
        return raw.decode("utf-8", "each_byte")


@functools.cache
def codec(path: str) -> Codec:
    """The codec of a model file, loaded once per Python process."""
    return Codec(path)


def encoded_texts(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Encode every whole text into pieces and decode them again.

    All columns of ``docs`` but ``text`` are kept.  Adds, in place of columns of
    these names, ``token_ids`` with begin and end ids, ``token_bounds`` (piece i
    covers the bytes from bound i to bound i + 1 of the text in UTF-8), both as
    packed little-endian 32-bit numbers, and ``decoded``.  A null text counts as
    empty and has the begin and end ids only.  Repeated rows stay repeated, and
    an empty table stays empty.
    """
    kept = [c for c in docs.columns if c.lower() not in (*RESULTS, text.lower())]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`"))
    result = [StructField("token_ids", BinaryType()), StructField("token_bounds", BinaryType()), StructField("decoded", StringType())]
    schema = StructType([*rows.schema.fields[:-1], *result])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in batches:
            encoded = list(c.encode(t.as_py() or "" for t in batch.columns[-1]))
            ids, bounds = [e[0] for e in encoded], [e[1] for e in encoded]
            own = [column.cast(field.type) for column, field in zip(batch.columns[:-1], arrow)]
            new = [pa.array(ids, pa.binary()), pa.array(bounds, pa.binary()), pa.array(map(c.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays([*own, *(x.cast(f.type) for x, f in zip(new, list(arrow)[-3:]))], schema=arrow)

    return rows.mapInArrow(run, schema)
