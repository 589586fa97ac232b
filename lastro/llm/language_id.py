"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A run of three letters is
bound into one vector: the product of its letters' vectors, each permuted by
its place in the run.  A text's profile bundles (adds) the vectors of all its
runs; a language's prototype bundles the profiles of its documents.  A text
belongs to the language whose prototype has the largest cosine with its
profile.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm.bpe import LETTER, character_classes

DIMENSIONS = 1024
SEED = 1
SYMBOLS = 64  # a space, a to z, and 37 classes for all other letters
UNKNOWN = "und"
# Unrelated vectors have a cosine near 0 with this standard deviation.
CHANCE = DIMENSIONS**-0.5
# More different values than languages have codes mean another kind of column.
MAX_LANGUAGES = 10_000
BLOCK_CHARS, RUNS_AT_ONCE, TEXTS_AT_ONCE = 500_000, 2048, 256


@functools.cache
def _symbols() -> np.ndarray:
    code = np.arange(0x110000)
    other = 27 + code % 37
    symbol = np.where((code >= 97) & (code <= 122), code - 96, other)
    return np.where(character_classes() == LETTER, symbol, 0).astype(np.int32)


@functools.cache
def _letters() -> np.ndarray:
    """Each symbol's vector, permuted for the first, second and third place."""
    flat = np.random.default_rng(SEED).integers(0, 2, (SYMBOLS, DIMENSIONS)).astype(np.float32) * 2 - 1
    return np.stack([np.roll(flat, 2, 1), np.roll(flat, 1, 1), flat])


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of three symbols, as (number of the text, code of the run).

    Whatever stands between letters counts as one space, and so do both ends
    of a text, so that even a single letter gives a run.
    """
    lowered = [t.lower() for t in texts]
    code = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le"), "<u4")
    symbol = np.r_[0, _symbols()[code]]
    # each text ends with the space that follows it
    of = np.r_[0, np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])]
    keep = np.r_[True, (symbol[1:] > 0) | (symbol[:-1] > 0)]
    symbol, of = symbol[keep], of[keep]
    run = (symbol[:-2] * SYMBOLS + symbol[1:-1]) * SYMBOLS + symbol[2:]
    inside = symbol[1:-1] > 0  # a run around a letter, and so within one text
    return of[1:-1][inside], run[inside]


def bundle(of: np.ndarray, run: np.ndarray, count: int) -> np.ndarray:
    """The sum of the run vectors of each of ``count`` texts or languages."""
    seen = np.zeros(SYMBOLS**3, bool)
    seen[run] = True
    runs = np.flatnonzero(seen)
    column = np.zeros(SYMBOLS**3, np.int32)
    column[runs] = np.arange(len(runs))
    column = column[run]
    out = np.zeros((count, DIMENSIONS))
    first, second, third = _letters()
    begins = np.searchsorted(of, np.arange(0, count + TEXTS_AT_ONCE, TEXTS_AT_ONCE))
    for low in range(0, len(runs), RUNS_AT_ONCE):
        part = runs[low : low + RUNS_AT_ONCE]
        vectors = first[part // SYMBOLS**2] * second[part // SYMBOLS % SYMBOLS] * third[part % SYMBOLS]
        for i, (a, b) in enumerate(zip(begins, begins[1:])):
            at, c = of[a:b] - i * TEXTS_AT_ONCE, column[a:b] - low
            here = (c >= 0) & (c < len(part))
            n = min(TEXTS_AT_ONCE, count - i * TEXTS_AT_ONCE)
            if n > 0:
                times = np.bincount(at[here] * len(part) + c[here], minlength=n * len(part)).reshape(n, len(part))
                out[i * TEXTS_AT_ONCE : i * TEXTS_AT_ONCE + n] += times.astype(np.float32) @ vectors
    return out


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    begin, block, chars = 0, [], 0
    for i, t in enumerate(batch.column("text")):
        block.append(t.as_py() or "")
        chars += len(block[-1])
        if chars > BLOCK_CHARS or i + 1 == batch.num_rows:
            yield begin, block
            begin, block, chars = i + 1, [], 0


def language_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Learn a prototype of unit length for each value of ``lang``.

    ``labelled`` needs ``text`` and ``lang``; rows with a null in either are
    left out.  Each task sends one vector per language, so the driver gets
    ``DIMENSIONS`` numbers for each language, however many documents there are.
    """

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for begin, texts in _blocks(batch):
                names, number = np.unique(np.array(langs[begin : begin + len(texts)], object).astype(str), return_inverse=True)
                of, run = letter_runs(texts)
                of = number[of]
                order = np.argsort(of, kind="stable")
                for name, vector in zip(names.tolist(), bundle(of[order], run[order], len(names))):
                    sums[name] = sums.get(name, 0) + vector
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})

    rows = labelled.select("text", "lang").dropna().mapInArrow(profiles, "lang string, profile array<double>")
    totals = rows.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    by_lang = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("profile"))
    found = by_lang.select("lang", "profile.total").limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    vectors = {r.lang: np.array(r.total) for r in sorted(found, key=lambda r: r.lang)}
    return {lang: v / np.linalg.norm(v) for lang, v in vectors.items() if v.any()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, in place of columns of these names.

    Only ``text`` decides.  ``score`` is the cosine with the language's
    prototype, negative ones as 0.  A text that is null or has no letter gets
    ``und`` and 0, and so does every text if there is no prototype.  Of equal
    scores the alphabetically first language wins.
    """
    names, matrix = list(prototypes), np.array(list(prototypes.values())).reshape(-1, DIMENSIONS)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            lang, score = [], []
            for _, texts in _blocks(pa.RecordBatch.from_arrays([column], ["text"])):
                profile = bundle(*letter_runs(texts), len(texts))
                length = np.linalg.norm(profile, axis=1)
                if not names:
                    length[:] = 0
                cosine = profile @ matrix.T / np.maximum(length, 1e-9)[:, None] if names else np.zeros((len(texts), 1))
                best = cosine.argmax(1)
                lang += [names[b] if n else UNKNOWN for b, n in zip(best, length)]
                score += np.clip(cosine.max(1), 0, 1).tolist()
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    guess = docs.select(*kept, predict("text").alias("_guess_"))
    return guess.select(*kept, "_guess_.lang_pred", "_guess_.score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by the CRC-32 of its id; null if the id is."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
