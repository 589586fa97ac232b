"""Groups spelling variants of words that occur in a corpus.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Their letter counts then differ by one or two in squared
distance, which one matrix product gives for a whole block of words against
another.  Pairs that pass are compared letter by letter.

Words are blocked by length and by how many of their letters belong to each of
a few classes.  One edit changes the length by one at most and moves at most
one letter between classes, so a block meets only its neighbours.  More words
get more classes, which keeps blocks small; a block that is still large is cut
into parts, and every two parts meet in a group of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.operators.stored import stored

WORD = "[A-Za-zÀ-ÿ]+"
BLOCK_WORDS, PART_WORDS = 2_000, 16_000
COLUMNS = 32
ROWS_AT_ONCE = 512
# Letters from the most to the least frequent in European text, so that classes are used alike.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"


def word_counts(docs: DataFrame, letters: int = 5, times: int = 3, text: str = "text") -> DataFrame:
    """``word`` and its count ``n``, for words of at least ``letters`` letters that occur at least ``times`` times.

    Words are runs of Latin letters; only A to Z are lower-cased.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(WORD), F.lit(0))).alias("word"))
    upper = "".join(map(chr, range(65, 91)))
    lowered = words.where(F.char_length("word") >= letters).select(F.translate("word", upper, upper.lower()).alias("word"))
    return lowered.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


def letter_classes(n_words: int) -> int:
    """Into how many classes to divide the letters, so that blocks of common lengths have about ``BLOCK_WORDS`` words."""
    classes = 1
    while n_words > BLOCK_WORDS * math.comb(7 + classes, 8):  # ways to spread eight letters over the classes
        classes += 1
    return min(classes, 10)


def _class_counts(word: Column, classes: int) -> list[Column]:
    """How many letters of each class a word has; class 0 takes what is in no other."""
    marked = F.translate(word, LETTERS, "".join(str(i % classes) for i in range(len(LETTERS))))
    counts = [F.char_length(word) - F.char_length(F.replace(marked, F.lit(str(c)))) for c in range(1, classes)]
    return [F.char_length(word) - sum(counts, F.lit(0)), *counts]


def _neighbours(count: list[Column]) -> Column:
    """The blocks in which a word is compared: its own, those of one letter more, and half of those of one letter replaced."""
    n = range(len(count))
    moves = [{}, *({c: 1} for c in n), *({c: -1, d: 1} for d in n for c in range(d))]
    return F.array(*(F.array(*(count[c] + move.get(c, 0) for c in n)) for move in moves))


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """Letters may share a column: that brings words closer, so no near pair is lost."""
    at = np.arange(len(codes))[:, None] * COLUMNS + codes % COLUMNS
    return np.bincount(at.ravel(), minlength=len(codes) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row i of ``a`` and row i of ``b``, as long or one letter shorter, are one edit apart."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    head = np.logical_and.accumulate(a[:, :-1] == b, 1).sum(1)
    tail = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], 1).sum(1)
    return head + tail >= b.shape[1]


def near_pairs(rows: list[str], columns: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near words in ``rows`` and ``columns``; each list has words of one length, the second's as long or one shorter."""
    a, b = _codes(rows), _codes(columns)
    x, y = _letter_counts(a), _letter_counts(b)
    one = np.ones((len(x), 1), np.float32), np.ones((len(y), 1), np.float32)
    # |x|^2 + |y|^2 - 2 xy as a single product
    x = np.hstack([-2 * x, (x * x).sum(1, keepdims=True), one[0]])
    y = np.hstack([y, one[1], (y * y).sum(1, keepdims=True)]).T.copy()
    for at in range(0, len(rows), ROWS_AT_ONCE):
        row, column = np.divmod(np.flatnonzero((x[at : at + ROWS_AT_ONCE] @ y).ravel() <= 2), len(columns))
        near = _one_edit(a[row + at], b[column])
        yield row[near] + at, column[near]


def _compare(group: pa.Table) -> pa.Table:
    """For each word of a group how many near words it has there, and the most frequent of them."""
    is_row = np.asarray(group.column("is_row"))
    words, n = np.array(group.column("word").to_pylist(), object), np.asarray(group.column("n"))
    size = np.fromiter(map(len, words), np.int64, len(words))
    rows, first, second = np.flatnonzero(is_row), [], []
    for length in (size[rows[0]] - 1, size[rows[0]]) if rows.size else ():
        columns = np.flatnonzero(~is_row & (size == length))
        if columns.size:
            for a, b in near_pairs(words[rows].tolist(), words[columns].tolist()):
                first.append(rows[a])
                second.append(columns[b])
    if not first:
        return pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "near_n": pa.array([], pa.int64()), "near": pa.array([], pa.string())})
    a, b = np.concatenate(first), np.concatenate(second)
    # two words of one block meet as row and column in both ways
    both = group.column("is_own").to_numpy()[b] & (words[a] > words[b])
    a, b = a[~both], b[~both]
    owner, near = np.r_[a, b], np.r_[b, a]
    place = np.empty(len(words), np.int64)
    used = np.unique(near)
    place[used[np.argsort(words[used], kind="stable")]] = np.arange(len(used))
    order = np.lexsort((place[near], -n[near], owner))
    owner, near = owner[order], near[order]
    begin = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][: len(owner)])
    best = near[begin]
    return pa.table(
        {
            "word": pa.array(words[owner[begin]], pa.string()),
            "n_near": pa.array(np.diff(np.r_[begin, len(owner)]), pa.int64()),
            "near_n": pa.array(n[best], pa.int64()),
            "near": pa.array(words[best], pa.string()),
        }
    )


def near_words(counts: DataFrame) -> DataFrame:
    """For every ``word`` that has near words how many (``n_near``), and the most frequent (``near``, ``near_n``; of equals the first by code point).

    ``counts`` has distinct words and their counts ``n``.
    """
    classes = letter_classes(counts.count())
    words = counts.select("word", "n", F.array(*_class_counts(F.col("word"), classes)).alias("own"))
    sizes = stored(words.groupBy("own").agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).cast("int").alias("parts")), "word-blocks")
    visits = words.select("word", "n", "own", F.explode(_neighbours([F.col("own")[c] for c in range(classes)])).alias("block"))
    visits = visits.join(sizes.withColumnRenamed("own", "block"), "block").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    is_own = F.col("own") == F.col("block")
    as_rows = visits.where(is_own).select("block", F.col("part").alias("i"), others.alias("j"), "word", "n", F.lit(True).alias("is_row"), is_own.alias("is_own"))
    as_columns = visits.select("block", others.alias("i"), F.col("part").alias("j"), "word", "n", F.lit(False).alias("is_row"), is_own.alias("is_own"))
    found = as_rows.union(as_columns).groupBy("block", "i", "j").applyInArrow(_compare, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def spelling_variants(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """Group words with the more frequent words that they may be misspellings of.

    ``counts`` has distinct words and their counts ``n``, such as ``word_counts``
    gives.  A word's ``form`` is its most frequent near word (of equals the first
    by code point), if that occurs at least ``ratio`` (over 1) times as often,
    and ``root`` is where the forms end: the word itself if it has none.  Returns
    one row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` (number of
    near words) and ``form_n``.  Rows with a null are left out; no words give no rows.
    """
    counts = stored(counts.select("word", F.col("n").cast("long").alias("n")).dropna(), "word-counts")
    # a merge join at every size: both sides grow with the vocabulary
    joined = counts.join(near_words(counts).hint("merge"), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    result = joined.select(
        "word",
        F.when(is_form, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    result = stored(result, "word-forms")
    # counts grow along the forms, so there are few steps; each round doubles how many are taken
    roots = result.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    out = result.join(roots.select("word", "root").hint("merge"), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
