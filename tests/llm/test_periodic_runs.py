"""Runs found in the grammar against a search of every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lastro.llm import periodic_runs


def all_runs(words, exponent, shortest):
    """Every period from the smallest on, over all words."""
    out, seen = [], set()
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, exponent * q) and (i, j + q) not in seen:
                seen.add((i, j + q))
                out.append((i, j + q, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    """A made-up text of few different words, with phrases that repeat."""
    words, kinds = [], rng.choice([1, 2, 3, 5])
    for _ in range(rng.randint(0, 9)):
        phrase = [rng.randrange(kinds) for _ in range(rng.randint(1, 8))]
        words += phrase * rng.choice([1, 1, 3, 5, 9])
        words = words[: max(0, len(words) - rng.randint(0, 3))]
    return words


@pytest.mark.parametrize("exponent, shortest", [(4, 6), (5, 1)])
def test_runs_are_complete(exponent, shortest):
    rng = random.Random(exponent)
    for _ in range(150):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 8))]
        expected, at = [], 0
        for t in texts:
            expected += [(a + at, b + at, q) for a, b, q in all_runs(t, exponent, shortest)]
            at += len(t)
        number = np.array([w for t in texts for w in t], np.int64)
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        assert [tuple(r) for r in periodic_runs.find_runs(number, text, exponent, shortest).tolist()] == expected


def test_table_of_runs(spark):
    texts = ["so " * 40000, "no run here", None, "", " \n", "x a b\ta b a b a b y", "x a b a b a b a b y"]
    docs = spark.createDataFrame([(i, t, 1, "c") for i, t in enumerate(texts)], "doc_id long, text string, runs int, more string")
    out = periodic_runs.periodic_runs(docs)
    assert out.columns == ["doc_id", "more", "runs", "collapsed"]
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in out.collect()}
    assert got == {
        0: ([(0, 40000, 1)], "so"), 1: ([], "no run here"), 2: ([], ""), 3: ([], ""), 4: ([], ""),
        5: ([(1, 8, 2)], "x a b y"), 6: ([(1, 8, 2)], "x a b y"),
    }
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(docs, exponent=3)
