"""Stretches of text that repeat one phrase over and over, found in grammar-compressed words.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that no neighbouring word extends.

1. *Compress*: of neighbouring pairs of symbols the most frequent is replaced by
   a new symbol, everywhere in a batch of texts at once, until every text is
   one symbol.  Equal passages become equal symbols.
2. *Search*: a run lies across the border between the two parts of the smallest
   symbol that contains it.  Each symbol is searched across its border once,
   however often it occurs.  A run of four periods has two of them on one side,
   so few periods need a closer look.
3. *Translate*: the runs of a symbol are moved to each of its places, and those
   that are part of a larger run with the same period go.

Texts are independent of each other, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4_000_000
LOOKS = 16
PART = 1 << 21
RESULTS = ("runs", "collapsed")


def _flat(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``size[i]`` places of every i: i, and the place's number from 0."""
    of = np.repeat(np.arange(len(size)), size)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)


def _parts(size: np.ndarray) -> Iterator[slice]:
    """Slices whose sizes add up to about ``PART``."""
    part = np.cumsum(size) // PART
    edge = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(size) else []
    return (slice(a, b) for a, b in zip(edge, edge[1:]))


class Grammar:
    """Binary rules that produce the given texts.

    ``start``, ``border`` and ``end`` hold one place of every rule's expansion;
    ``places`` lists (rule, start) for all of them.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        symbol, start, end = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
        fresh, rules, places, n_rules = int(symbol.max(initial=0)) + 1, [], [], 0
        rng = np.random.default_rng(0)
        while True:
            inside = text[1:] == text[:-1]
            if not inside.any():
                break
            kinds, kind, count = np.unique(symbol[:-1] * fresh + symbol[1:], return_inverse=True, return_counts=True)
            # the most frequent pairs first (to a power of two), then in random but fixed order
            rank = (np.log2(count).astype(np.int64) * len(kinds) + rng.permutation(len(kinds)))[kind]
            twins = symbol[:-1] == symbol[1:]
            rank[twins] += 1 << 60
            rank[~inside] = -1
            around = np.r_[-1, rank, -1]
            take = inside & (around[:-2] < rank) & (around[2:] < rank)
            # in a row of equal symbols every second pair counts
            row = np.flatnonzero(twins & inside)
            if row.size:
                first = np.r_[True, np.diff(row) > 1]
                begin = row[np.maximum.accumulate(np.where(first, np.arange(len(row)), 0))]
                take[row] = (row - begin) % 2 == 0
            at = np.flatnonzero(take)
            made, one, which = np.unique(kind[at], return_index=True, return_inverse=True)
            rules.append((start[at[one]], end[at[one]], end[at[one] + 1]))
            places.append((n_rules + which, start[at]))
            symbol = symbol.copy()
            symbol[at], end[at] = fresh + which, end[at + 1]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol, start, end, text = symbol[keep], start[keep], end[keep], text[keep]
            fresh, n_rules = fresh + len(made), n_rules + len(made)
        none = np.zeros(0, np.int64)
        self.start, self.border, self.end = (np.concatenate(x) for x in zip(*rules)) if rules else (none, none, none)
        self.places = tuple(np.concatenate(x) for x in zip(*places)) if places else (none, none)


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal the one a period later, at most ``limit``."""
    reach, live, size = np.zeros(len(at), np.int64), np.flatnonzero(limit > 0), 4
    while live.size:
        ahead = np.minimum(size, limit[live] - reach[live])
        for part in _parts(ahead):
            which = live[part]
            of, i = _flat(ahead[part])
            place = at[which][of] + step * (reach[which][of] + i)
            wrong = np.flatnonzero(words[place] != words[place + period[which][of]])
            stopped, first = np.unique(of[wrong], return_index=True)
            good = ahead[part].copy()
            good[stopped] = i[wrong[first]]
            ahead[part] = np.where(good < ahead[part], -1, good)
            reach[which] += good
        live = live[(ahead > 0) & (reach[live] < limit[live])]
        size *= 2
    return reach


def _across_borders(words: np.ndarray, g: Grammar, exponent: int, shortest: int) -> np.ndarray:
    """Rows (rule, start, end, period) of runs across the border of each rule, as far as its expansion goes."""
    found = [np.zeros((0, 4), np.int64)]
    most = np.where(g.end - g.start >= shortest, (g.end - g.start) // exponent, 0)
    for part in _parts(most):
        of, period = _flat(most[part])
        of, period = of + part.start, period + 1
        left, border, right = g.start[of], g.border[of], g.end[of]
        # two periods after the border, or before it: all words from ``at`` to ``at + period`` equal those a period later
        for fits, at in ((border + 2 * period <= right, border - 1), (border - 2 * period >= left, border - 2 * period)):
            live = np.flatnonzero(fits)
            for look in range(LOOKS):
                place = at[live] + (look * period[live]) // (LOOKS - 1)
                live = live[words[place] == words[place + period[live]]]
            rule, q, begin = of[live], period[live], at[live]
            # the smallest period of each rule first: it explains its multiples
            done = np.zeros(len(live), bool)
            while not done.all():
                rest = np.flatnonzero(~done)
                first = rest[np.r_[True, rule[rest[1:]] != rule[rest[:-1]]]]
                a, p, r = begin[first], q[first], rule[first]
                back = _reach(words, a - 1, p, a - g.start[r], -1)
                on = _reach(words, a, p, g.end[r] - p - a, 1)
                run = np.stack([r, a - back, a + on + p, p], 1)
                holds = (run[:, 2] > g.border[r]) & (run[:, 1] < g.border[r])
                found.append(run[holds & (run[:, 2] - run[:, 1] >= np.maximum(shortest, exponent * p))])
                done[first] = True
                owner = np.searchsorted(r, rule[rest])
                inside = (run[owner, 1] <= begin[rest]) & (begin[rest] + 2 * q[rest] + 1 <= run[owner, 2]) & (q[rest] % p[owner] == 0)
                done[rest[inside]] = True
    return np.unique(np.concatenate(found), axis=0)


def find_runs(words: np.ndarray, text: np.ndarray, exponent: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows (start, end, period) of all runs of at least ``exponent`` periods and ``shortest`` words, by start, then period.

    ``words`` are numbers, equal for equal words, and ``text`` says which text
    each belongs to; the words of a text are neighbours.
    """
    g = Grammar(words, text)
    runs = _across_borders(words, g, exponent, shortest)
    if not len(runs):
        return runs[:, 1:]
    rule, start = g.places
    here = np.isin(rule, runs[:, 0])
    rule, start = rule[here], start[here]
    low, high = np.searchsorted(runs[:, 0], rule), np.searchsorted(runs[:, 0], rule, "right")
    of, i = _flat(high - low)
    move = start[of] - g.start[rule[of]]
    begin, end, period = runs[low[of] + i, 1] + move, runs[low[of] + i, 2] + move, runs[low[of] + i, 3]
    # of runs with one period those inside another go
    order = np.lexsort((-end, begin, period))
    begin, end, period = begin[order], end[order], period[order]
    furthest = np.maximum.accumulate(end + period * (len(words) + 1))
    whole = np.r_[True, (end + period * (len(words) + 1))[1:] > furthest[:-1]]
    begin, end, period = begin[whole], end[whole], period[whole]
    # and of several periods of one stretch the smallest stays
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    least = np.r_[True, (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])]
    runs = np.stack([begin, end, period], 1)[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _block(texts: list[bytes], exponent: int, shortest: int) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text, and the text without repeats."""
    words = [t.split() for t in texts]
    size = np.fromiter(map(len, words), np.int64, len(words))
    everything = [w for text in words for w in text]
    number = np.asarray(pa.array(everything, pa.binary()).dictionary_encode().indices).astype(np.int64)
    runs = find_runs(number, np.repeat(np.arange(len(size)), size), exponent, shortest)
    begin = np.cumsum(size) - size
    edge = np.searchsorted(runs[:, 0], np.r_[begin, len(number)]).tolist()
    for text, first, a, b in zip(words, begin.tolist(), edge, edge[1:]):
        own, again = [], set()
        for start, end, period in runs[a:b].tolist():
            own.append({"start": start - first, "length": end - start, "period": period})
            again.update(range(start - first + period, end - first))
        yield own, b" ".join([w for i, w in enumerate(text) if i not in again] if again else text)


def periodic_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6, text: str = "text") -> DataFrame:
    """Find the runs of every whole text, and collapse each to its first period.

    Words are what ASCII white space separates.  All columns of ``docs`` but
    ``text`` are kept.  Adds, in place of columns of these names, ``runs`` (an
    array of ``start``, counted in words from 0, ``length`` and ``period``, by
    start, then period; empty if there is none) and ``collapsed``, the words that
    no run repeats, joined by single spaces.  A run has at least ``shortest``
    words and ``exponent`` periods (4 or more).  A null text counts as empty.
    Repeated rows stay repeated, and an empty table stays empty.
    """
    if exponent < 4:
        raise ValueError("runs of fewer than four periods may have no two on one side of a border")
    kept = [c for c in docs.columns if c.lower() not in (*RESULTS, text.lower())]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`"))
    kind = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL(kind).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.columns[-1]]
            part = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
            edge = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]).tolist() if texts else []
            for a, b in zip(edge, edge[1:]):
                runs, collapsed = zip(*_block(texts[a:b], exponent, shortest))
                own = [column.slice(a, b - a).cast(field.type) for column, field in zip(batch.columns[:-1], arrow)]
                new = [pa.array(runs, arrow.field("runs").type), pa.array(collapsed, pa.binary()).cast(pa.string()).cast(arrow.field("collapsed").type)]
                yield pa.RecordBatch.from_arrays([*own, *new], schema=arrow)

    return rows.mapInArrow(run, schema)
