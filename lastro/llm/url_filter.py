"""URL filter: host and path rules, then a weighted vocabulary of terms.

A rule names a host suffix and a path prefix.  Where no rule fits, one
Aho-Corasick automaton finds all terms of the vocabulary in the URL.  A hit
begins at a boundary, so that ``sex`` does not hit ``essex``, and ends at one
unless the vocabulary lets the term stand for longer words too.  One strict
term rejects the URL, and so do several different soft ones.  The vocabulary
is in ``url_terms.txt``, which also explains its form.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from importlib.resources import files

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Different soft terms that reject a URL.
SOFT_LIMIT = 2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased, and from there up to ``?``, ``#`` or the end.  Both
    are empty for a null URL and for one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = "(?s)://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest fitting rule as struct (rule, verdict), or null.

    A rule such as ``example.org/en/`` fits its host and all subdomains if the
    path starts with its own.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def listed_terms() -> dict[str, list[str]]:
    """The terms of ``url_terms.txt``, by the name of their section."""
    terms, section = defaultdict(list), ""
    for line in files(__package__).joinpath("url_terms.txt").read_text("utf-8").splitlines():
        if line.startswith("["):
            section = line.strip("[]")
        elif line and not line.startswith("#"):
            terms[section].append(line)
    return terms


class Vocabulary:
    """Counts different strict and soft terms of a text.

    A term is one or more spellings with spaces between; they count once.
    """

    def __init__(self, strict: Iterable[str], soft: Iterable[str], harmless: Iterable[str] = ()):
        self.automaton = ahocorasick.Automaton()
        found = defaultdict(list)
        for weight, terms in (("soft", soft), ("strict", strict), ("harmless", harmless)):
            for term in terms:
                for word in term.lower().split():
                    found[word.removesuffix("*")].append((weight, term, word.endswith("*")))
        for word, meanings in found.items():
            self.automaton.add_word(word, (len(word), meanings))
        if len(self.automaton):
            self.automaton.make_automaton()

    def count(self, text: str) -> tuple[int, int]:
        text = text.lower()
        found, harmless = set(), set()
        for last, (length, meanings) in self.automaton.iter(text) if len(self.automaton) else ():
            begin = last + 1 - length
            if begin and text[begin - 1].isalnum():
                continue
            ends = not text[last + 1 : last + 2].isalnum()
            for weight, term, longer in meanings:
                if ends or longer:
                    found.add((begin, weight, term))
                    if weight == "harmless":
                        harmless.add(begin)
        terms = {(weight, term) for begin, weight, term in found if begin not in harmless}
        strict = sum(weight == "strict" for weight, _ in terms)
        return strict, len(terms) - strict


def judged_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = (),
    strict: Iterable[str] | None = None,
    soft: Iterable[str] | None = None,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """Judge every URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are not read.
    ``rules`` are pairs of rule and verdict, ``allow`` or ``block``.  ``strict``
    and ``soft`` replace the listed terms of that weight.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``,
    and the numbers of different ``strict_terms`` and ``soft_terms``.  A null
    or empty URL has no terms and is allowed.  Each row stands alone.
    """
    listed = listed_terms()
    vocabulary = Vocabulary(listed["strict"] if strict is None else strict, listed["soft"] if soft is None else soft, listed["harmless"])

    @F.pandas_udf("strict_terms int, soft_terms int")
    def terms(url: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([vocabulary.count(u or "") for u in url], columns=["strict_terms", "soft_terms"], dtype="int32")

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), terms(F.coalesce("url", F.lit(""))).alias("terms"))
    own = F.when((F.col("terms.strict_terms") > 0) | (F.col("terms.soft_terms") >= soft_limit), "block").otherwise("allow")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return parts.withColumn("by_rule", rule).select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", own).alias("verdict"), "terms.*"
    )
