"""Column-level plan helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name`` so that it is evaluated once per row.

    Catalyst pushes filters below projections by copying the projected
    expression into the predicate; for an expensive expression (a JSON
    parse) that means computing it twice.  Producing the value from a
    one-element generator keeps later filters on it above the point where
    it is computed.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
