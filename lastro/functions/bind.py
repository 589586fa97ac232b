"""Evaluate a sub-expression once per row inside a larger expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``fn``.

    A one-element ``transform`` acts as a let binding: ``fn`` may refer to
    the bound value many times without the expression that produced it
    (regular expressions, splits, casts) being evaluated again.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)
