"""Amounts written as text in the several spellings the sources use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.bind import let

# A plain dot-decimal number, optionally signed, optionally with an exponent
# (the literal text of a JSON number is always of this form).
DOT_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Brazilian spelling: dots group thousands, the comma is the decimal point.
BR_DECIMAL = r"^[+-]?[0-9]{1,3}(\.?[0-9]{3})*,[0-9]+$"


def is_dot_decimal(c: Column) -> Column:
    """True when the text reads as a dot-decimal number; NULL is false."""
    return F.coalesce(F.trim(c).rlike(DOT_DECIMAL), F.lit(False))


def _cents(t: Column) -> Column:
    """Plain decimal text rounded half up to cents.

    Digits after the third decimal cannot change the result, so they are cut:
    rounding them first would round twice.
    """
    three = F.regexp_replace(t, r"(\.[0-9]{3})[0-9]+$", "$1")
    return F.round(three.try_cast("decimal(38,3)"), 2).try_cast("decimal(18,2)")


def _without_exponent(t: Column) -> Column:
    """``1.5e3`` as ``1500.``: the same number in plain decimal text.

    The point moves by at most 40 places; by then the number has more digits
    than an amount can hold, or none left in its cents.
    """
    whole, fraction = F.regexp_extract(t, r"^[+-]?0*([0-9]*)", 1), F.regexp_extract(t, r"\.([0-9]*)", 1)
    exponent = F.regexp_extract(t, r"[eE](.*)$", 1).try_cast("decimal(38,0)")
    point = F.greatest(F.lit(-40), F.least(F.lit(40), F.length(whole) + exponent)).cast("int")
    digits = F.concat(F.repeat(F.lit("0"), F.greatest(-point, F.lit(0))), whole, fraction)
    before = F.greatest(point, F.lit(0))
    return F.concat(
        F.regexp_extract(t, r"^([+-]?)", 1),
        F.lit("0"),
        F.rpad(F.substring(digits, F.lit(1), before), before, F.lit("0")),
        F.lit("."),
        F.substring(digits, before + 1, F.length(digits)),
    )


def dot_decimal_cents(c: Column) -> Column:
    """Dot-decimal text rounded half up to cents, as ``decimal(18,2)``."""

    def read(t: Column) -> Column:
        return _cents(F.when(t.rlike("[eE]"), _without_exponent(t)).otherwise(t))

    return F.when(is_dot_decimal(c), let(F.trim(c), read))


def slip_amount(c: Column) -> Column:
    """A slip amount as ``decimal(18,2)``.

    With a comma, dots group thousands and the comma is the decimal point
    (``1.234,56``); without one, plain dot-decimal (``333``, ``1234.56``).
    Empty, NULL or other text gives NULL.
    """

    def read(t: Column) -> Column:
        br = F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
        plain_ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
        return _cents(F.when(t.contains(","), F.when(t.rlike(BR_DECIMAL), br)).when(plain_ok, t))

    return let(F.trim(c), read)
