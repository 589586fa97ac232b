"""Brazilian company tax ids (CNPJ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.bind import let

# Standard CNPJ modulo-11 weights for the first and second check digit.
FIRST_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
SECOND_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def _check_digit(digits: Column, weights: list[int]) -> Column:
    total = sum(F.substring(digits, i + 1, 1).cast("int") * w for i, w in enumerate(weights))
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def valid_cnpj(c: Column) -> Column:
    """True when the id, after removing white space, ``.``, ``/`` and ``-``,
    is 14 digits whose last two are the modulo-11 check digits."""

    def check(d: Column) -> Column:
        well_formed = d.rlike(r"^[0-9]{14}$")
        checks = (F.substring(d, 13, 1).cast("int") == _check_digit(d, FIRST_WEIGHTS)) & (
            F.substring(d, 14, 1).cast("int") == _check_digit(d, SECOND_WEIGHTS)
        )
        return F.coalesce(well_formed & F.when(well_formed, checks), F.lit(False))

    return let(F.regexp_replace(c, r"[\s./-]", ""), check)
