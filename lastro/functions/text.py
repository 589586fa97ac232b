"""Text helpers: identifiers, names, Python-style renderings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from lastro.functions.bind import let


def digits_only(c: Column) -> Column:
    """Keep only the digits 0-9 (tax ids written with dots, slashes,
    dashes or spaces).  NULL stays NULL."""
    return F.regexp_replace(c, r"[^0-9]", "")


def pad_branch(c: Column, width: int = 4) -> Column:
    """Left-pad a branch code with zeros (``417`` -> ``0417``); longer codes
    are kept whole."""
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def branch_number(c: Column) -> Column:
    """A branch compared as an integer: all-digit text becomes its value,
    so ``417`` and ``0417`` are equal.  Other text only equals itself.
    Returned as text to serve as a join key, with a mark for each kind."""
    stripped = F.regexp_replace(c, r"^0+(?=[0-9])", "")
    return F.when(c.rlike(r"^[0-9]+$"), F.concat(F.lit("#"), stripped)).otherwise(F.concat(F.lit("="), c))


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition.  Spark SQL has no normalisation function,
    so this one step runs as an Arrow-batched pandas UDF."""
    return s.str.normalize("NFC")


def clean_name(c: Column) -> Column:
    """Unicode NFC, trimmed, inner white-space runs collapsed to one space.
    Case is kept."""
    return F.trim(F.regexp_replace(nfc(c), r"\s+", " "))


def none_text(c: Column) -> Column:
    """Render a value as text the way Python's ``f"{v}"`` does for strings
    and missing values: NULL becomes the text ``None``."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def plain_double_text(d: Column) -> Column:
    """Shortest decimal text that reads back to the double ``d``, written
    without an exponent and with at least one digit after the point
    (``150.0``, ``0.30000000000000004``, ``14125651.48``).

    Spark already prints the shortest round-trip digits but switches to
    scientific notation below 1e-3 and from 1e7 on; this moves the point
    back into place with string functions, so it stays in the JVM.
    """
    def render(s: Column) -> Column:
        mant = F.substring_index(s, "E", 1)
        exp = F.substring_index(s, "E", -1).cast("int")
        neg = mant.startswith("-")
        m = F.regexp_replace(mant, "^-", "")
        digits = F.concat(F.substring_index(m, ".", 1), F.substring_index(m, ".", -1))
        pos = exp + F.lit(1)
        short = F.length(digits) <= pos
        big_int = F.when(short, F.rpad(digits, pos, "0")).otherwise(digits.substr(F.lit(1), pos))
        big_frac = F.when(short, F.lit("0")).otherwise(digits.substr(pos + F.lit(1), F.lit(64)))
        small_frac = F.regexp_replace(F.concat(F.repeat(F.lit("0"), -exp - F.lit(1)), digits), "0+$", "")
        plain = F.when(exp >= 0, F.concat(big_int, F.lit("."), big_frac)).otherwise(F.concat(F.lit("0."), small_frac))
        plain = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), plain)
        return F.when(s.contains("E") & ~s.contains("Infinity"), plain).otherwise(s)

    return let(d.cast("string"), render)


def python_repr_text(c: Column) -> Column:
    """Python's ``repr`` of a text value: single quotes, unless the text
    holds a single quote and no double quote, in which case double quotes.
    Backslashes, the chosen quote, tab, newline and carriage return are
    escaped.  NULL renders as ``None`` (no quotes), as Python prints it."""
    esc = c
    for char, escaped in (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r")):
        esc = F.replace(esc, F.lit(char), F.lit(escaped))
    use_double = c.contains("'") & ~c.contains('"')
    single = F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit(r"\'")), F.lit("'"))
    double = F.concat(F.lit('"'), esc, F.lit('"'))
    return F.when(c.isNull(), F.lit("None")).when(use_double, double).otherwise(single)


def dict_text(fields: list[tuple[str, Column]]) -> Column:
    """Render ordered (name, text value) pairs as Python dict text:
    ``{'a': '1', 'b': 'x'}``.

    The rendering stands in the plan once for all fields, since a stream
    plans it anew for every batch."""
    names = F.array(*[F.lit(f"'{name}': ") for name, _ in fields])
    values = F.transform(F.array(*[value for _, value in fields]), python_repr_text)
    return F.concat(F.lit("{"), F.array_join(F.zip_with(names, values, lambda n, v: F.concat(n, v)), ", "), F.lit("}"))
