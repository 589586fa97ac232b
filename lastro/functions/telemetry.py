"""Telemetry messages: the JSON payload schema, decoding and encoding.

A message value is one JSON object of eighteen fields.  The payload is
parsed once with every field read as VARIANT, which keeps the JSON type of
each value; typed columns are then taken only from values of the right
JSON type, so text in a number field, a fraction in an integer field or a
word inside the waveform array become NULL for that value alone.  The same
parse tells the quarantine job which rule a message breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.functions.json import parse_object

# Payload fields in order, with their column types.
PAYLOAD_FIELDS: list[tuple[str, str]] = [
    ("_id", "string"),
    ("Id", "long"),
    ("Timestamp", "timestamp_object"),
    ("TTNR", "string"),
    ("SNR", "long"),
    ("State", "long"),
    ("I_A1", "string"),
    ("I_B1", "string"),
    ("I1", "double"),
    ("Mabs", "double"),
    ("p_HD1", "double"),
    ("pG", "double"),
    ("pT", "double"),
    ("pXZ", "double"),
    ("T3", "double"),
    ("nan", "double"),
    ("Q1", "long"),
    ("a_01X", "double_array"),
]
PAYLOAD_NAMES = [n for n, _ in PAYLOAD_FIELDS]
DOUBLE_FIELDS = [n for n, k in PAYLOAD_FIELDS if k == "double"]

TIMESTAMP_TYPE = T.StructType([T.StructField("$date", T.LongType())])

SPARK_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "timestamp_object": TIMESTAMP_TYPE,
    "double_array": T.ArrayType(T.DoubleType()),
}

RAW_SCHEMA = T.StructType([T.StructField(n, T.VariantType()) for n in PAYLOAD_NAMES])


def _only(schema: T.StructType, names: list[str]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name in names])


def parse_raw(value: Column, names: list[str] = PAYLOAD_NAMES) -> Column:
    """Parse the named fields of a message value, keeping each one's JSON
    type (VARIANT).  ``NaN`` tokens are accepted as numbers; NULL unless the
    value is one JSON object."""
    return parse_object(value, _only(RAW_SCHEMA, names))["value"]


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_integer(v: Column) -> Column:
    return _kind(v) == "BIGINT"


def _is_number(v: Column) -> Column:
    k = _kind(v)
    return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def _is_text(v: Column) -> Column:
    return _kind(v) == "STRING"


def _as_long(v: Column) -> Column:
    return F.when(_is_integer(v), F.try_variant_get(v, "$", "bigint"))


def _as_double(v: Column) -> Column:
    return F.when(_is_number(v), F.try_variant_get(v, "$", "double"))


def _as_text(v: Column) -> Column:
    return F.when(_is_text(v), F.try_variant_get(v, "$", "string"))


def _date_of(ts: Column) -> Column:
    return F.try_variant_get(ts, '$["$date"]', "variant")


def _as_timestamp_object(v: Column) -> Column:
    return F.when(_kind(v).startswith("OBJECT"), F.struct(_as_long(_date_of(v)).alias("$date")))


NUMERIC_ARRAY = r"^ARRAY<(BIGINT|DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\)|VOID)>$"


def _as_double_array(v: Column) -> Column:
    """An all-number array is cast in one step; only arrays holding other
    JSON types take the element-by-element path."""
    kind = _kind(v)
    items = F.try_variant_get(v, "$", "array<variant>")
    return (
        F.when(kind.rlike(NUMERIC_ARRAY), F.try_variant_get(v, "$", "array<double>"))
        .when(kind.startswith("ARRAY"), F.transform(items, _as_double))
    )


CONVERT = {
    "string": _as_text,
    "long": _as_long,
    "double": _as_double,
    "timestamp_object": _as_timestamp_object,
    "double_array": _as_double_array,
}


def decoded_fields(raw: Column, names: list[str] = PAYLOAD_NAMES) -> list[Column]:
    """The typed payload columns from a ``parse_raw`` result of these fields."""
    return [CONVERT[k](raw[n]).cast(SPARK_TYPES[k]).alias(n) for n, k in PAYLOAD_FIELDS if n in names]


# Typed parse for the common case: numbers, the timestamp object and the
# waveform are read with their column types (a JSON type mismatch makes the
# parse inexact), text fields as VARIANT so non-text values can be
# told apart.  Quoted special numbers ("NaN", "Infinity", ...) are accepted
# by the typed reader, so messages holding them take the exact path.
FAST_SCHEMA = T.StructType(
    [T.StructField(n, T.VariantType() if k == "string" else SPARK_TYPES[k]) for n, k in PAYLOAD_FIELDS]
)
QUOTED_SPECIAL = r'"[+-]?(NaN|Infinity|INF)"'


def parse_fast(value: Column, names: list[str] = PAYLOAD_NAMES) -> Column:
    """Typed parse of the named fields of a message value under ``FAST_SCHEMA``
    (see ``parse_object`` for the result)."""
    return parse_object(value, _only(FAST_SCHEMA, names))


def fast_is_exact(value: Column, fast: Column) -> Column:
    """True when the typed parse already gives the exact decoded values:
    no field had an unexpected JSON type and no quoted special number."""
    return fast["value"].isNotNull() & fast["exact"] & ~F.coalesce(value.rlike(QUOTED_SPECIAL), F.lit(False))


def fast_fields(fast: Column, names: list[str] = PAYLOAD_NAMES) -> list[Column]:
    return [
        (_as_text(fast[n]) if k == "string" else fast[n]).cast(SPARK_TYPES[k]).alias(n)
        for n, k in PAYLOAD_FIELDS
        if n in names
    ]


def _valid_type(name: str, kind: str, v: Column) -> Column:
    if kind == "string":
        ok = _is_text(v)
    elif kind == "long":
        ok = _is_integer(v)
    elif kind == "double":
        ok = _is_number(v)
    elif kind == "timestamp_object":
        ok = _kind(v).startswith("OBJECT") & F.coalesce(_is_integer(_date_of(v)), F.lit(False))
    else:
        ok = _kind(v).rlike(NUMERIC_ARRAY)
    return F.is_variant_null(v) | ok


def rejection_reason(value: Column, raw: Column) -> Column:
    """The first rule a message breaks, or NULL for a valid message:
    ``null_value``, ``malformed``, ``missing_field``, ``wrong_type``."""
    missing = F.lit(False)
    wrong = F.lit(False)
    for name, kind in PAYLOAD_FIELDS:
        missing = missing | raw[name].isNull()
        wrong = wrong | ~_valid_type(name, kind, raw[name])
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(raw.isNull(), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
    )


# ------------------------------------------------------------------ encoding


def _json_text(c: Column) -> Column:
    """A string as a JSON string literal (or ``null``)."""
    # to_json escapes the text as JSON requires; strip the array brackets.
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1)


def _json_double(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))


def _json_long(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def encode_payload(row: dict[str, Column]) -> Column:
    """Render decoded payload columns as one JSON object, fields in payload
    order: numbers stay numbers (NaN as the token ``NaN``), NULLs are
    written as ``null``, ``Timestamp`` is ``{"$date": ...}`` and
    ``a_01X`` an array."""
    parts = []
    for i, (name, kind) in enumerate(PAYLOAD_FIELDS):
        c = row[name]
        if kind == "string":
            text = _json_text(c)
        elif kind == "long":
            text = _json_long(c)
        elif kind == "double":
            text = _json_double(c)
        elif kind == "timestamp_object":
            text = F.when(c.isNull(), F.lit("null")).otherwise(
                F.concat(F.lit('{"$date":'), _json_long(c["$date"]), F.lit("}"))
            )
        else:
            text = F.when(c.isNull(), F.lit("null")).otherwise(
                F.concat(F.lit("["), F.array_join(F.transform(c, _json_double), ","), F.lit("]"))
            )
        parts.append(F.lit(("{" if i == 0 else ",") + f'"{name}":'))
        parts.append(text)
    parts.append(F.lit("}"))
    return F.concat(*parts)
