"""JSON text that must be exactly one object."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.functions.bind import let

CORRUPT = "_corrupt_record"
# Names the field that follows the text.  No text can contain it on purpose.
AFTER = f"after_{uuid.uuid4().hex}"
# Where a text could close the array around it and open another one.
REOPENS = r'\]\s*,\s*"(?:[^"\\]|\\.)*"\s*:\s*\['


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse a text that is one JSON object, white space around it aside.

    Returns a struct of ``value``, NULL for any other text, and ``exact``, true
    if every field of ``schema`` had the JSON type asked for.  A field of
    another type is NULL while the others are still read.

    Spark's JSON reader stops after the first value and ignores what follows.
    Here the text stands in an array with one more field after it: text after
    the object either breaks the whole or adds an element.  Only a text with
    ``],"name":[`` in it could still pass, so such texts are also tried as the
    value of a field, where the same characters don't fit.
    """
    after = T.StructField(AFTER, T.BooleanType())
    around = T.StructType([T.StructField("v", T.ArrayType(schema)), after, T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(
        F.concat(F.lit('{"v":['), text, F.lit(f'],"{AFTER}":true}}')), around, {"columnNameOfCorruptRecord": CORRUPT}
    )
    plain = F.regexp_replace(text, r"\b(NaN|Infinity)\b", "0")  # get_json_object takes no such numbers
    as_field = F.get_json_object(F.concat(F.lit('{"v":'), plain, F.lit(f',"{AFTER}":true}}')), f"$.{AFTER}")
    alone = F.when(text.rlike(REOPENS), as_field.isNotNull()).otherwise(F.lit(True))

    def read(p: Column) -> Column:
        whole = p[AFTER] & (F.size(p["v"]) == 1) & alone
        return F.struct(F.when(whole, F.get(p["v"], F.lit(0))).alias("value"), p[CORRUPT].isNull().alias("exact"))

    return let(parsed, read)
