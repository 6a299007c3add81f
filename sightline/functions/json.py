"""Strict tests of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON reader takes these by default; the JSON standard does not.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, white space aside; never NULL.

    Spark's JSON functions stop after the first value and ignore what follows it.
    Placed inside an array and inside an object, such text breaks at least one of
    the two: whatever could close or continue the one is an error in the other.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "struct<value: string>", STRICT)["value"]
    starts = F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{"))
    return F.coalesce(starts & (F.size(element) == 1) & member.isNotNull(), F.lit(False))
