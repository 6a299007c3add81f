"""Unpack weather replies: one JSON parse per row, members read as text, then typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.json import STRICT
from sightline.functions.text import null_if_token
from sightline.schemas import WEATHER_MEMBERS

NUMERIC_MEMBERS = [m for _, m, numeric in WEATHER_MEMBERS if numeric]

# Every member as text: a JSON string gives its value, a number its literal,
# an array or object its compact JSON text.
DAY_AS_TEXT = "struct<" + ", ".join(f"`{m}`: string" for _, m, _ in WEATHER_MEMBERS) + ">"
PAYLOAD_AS_TEXT = f"struct<days: array<{DAY_AS_TEXT}>>"


def parse_payload(data: Column, strict: bool = True) -> Column:
    """Parse a reply into ``struct<days: array<struct<member: string>>>``.

    Strict parsing fails the job on text that is not JSON or on a ``days`` that
    is not an array; lenient parsing gives NULL instead.
    """
    return F.from_json(data, PAYLOAD_AS_TEXT, STRICT | {"mode": "FAILFAST"} if strict else STRICT)


def number_or_null(text: Column) -> Column:
    """Decimal text as float, NULL for any other text.

    A plain cast would also take Java's type suffixes, as in ``12f``, and ``NaN``.
    """
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("float"))


def strict_float(text: Column, what: str) -> Column:
    """Cast text to float, failing the job on text that is not a number."""
    return F.when(text.isNull(), F.lit(None).cast("float")).otherwise(
        F.coalesce(
            number_or_null(text),
            F.raise_error(F.concat(F.lit(f"weather member {what} is not a number: "), text)),
        ).cast("float")
    )


def first_day_columns(payload: Column, strict: bool = True) -> list[Column]:
    """The 17 typed weather columns from the first element of ``days``.

    Later days are ignored; an empty or absent ``days`` gives NULLs.  A member
    that is absent, JSON null or the text 'null' is NULL.
    """
    day = F.get(payload["days"], 0)
    out = []
    for column, member, numeric in WEATHER_MEMBERS:
        text = null_if_token(day[member])
        if numeric:
            value = strict_float(text, member) if strict else number_or_null(text)
        else:
            value = text
        out.append(value.alias(column))
    return out
