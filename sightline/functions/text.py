"""Text expressions used by the extractors.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham space
# mark, en quad through hair space (U+2000..U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes only
    the space).  A plain character-set trim, no regular expression."""
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def strip_join(pieces: Column, sep: str = " ") -> Column:
    """Strip each text piece and join them with one separator; empty pieces stay."""
    return F.array_join(F.transform(pieces, strip_unicode), sep)


def regex_capture(c: Column, pattern: str, group: int = 1) -> Column:
    """The first match's capture group, or NULL when nothing (or only '') is captured."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


MONTHS = ["january", "february", "march", "april", "may", "june",
          "july", "august", "september", "october", "november", "december"]


def month_number(name: Column) -> Column:
    """1 to 12 for a full English month name in any case; NULL for other text."""
    position = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(strip_unicode(name)))
    return F.nullif(position, F.lit(0)).cast("int")


def normalize_label(c: Column) -> Column:
    """A field label as a column name: colons removed, spaces to '_', lower case."""
    return F.lower(F.translate(c, " :", "_"))


def null_if_token(c: Column, token: str = "null") -> Column:
    """NULL for the exact (case-sensitive) text ``token``, else the value."""
    return F.nullif(c, F.lit(token))


def format_day(c: Column) -> Column:
    """A timestamp or date as ``yyyy-MM-dd`` text."""
    return F.date_format(c, "yyyy-MM-dd")


def format_second(c: Column) -> Column:
    """A timestamp as ISO text to the second, ``yyyy-MM-ddTHH:mm:ss``."""
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")


def url_path(url: Column) -> Column:
    """The path of an absolute URL (no query or fragment)."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def path_ends_with(url: Column, suffix: str) -> Column:
    return url_path(url).endswith(suffix)


def register_sql_functions(spark) -> None:
    """Make ``null_if_token`` callable from SQL as ``null_if_token(text)``."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION null_if_token(x STRING) RETURNS STRING "
        "RETURN CASE WHEN x = 'null' THEN NULL ELSE x END"
    )
