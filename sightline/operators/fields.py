"""Report pages: header values and labelled field paragraphs to one record per page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.text import normalize_label, regex_capture, strip_join
from sightline.operators.once import select_once


def header_number(header_text: Column, marker: str = "Report # ") -> Column:
    """The digits right after the first ``marker`` of the header, as bigint; NULL
    when there is no marker or no digit follows the first one."""
    at = F.instr(header_text, marker)
    after = F.when(at > 0, F.substring(header_text, at + len(marker), F.length(header_text)))
    return regex_capture(after, r"^(\d+)").try_cast("long")


def header_class(class_text: Column) -> Column:
    """Text between the first '(' and the last ')' of the classification; '' is NULL."""
    return regex_capture(class_text, r"(?s)\((.*)\)")


def field_value(field: Column) -> Column:
    """A paragraph's own text nodes, each stripped and joined by one space.  When
    that is empty, the first child link's text (unstripped), else NULL."""
    value = strip_join(field["texts"])
    return F.when(value == "", field["link_text"]).otherwise(value)


def labeled_fields(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per field paragraph: ``keep..., pos, raw_label, label, value``."""
    exploded = parsed.select(*keep, F.posexplode("fields").alias("pos", "f"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.col("f.raw_label").alias("raw_label"),
        normalize_label(F.col("f.raw_label")).alias("label"),
        field_value(F.col("f")).alias("value"),
    )


def fields_to_record(df: DataFrame, fields: str, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """Pivot an array of field structs into one column per wanted label, with no shuffle.

    ``columns`` maps output column -> normalized label.  The text nodes of repeated
    labels are joined in page order like those of one paragraph; only if that gives
    nothing does the first link's text stand in.  An absent label is NULL.  Labels
    are normalized once per paragraph, in their own projection.
    """
    labels = F.transform(fields, lambda f: normalize_label(f["raw_label"]))
    labeled = select_once(df, [*keep, fields], [labels.alias("_labels")])
    out = []
    for column, label in columns.items():
        same = F.filter(fields, lambda f, i: F.get("_labels", i) == F.lit(label))
        value = strip_join(F.flatten(F.transform(same, lambda f: f["texts"])))
        link = F.get(F.filter(F.transform(same, lambda f: f["link_text"]), lambda t: t.isNotNull()), 0)
        out.append(F.when(F.size(same) > 0, F.when(value == "", link).otherwise(value)).alias(column))
    return labeled.select(*keep, *out)


def has_any_value(columns: list[str]) -> Column:
    """True when some column holds a value other than NULL or ''."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | (F.col(c).isNotNull() & (F.col(c).cast("string") != ""))
    return cond
