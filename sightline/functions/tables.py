"""Table functions for SQL: tables in, tables out."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from sightline.functions.text import UNICODE_WHITE_SPACE, register_sql_functions
from sightline.sources.html import read_page
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

FIELD_CLASS = "field"
FIELD_COLUMNS = "page_id bigint, pos int, raw_label string, texts array<string>, link_text string"


class ReportFields:
    """The labelled field paragraphs of pages, given as a table of ``page_id``, ``url`` and ``html``."""

    def eval(self, page):
        _, _, fields = read_page(page["html"], page["url"], {}, {}, FIELD_CLASS)
        for pos, field in enumerate(fields or []):
            yield page["page_id"], pos, field["raw_label"], field["texts"], field["link_text"]


def register_table_functions(spark: SparkSession) -> None:
    """Make page fields readable from SQL.

    ``report_fields(TABLE(pages))`` gives one row per field paragraph,
    ``field_label(raw_label)`` its label as a column name, and
    ``field_value(texts, link_text)`` its cleaned value.
    """
    register_sql_functions(spark)
    spark.udtf.register("report_fields", udtf(ReportFields, returnType=FIELD_COLUMNS))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION field_label(raw_label STRING) RETURNS STRING "
        "RETURN lower(translate(raw_label, ' :', '_'))"
    )
    joined = f"array_join(transform(texts, t -> btrim(t, '{UNICODE_WHITE_SPACE}')), ' ')"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION field_value(texts ARRAY<STRING>, link_text STRING) RETURNS STRING "
        f"RETURN CASE WHEN {joined} = '' THEN link_text ELSE {joined} END"
    )
