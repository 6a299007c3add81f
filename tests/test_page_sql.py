"""Fields read in SQL equal those that the column expressions extract."""

import pytest
from pyspark.sql import functions as F

from sightline.functions.tables import register_table_functions
from sightline.functions.text import null_if_token
from sightline.plans.page_sql import report_fields_in_sql_job
from sightline.plans.site import extract_labeled_fields_job
from tests.reference import rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_equals_column_expressions(spark, data_root, folder):
    want = extract_labeled_fields_job(spark, f"{data_root}/{folder}").withColumn("value", null_if_token(F.col("value")))
    got = report_fields_in_sql_job(spark, f"{data_root}/{folder}")
    assert got.columns == want.columns
    assert rows_of_spark(got) == rows_of_spark(want) != []


def test_fields_of_odd_pages(spark):
    register_table_functions(spark)
    html = '<p class="field"><span class="field">A &amp; B:</span>  null  </p><p class="field"><span class="field">C D:</span> <a href="x"> y </a></p>'
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (None, "u", html)], "page_id long, url string, html string")
    found = spark.sql(
        "SELECT page_id, pos, field_label(raw_label) AS label, null_if_token(field_value(texts, link_text)) AS value "
        "FROM report_fields(TABLE({pages}))", pages=pages)
    rows = sorted((r.page_id or 0, r.pos, r.label, r.value) for r in found.collect())
    assert rows == [(i, *row) for i in (0, 1) for row in [(0, "a_&_b", None), (1, "c_d", " y ")]]
