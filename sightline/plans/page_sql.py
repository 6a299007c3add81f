"""Questions about report pages asked in SQL alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.tables import register_table_functions
from sightline.plans.context import load
from sightline.plans.site import REPORT_PAGE

# Pages are dealt out by their id first, as parsing costs far more than moving them.
REPORT_FIELDS_QUERY = """
SELECT page_id, pos, raw_label, field_label(raw_label) AS label, null_if_token(field_value(texts, link_text)) AS value
FROM report_fields(TABLE(
  SELECT /*+ REPARTITION(page_id) */ page_id, url, html FROM {pages}
  WHERE status = 200 AND html IS NOT NULL AND endswith(regexp_extract(url, '^[^:/?#]+://[^/?#]*([^?#]*)', 1), {report_page})))
"""


def report_fields_in_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled field of the report pages, read by SQL table functions; the text ``null`` is NULL."""
    register_table_functions(spark)
    return spark.sql(REPORT_FIELDS_QUERY, pages=load(spark, data_dir, "site_pages"), report_page=REPORT_PAGE)
