"""Search the full text of the stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.search import best_matches
from sightline.plans.context import load
from sightline.plans.reports import latest_reports

SEARCHED_COLUMNS = ["location_details", "observed", "also_noticed", "other_stories", "environment"]
QUERIES = ["tracks near a creek", "wood knock at night", "strange smell by the road"]


def search_reports(reports: DataFrame, queries: list[str], k: int = 10) -> DataFrame:
    """The ``k`` reports whose latest version answers each query best, most relevant first."""
    text = F.concat_ws("\n", *SEARCHED_COLUMNS)  # the line break keeps words of two columns apart
    texts = latest_reports(reports).select(F.col("report_number").alias("id"), text.alias("text"))
    return best_matches(texts, queries, k).select("query", "place", F.col("id").alias("report_number"), "score")


def search_reports_job(spark: SparkSession, data_dir: str, queries: list[str] = QUERIES, k: int = 10) -> DataFrame:
    """Search all reports and return the best matches of each query."""
    return search_reports(load(spark, data_dir, "reports"), queries, k)


# ------------------------------------------------------------------ reference SQL
SEARCH_REPORTS_SQL = f"""
WITH latest AS (
  SELECT report_number, concat_ws(chr(10), {', '.join(SEARCHED_COLUMNS)}) AS text
  FROM reports WHERE report_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_number ORDER BY pulled_datetime DESC) = 1),
words AS (SELECT report_number, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}]+') AS words FROM latest),
sizes AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM words),
counts AS (
  SELECT report_number, length, word, count(*) AS f
  FROM (SELECT report_number, len(words) AS length, unnest(words) AS word FROM words) GROUP BY ALL),
holders AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
asked AS (
  SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), '[\\p{{L}}\\p{{Nd}}]+')) AS word
  FROM (VALUES {', '.join(f"('{q}')" for q in QUERIES)}) AS q(query)),
scored AS (
  SELECT query, report_number,
    sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean)) ORDER BY word) AS score
  FROM asked JOIN holders USING (word) JOIN counts USING (word), sizes GROUP BY query, report_number)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, report_number) AS INTEGER) AS place,
  report_number, score
FROM scored QUALIFY place <= 10
"""
