"""The report site: links, the level-by-level crawl, headers, fields and report records.

Stored fetches of the site (``site_pages``) are parsed once per page and the
rest is joins and column expressions.  The site has four levels: index pages
(level 0) link to state listings (1), which link to county listings (2), which
link to report pages (3).  Index and state pages list their links inside
``table.countytbl td.cs``; county pages inside ``span.reportcaption``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.text import path_ends_with
from sightline.operators.fields import (
    fields_to_record, has_any_value, header_class, header_number, labeled_fields,
)
from sightline.operators.links import Hop, crawl_levels, extract_links
from sightline.operators.merge import rank_versions
from sightline.plans.context import load
from sightline.schemas import A_AND_G_COLUMN, A_AND_G_KEY, REPORT_COLUMNS, REPORT_TEXT_COLUMNS, REPORT_VALUE_COLUMNS
from sightline.session import run_stamp
from sightline.sources.html import parse_pages

# The report site's index page; later index pages add ``?page=N``.
DEFAULT_INDEX_URL = "https://reports.example.org/db/"

# Where the site puts things (CSS selectors of its markup).
LISTING_SELECTOR = "table.countytbl td.cs"
CAPTION_SELECTOR = "span.reportcaption"
HEADER_SELECTOR = "span.reportheader"
CLASS_SELECTOR = "span.reportclassification"
FIELD_CLASS = "field"
NAV_SELECTOR = "nav ul li"

REPORT_PAGE = "show_report.asp"
COUNTY_PAGE = "show_county_reports.asp"

# Report column -> normalized page label.
LABEL_OF_COLUMN = {c: c for c in REPORT_TEXT_COLUMNS} | {A_AND_G_COLUMN: A_AND_G_KEY}
KNOWN_LABELS = list(LABEL_OF_COLUMN.values())

REPORT_LEVEL = 3  # hops from an index page to a report
FULL_CRAWL = [Hop("cs"), Hop("cs"), Hop("caption")]
# Trial run: the first state of each index page only, and every county of a
# state but its first.
TRIAL_CRAWL = [Hop("cs", 0, 1), Hop("cs", 1, None), Hop("caption")]


def read_site(pages: DataFrame) -> DataFrame:
    """Parse every fetched page with HTML once: ``page_id, url, fetched_at, status``
    plus ``links``, ``firsts`` and ``fields``."""
    return parse_pages(
        pages.where(F.col("html").isNotNull()),
        keep=["page_id", "url", "fetched_at", "status"],
        link_selectors={"cs": LISTING_SELECTOR, "caption": CAPTION_SELECTOR},
        first_selectors={"header": HEADER_SELECTOR, "class": CLASS_SELECTOR},
        field_class=FIELD_CLASS,
    )


def best_fetch_per_url(df: DataFrame) -> DataFrame:
    """A URL's page: its successful fetch with the latest fetched_at, then larger page_id."""
    return rank_versions(
        df.where(F.col("status") == 200), ["url"], [F.col("fetched_at").desc_nulls_last(), F.col("page_id").desc()]
    )


def page_links(parsed: DataFrame) -> DataFrame:
    """Listing links of every parsed page: page_id, selector, pos, text, target."""
    return extract_links(parsed, ["cs", "caption"], ["page_id"]).select(
        "page_id", "selector", "pos", "text", "target")


def crawl_site(parsed: DataFrame, index_url: str = DEFAULT_INDEX_URL, hops: list[Hop] | None = None) -> DataFrame:
    """Crawl the stored site from its index pages: ``url, level, parent_url``."""
    best = best_fetch_per_url(parsed).select("url", "links")
    edges = extract_links(best, ["cs", "caption"], ["url"]).select("url", "selector", "pos", "target")
    edges = edges.checkpoint(eager=True)
    seed_pattern = "^" + re.escape(index_url) + r"(\?page=[0-9]+)?$"
    seeds = best.where(F.col("url").rlike(seed_pattern)).select("url")
    return crawl_levels(seeds, edges, best.select("url"), hops or FULL_CRAWL)


def report_headers(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "page_id", "url",
        header_number(F.col("firsts")["header"]).alias("report_number"),
        header_class(F.col("firsts")["class"]).alias("report_class"),
    )


def report_records(parsed: DataFrame) -> DataFrame:
    """One record per parsed report page: page_id, url, fetched_at, status and the
    18 report values (no version yet)."""
    with_header = parsed.select(
        "page_id", "url", "fetched_at", "status", "fields",
        header_number(F.col("firsts")["header"]).alias("report_number"),
        header_class(F.col("firsts")["class"]).alias("report_class"),
    )
    keep = ["page_id", "url", "fetched_at", "status", "report_number", "report_class"]
    rec = fields_to_record(with_header, "fields", LABEL_OF_COLUMN, keep)
    return rec.select("page_id", "url", "fetched_at", "status", *REPORT_VALUE_COLUMNS)


def is_report_page(url_col: str = "url"):
    return path_ends_with(F.col(url_col), REPORT_PAGE)


def parse_report_pages(parsed: DataFrame, as_of: _dt.datetime | None = None, urls: DataFrame | None = None) -> DataFrame:
    """The 19-column report table from parsed report pages.

    One row per report URL (its latest successful fetch), restricted to ``urls``
    when given; pages whose 18 values are all NULL or empty are dropped;
    ``pulled_datetime`` is the run time ``as_of``.
    """
    pages = parsed.where(is_report_page() & (F.col("status") == 200))
    if urls is not None:
        pages = pages.join(urls.select("url").distinct(), "url", "left_semi")
    records = report_records(pages)
    kept = best_fetch_per_url(records).where(has_any_value(REPORT_VALUE_COLUMNS))
    stamp = run_stamp(as_of).alias("pulled_datetime")
    return kept.select(*REPORT_VALUE_COLUMNS, stamp).select(*REPORT_COLUMNS)


def blank_report_pages(parsed_or_failed: DataFrame, pages: DataFrame) -> DataFrame:
    """Report page fetches that give no report: 'failed' (status not 200 or no
    HTML) or 'blank' (nothing to extract)."""
    report_fetches = pages.where(is_report_page())
    failed = report_fetches.where((F.col("status") != 200) | F.col("status").isNull() | F.col("html").isNull()).select(
        "page_id", "url", "status", F.lit("failed").alias("reason"))
    ok = parsed_or_failed.where(is_report_page() & (F.col("status") == 200))
    blank = report_records(ok).where(~has_any_value(REPORT_VALUE_COLUMNS)).select(
        "page_id", "url", "status", F.lit("blank").alias("reason"))
    return failed.unionByName(blank)


def broken_report_links(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    """Report links on county listings whose target was never fetched successfully."""
    listings = parsed.where(path_ends_with(F.col("url"), COUNTY_PAGE))
    links = extract_links(listings, ["caption"], ["url"]).select(F.col("url").alias("listing_url"), "target")
    good = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select(F.col("url").alias("target"))
    last = rank_versions(
        pages.select(F.col("url").alias("target"), "status", "fetched_at", "page_id"),
        ["target"], [F.col("fetched_at").desc_nulls_last(), F.col("page_id").desc()],
    ).select("target", F.col("status").alias("last_status"))
    return (
        links.where(F.col("target").isNotNull()).distinct()
        .join(good, "target", "left_anti")
        .join(last, "target", "left")
        .select("target", "listing_url", "last_status")
    )


def field_label_inventory(fields: DataFrame) -> DataFrame:
    return fields.groupBy("label").agg(
        F.count(F.lit(1)).alias("paragraphs"),
        F.count_distinct("page_id").alias("pages"),
    ).withColumn("known", F.col("label").isin(KNOWN_LABELS))


def shared_page_links(pages: DataFrame) -> DataFrame:
    """Navigation links (``nav ul li a``) of raw web pages: page_id, pos, href, target."""
    parsed = parse_pages(pages, keep=["page_id"], link_selectors={"nav": NAV_SELECTOR})
    return extract_links(parsed, ["nav"], ["page_id"]).select("page_id", "pos", "href", "target")


def recrawl_schedule(pages: DataFrame, crawled: DataFrame, budget: int, as_of: _dt.date) -> DataFrame:
    """The report pages to fetch again: those likeliest to have changed, shared between counties.

    ``due`` is the number of changes expected since the last fetch.  It follows from the
    changes between earlier fetches, over the time they span and one more year, in which
    every page is taken to have changed once.  Each county's most due page comes first,
    then each one's second, and so on until the ``budget`` is spent.
    """
    fetched = pages.where("status = 200 and html is not null").select(
        "url", "page_id", "fetched_at", F.sha2("html", 256).alias("content"))
    before = F.lag("content").over(Window.partitionBy("url").orderBy("fetched_at", "page_id"))
    history = fetched.withColumn("changed", F.coalesce(before != F.col("content"), F.lit(False))).groupBy("url").agg(
        F.count_if("changed").alias("changes"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    since = F.datediff(F.lit(as_of), F.col("last").cast("date"))
    span = F.datediff(F.col("last").cast("date"), F.col("first").cast("date"))
    rate = (F.col("changes") + 1) / (span + 365)
    named = [F.try_parse_url("parent_url", F.lit("QUERY"), F.lit(c)).alias(c) for c in ("state", "county")]
    due = crawled.where(F.col("level") == REPORT_LEVEL).select("url", *named).join(history, "url", "left").select(
        "url", "state", "county", F.coalesce("changes", F.lit(0)).alias("changes"), (rate * since).alias("due"))
    order = [F.col("due").desc_nulls_last(), F.col("url")]
    turns = due.withColumn("turn", F.row_number().over(Window.partitionBy("state", "county").orderBy(*order)))
    chosen = turns.where(F.col("turn") <= budget).orderBy("turn", *order).limit(budget)
    # At most ``budget`` rows are numbered.
    place = F.row_number().over(Window.orderBy("turn", *order)).cast("long")
    return chosen.select(place.alias("place"), "url", "state", "county", "changes", "due")


# -------------------------------------------------------------------------- jobs
def recrawl_schedule_job(spark: SparkSession, data_dir: str, limit: int = 500,
                         as_of: _dt.date = _dt.date(2027, 1, 1)) -> DataFrame:
    """Choose which report pages to fetch again within a budget."""
    return recrawl_schedule(load(spark, data_dir, "site_pages"), crawl_report_site_job(spark, data_dir), limit, as_of)


def _report_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = load(spark, data_dir, "site_pages")
    return read_site(pages.where(is_report_page() & (F.col("status") == 200)))


def extract_page_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_links(read_site(load(spark, data_dir, "site_pages")))


def extract_links_shared_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_page_links(load(spark, data_dir, "pages"))


def crawl_report_site_job(spark: SparkSession, data_dir: str, trial: bool = False) -> DataFrame:
    parsed = read_site(load(spark, data_dir, "site_pages").where(F.col("status") == 200)).checkpoint(eager=True)
    return crawl_site(parsed, hops=TRIAL_CRAWL if trial else FULL_CRAWL)


def trial_crawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_report_site_job(spark, data_dir, trial=True)


def extract_report_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_headers(_report_fetches(spark, data_dir))


def extract_labeled_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_fields(_report_fetches(spark, data_dir), ["page_id"])


def field_label_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_label_inventory(labeled_fields(_report_fetches(spark, data_dir), ["page_id"]))


def blank_report_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = load(spark, data_dir, "site_pages").where(is_report_page())
    parsed = read_site(pages.where(F.col("status") == 200))
    return blank_report_pages(parsed, pages)


def broken_report_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = load(spark, data_dir, "site_pages")
    parsed = read_site(pages.where(path_ends_with(F.col("url"), COUNTY_PAGE)))
    return broken_report_links(parsed, pages)


def parse_report_pages_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    return parse_report_pages(_report_fetches(spark, data_dir), as_of)
