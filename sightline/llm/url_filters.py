"""Judge URLs by rules on host suffixes and path prefixes.

Every URL is expanded into the expressions a rule could have: each suffix of its
host at a label boundary, up to as many labels as a rule has, joined with each prefix
of its path.  Expressions meet
the rules in an equi-join on the first digits of a digest; the full digest then
confirms the match, and the longest matching rule decides.  Only distinct pairs of
host and path are expanded, so a host with many pages costs no more than its paths.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
with A-Z in lower case; the path follows it up to ``?``, ``#`` or the end.  A NULL
URL and one without ``://`` have neither and match no rule.  Of equally long rules
the one with the longer host wins, and of rules that differ only in verdict, block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import lower_ascii, read_table
from sightline.operators.once import select_once

PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _digest(host, path):
    return F.sha2(F.concat(host, path), 256)


def split_url(urls: DataFrame) -> DataFrame:
    """``urls`` as the struct ``row`` with the ``host`` and ``path`` of its column ``url``."""
    address = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    rows = urls.select(F.struct("*").alias("row"), address.alias("address"))
    host = lower_ascii(F.regexp_extract("address", r"^[^/?#]*", 0))
    return rows.select("row", host.alias("host"), F.regexp_extract("address", r"^[^/?#]*([^?#]*)", 1).alias("path"))


def _expressions(targets: DataFrame, path_lengths: list[int], most_labels: int) -> DataFrame:
    """Each distinct ``host`` and ``path`` with the ``digest`` of every expression it fits."""
    # Only the end of a host can match, however many labels it has.
    labels = F.split("host", r"\.", -1)
    labels = F.slice(labels, F.greatest(F.size(labels) - most_labels + 1, F.lit(1)), most_labels)
    parts = select_once(targets, ["host", "path"], [labels.alias("labels")])
    lengths = F.filter(F.array(*map(F.lit, path_lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    suffixes = parts.select(
        "host", "path", "labels", lengths.alias("lengths"), F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("i")
    )
    suffix = F.array_join(F.slice("labels", F.col("i"), F.size("labels")), ".")
    prefixes = suffixes.select("host", "path", suffix.alias("suffix"), F.explode("lengths").alias("n"))
    return prefixes.select("host", "path", _digest(F.col("suffix"), F.substring("path", F.lit(1), F.col("n"))).alias("digest"))


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict for every row of ``urls`` (``url``) under ``rules`` (``host``, ``path``, ``verdict``).

    Returns the struct ``row`` (the given row), ``host``, ``path``, ``rule`` (host and
    path of the rule that decides, else NULL) and ``verdict``.
    """
    split = split_url(urls)
    # One small number per distinct length of a rule's path.
    path_lengths = sorted(r.n for r in rules.select(F.length("path").alias("n")).distinct().collect() if r.n is not None)
    most_labels = rules.agg(F.max(F.size(F.split("host", r"\.", -1)))).first()[0] or 1
    listed = rules.select(
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            "verdict",
            F.concat("host", "path").alias("rule"),
        ).alias("found"),
        _digest(F.col("host"), F.col("path")).alias("digest"),
    )
    buckets = listed.groupBy(F.substring("digest", 1, PREFIX_DIGITS).alias("prefix")).agg(
        F.collect_list(F.struct("digest", "found")).alias("rules")
    )
    expressions = _expressions(split.filter("host != ''").select("host", "path").distinct(), path_lengths, max(most_labels, 1))
    matched = expressions.join(buckets, F.substring("digest", 1, PREFIX_DIGITS) == F.col("prefix")).select(
        "host", "path", F.explode(F.filter("rules", lambda r: r["digest"] == F.col("digest"))).alias("match")
    )
    decided = matched.groupBy("host", "path").agg(F.max("match.found").alias("found"))
    return split.join(decided, ["host", "path"], "left").select(
        "row",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for the URL of every crawled page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
