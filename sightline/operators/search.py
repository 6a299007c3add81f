"""Rank texts by how well they answer a query of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import work_root

# Repeats of a word count less and less; a long text needs more of them.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def words_of(text: Column) -> Column:
    """The longest runs of Unicode letters and digits, in lower case; NULL has none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(runs, F.lower)


def best_matches(texts: DataFrame, queries: list[str], k: int) -> DataFrame:
    """The ``k`` best of ``texts`` (unique ``id``, ``text``) for each query: ``query``, ``place``, ``id``, ``score``.

    The score is Okapi BM25: it adds up the query's different words, of which rare ones
    weigh more.  Texts without any of them are left out, and of equally good ones the
    smallest id comes first.

    Every text is read once and only its counts of the asked words are kept, so no index
    of all words is built.  The asked words are few, as the caller names the queries.
    """
    spark = texts.sparkSession
    work_root(spark)  # names the checkpoint folder where none is set
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
    wanted = F.array(*[F.lit(r.word) for r in asked.select("word").distinct().collect()]).cast("array<string>")

    worded = texts.select("id", words_of(F.col("text")).alias("words"))
    counted = worded.select(
        "id", F.size("words").alias("length"), F.filter("words", lambda w: F.array_contains(wanted, w)).alias("hits")
    ).checkpoint(eager=True)
    total, mean_length = counted.agg(F.count(F.lit(1)), F.avg("length")).first()

    found = counted.select("id", "length", "hits", F.explode(F.array_distinct("hits")).alias("word"))
    times = F.size(F.filter("hits", lambda w: w == F.col("word")))
    found = found.select("id", "length", "word", times.alias("times"))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = asked.join(holders, "word").select("query", "word", rarity.alias("rarity")).checkpoint(eager=True)

    against = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length or 1.0))
    part = F.col("rarity") * F.col("times") * (SATURATION + 1) / (F.col("times") + against)
    # One row per asked word at most; adding in word order gives equal texts equal scores.
    parts = F.sort_array(F.collect_list(F.struct("word", part.alias("part"))))
    scored = found.join(F.broadcast(weighed), "word").groupBy("query", "id").agg(
        F.aggregate(parts, F.lit(0.0), lambda sum_, p: sum_ + p["part"]).alias("score")
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return scored.withColumn("place", place).where(F.col("place") <= k).select("query", "place", "id", "score")
