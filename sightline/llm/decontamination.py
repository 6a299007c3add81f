"""Find benchmark passages in training documents with a positional inverted index.

The benchmark's texts are cut into windows of ten consecutive words.  The index
stores where training documents hold the rarest words of those windows: one
posting (word, document, position) per occurrence.  Each window starts from the
postings of its rarest word, shifted by the word's place in the window, and is
intersected with the shifted postings of the next rarest.  What survives is
compared word by word with the document itself, which gives exact phrase matches
and proximity matches (all words of the window within ``SLOP`` words around it).

Word frequencies, postings and matches cover all documents.  Everything is a join
or an aggregate on columns; no side is broadcast unless Spark finds it small.

NULL texts have no words and no matches.  Texts of fewer than ten words form one
window, empty ones none.  Items without an id count as one item.  Repeated
document ids are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import lower_ascii, read_table, row_key, save
from sightline.operators.once import select_once

WINDOW_WORDS = 10
RARE_WORDS = 3
SLOP = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    return F.array_remove(F.split(lower_ascii(F.col(text)), SEPARATORS, -1), "")


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct ``item_id`` and ``window`` (an array of words) of ``items`` (``item_id``, ``text``)."""
    words = select_once(items, ["item_id"], [words_of("text").alias("words")]).filter("size(words) > 0")
    starts = words.select("item_id", "words", F.explode(F.expr(f"sequence(0, greatest(size(words) - {WINDOW_WORDS}, 0))")).alias("i"))
    return starts.select("item_id", F.slice("words", F.col("i") + 1, F.lit(WINDOW_WORDS)).alias("window")).distinct()


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """For each distinct window that the documents can hold, its rarest words.

    Returns ``window_id`` and ``rare``: (occurrences, place in the window, word hash),
    rarest first.  A window with a word that no document has is left out.
    """
    words = windows.select("window").distinct().select(
        F.xxhash64("window").alias("window_id"), F.posexplode("window").alias("place", "word")
    )
    terms = words.groupBy("window_id", F.xxhash64("word").alias("term")).agg(F.min("place").alias("place"))
    counts = save(
        docs.select(F.explode(words_of("text")).alias("word"))
        .groupBy(F.xxhash64("word").alias("term"))
        .count()
        .join(terms.select("term").distinct(), "term"),
        "term-counts",
    )
    ranked = terms.join(counts, "term", "left").groupBy("window_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "place", "term"))).alias("rare"),
        F.max(F.col("count").isNull()).alias("absent"),
    )
    return ranked.filter("not absent").select("window_id", F.slice("rare", 1, RARE_WORDS).alias("rare"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (``term``, ``key``, ``position``) of the given word hashes in all documents."""
    words = docs.select(row_key("doc_id", "text").alias("key"), F.posexplode(words_of("text")).alias("position", "word"))
    return words.select("key", "position", F.xxhash64("word").alias("term")).join(terms, "term")


def possible_places(rare: DataFrame, postings: DataFrame) -> DataFrame:
    """``window_id``, ``key`` and ``start`` wherever the rarest words stand near their places."""
    width = 2 * SLOP + 1
    found = rare.join(postings, F.col("rare")[0]["term"] == F.col("term")).select(
        "window_id", "rare", "key", (F.col("position") - F.col("rare")[0]["place"]).alias("start")
    )
    cells = postings.select("key", "term", "position", F.floor(F.col("position") / width).alias("cell"))
    for nth in range(1, RARE_WORDS):
        word = F.get("rare", F.lit(nth))
        at = F.col("start") + word["place"]
        reach = [F.floor((at - SLOP) / width), F.floor((at + SLOP) / width)]
        ranged = found.filter(F.size("rare") > nth).select(
            "*", word["term"].alias("term"), at.alias("at"), F.explode(F.array_distinct(F.array(*reach))).alias("cell")
        )
        same = [F.col(f"f.{c}") == F.col(f"p.{c}") for c in ("key", "term", "cell")]
        near = ranged.alias("f").join(
            cells.alias("p"), [*same, F.abs(F.col("f.at") - F.col("p.position")) <= SLOP], "left_semi"
        )
        found = near.select(*found.columns).unionByName(found.filter(F.size("rare") <= nth))
    return found.select("window_id", "key", "start").distinct()


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark matches of every row of ``docs`` (``doc_id``, ``text``).

    The result has the struct ``row`` (the given row), ``n_words``, ``phrases`` (item,
    first word and number of words of each exact match) and ``near_items`` (items
    with a proximity match).
    """
    windows = save(benchmark_windows(items), "benchmark-windows")
    rare = save(rarest_words(windows, docs), "rare-words")
    terms = rare.select(F.explode("rare.term").alias("term")).distinct()
    postings = save(positional_index(docs, terms), "postings")
    places = (
        possible_places(rare, postings)
        .join(windows.withColumn("window_id", F.xxhash64("window")), "window_id")
        .groupBy("key")
        .agg(F.collect_set(F.struct("item_id", "start", "window")).alias("places"))
    )
    rows = docs.select(row_key("doc_id", "text").alias("key"), F.struct("*").alias("row"), "text")
    words = select_once(rows.join(places, "key", "left"), ["row", "places"], [words_of("text").alias("words")])
    part = lambda start, n: F.slice("words", F.greatest(start, F.lit(0)) + 1, n)
    exact = F.filter(
        "places", lambda p: (p["start"] >= 0) & (part(p["start"], F.size(p["window"])) == p["window"])
    )
    near = F.filter(
        "places",
        lambda p: F.size(F.array_except(p["window"], part(p["start"] - SLOP, F.size(p["window"]) + 2 * SLOP))) == 0,
    )
    phrase = lambda p: F.struct(
        p["item_id"].alias("item_id"), p["start"].alias("start"), F.size(p["window"]).alias("n_words")
    )
    none = lambda found: F.coalesce(found, F.array())
    return words.select(
        "row",
        F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_words"),
        F.transform(none(exact), phrase).alias("phrases"),
        F.array_distinct(F.transform(none(near), lambda p: p["item_id"])).alias("near_items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without an exact benchmark match."""
    return find_benchmark_passages(docs, items).filter("size(phrases) = 0").select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark that each document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark").select("item_id", "text"))
    items = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["item_id"].cast("string"))))
    hit = F.transform("phrases", lambda p: F.sequence(p["start"], p["start"] + p["n_words"] - 1))
    counted = select_once(
        found,
        ["row", "n_words", "near_items"],
        [items.alias("items"), F.size(F.array_distinct(F.flatten(hit))).cast("long").alias("n_hit")],
    )
    return counted.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
