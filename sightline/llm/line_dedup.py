"""Remove passages of whole lines that other documents already hold.

Two kinds of passages are compared:

- Every run of lines with more than ``PASSAGE_WORDS`` words, wherever it begins.  It
  is enough to look at the shortest such runs from each line on and up to each line:
  a longer repeated run is a union of repeated short ones, so matches reach exactly
  as far as the texts agree.
- Shorter ones as chunks.  A chunk ends where a rolling hash over the last three line
  hashes meets a condition, so boundaries follow the content and lines added to one
  document shift no boundary further on.  Chunks need two non-blank lines.

Passages are equal where the SHA-256 digests of their bytes are, so no text has to be
sent to another for comparison.  The first occurrence, by document id and place, stays,
and a run never counts as a copy of one that it overlaps.

NULL and empty texts stay as they are; a text that is removed in full becomes empty.
Rows that repeat both id and text are treated as one document and keep the same text.
Only digests are grouped, never texts, and the joins are of kinds whose hot keys Spark
splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import read_table, row_key, save, saved_for_a_while
from sightline.operators.once import select_once

MEAN_LINES = 3
PASSAGE_WORDS = 50


def _rolled(hashes: Column, i: Column) -> Column:
    """Cyclic polynomial over the hashes of the line ``i`` and the two before it."""
    value = F.get(hashes, i)
    for back in (1, 2):
        before = F.coalesce(F.get(hashes, i - back), F.lit(0))
        value = value.bitwiseXOR(F.shiftleft(before, back).bitwiseOR(F.shiftrightunsigned(before, 64 - back)))
    return value


def _cut(rows: DataFrame, keep: list[str], mean_lines: int) -> DataFrame:
    """``keep`` columns, the ``lines`` of the column ``text``, and ``ends``: the number of each chunk's last line."""
    lines = select_once(rows.filter("text is not null"), keep, [F.split("text", "\n", -1).alias("lines")])
    hashed = select_once(lines, [*keep, "lines"], [F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes")])
    last = F.size("lines") - 1
    ends = F.filter(
        F.sequence(F.lit(0), last),
        lambda i: (i == last) | (F.pmod(_rolled(F.col("hashes"), i), F.lit(mean_lines)) == 0),
    )
    return select_once(hashed, [*keep, "lines"], [ends.alias("ends")])


def _chunk_start(k: Column) -> Column:
    return F.coalesce(F.get("ends", k - 1) + 1, F.lit(0))


def _run(start: Column, end: Column) -> Column:
    return F.slice("lines", start + 1, end - start + 1)


def cut_into_chunks(rows: DataFrame, keep: list[str], mean_lines: int = MEAN_LINES) -> DataFrame:
    """``keep`` columns and ``chunks``: the lines of the column ``text``, as an array of arrays."""
    chunks = F.transform("ends", lambda end, k: _run(_chunk_start(k), end))
    return select_once(_cut(rows, keep, mean_lines), keep, [chunks.alias("chunks")])


def _is_passage(chunk: Column) -> Column:
    return F.size(F.filter(chunk, lambda line: F.trim(line) != "")) >= 2


def _reach(lines: Column) -> Column:
    """The line at which ``lines`` (``line``, ``words``), taken in order, exceed ``PASSAGE_WORDS``, or NULL."""
    return F.aggregate(
        lines,
        F.struct(F.lit(0).alias("line"), F.lit(0).alias("words")),
        lambda found, x: F.when(found["words"] > PASSAGE_WORDS, found).otherwise(
            F.struct(x["line"].alias("line"), (found["words"] + x["words"]).alias("words"))
        ),
        lambda found: F.when(found["words"] > PASSAGE_WORDS, found["line"]),
    )


def _passages(keyed: DataFrame, mean_lines: int) -> DataFrame:
    """All passages to compare: ``digest``, ``key``, and the numbers of the first and last line, ``start`` and ``end``."""
    cut = _cut(keyed, ["key"], mean_lines)
    counted = F.transform(
        "lines", lambda x, i: F.struct(i.alias("line"), F.regexp_count(x, F.lit(r"\S+")).alias("words"))
    )
    full = select_once(
        cut, ["key", "lines", "ends"], [F.filter(counted, lambda x: x["words"] > 0).alias("full")]
    )
    # Start and end share one number, as numbers are told apart in linear time.  No run needs
    # more non-blank lines than words.
    place = lambda start, end: F.shiftleft(start.cast("long"), 32) + end
    most = PASSAGE_WORDS + 1
    chunks = F.transform(
        "ends", lambda end, k: F.when(_is_passage(_run(_chunk_start(k), end)), place(_chunk_start(k), end))
    )
    onward = F.transform("full", lambda x, i: place(x["line"], _reach(F.slice("full", i + 1, most))))
    first = lambda i: F.greatest(i - PASSAGE_WORDS, F.lit(0))
    back = F.transform(
        "full", lambda x, i: place(_reach(F.reverse(F.slice("full", first(i) + 1, i - first(i) + 1))), x["line"])
    )
    places = F.array_distinct(F.array_compact(F.concat(chunks, onward, back)))
    exploded = select_once(full, ["key", "lines"], [places.alias("places")])
    start, end = (lambda p: F.shiftright(p, 32).cast("int")), (lambda p: p.bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
    digest = lambda p: F.unhex(F.sha2(F.array_join(_run(start(p), end(p)), "\n"), 256))
    found = F.transform(
        "places", lambda p: F.struct(digest(p).alias("digest"), start(p).alias("start"), end(p).alias("end"))
    )
    return exploded.select("key", F.inline(found)).select("digest", "key", "start", "end")


def _copies(keyed: DataFrame, mean_lines: int) -> DataFrame:
    """Passages that stand further up in the corpus too: ``key``, ``start``, ``end``."""
    with saved_for_a_while(_passages(keyed, mean_lines), "passages") as passages:
        hashed = passages.withColumn("hash", F.xxhash64("digest"))
        often = hashed.groupBy("hash").count().filter("count > 1").select("hash")
        places = save(
            hashed.join(often, "hash").select("digest", F.struct("key", "start", "end").alias("place")),
            "repeated-passages",
        )
    firsts = places.groupBy("digest").agg(F.min("place").alias("first"))
    apart = (F.col("place.key") != F.col("first.key")) | (F.col("place.start") > F.col("first.end"))
    return places.join(firsts, "digest").filter(apart).select("place.*")


def remove_repeated_chunks(docs: DataFrame, mean_lines: int = MEAN_LINES) -> DataFrame:
    """``docs`` without repeated passages.

    ``docs`` needs ``doc_id`` and ``text``.  The result has the struct ``row``
    (the given row), ``text`` (what is left) and ``n_removed`` (chunks that lost lines).
    """
    keyed = docs.select(row_key("doc_id", "text").alias("key"), "text")
    copies = _copies(keyed, mean_lines).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("copies"))

    # A merge join, so that memory and disk follow the input alike at every size.
    whole = docs.select(row_key("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    marked = whole.join(copies.hint("merge"), "key", "left").withColumn("text", F.col("row.text"))
    untouched = marked.filter("copies is null").select(
        "row", "text", F.lit(0).cast("long").alias("n_removed")
    )
    cut = _cut(marked.filter("copies is not null"), ["row", "copies"], mean_lines)
    gone = F.array_distinct(F.flatten(F.transform("copies", lambda copy: F.sequence(copy["start"], copy["end"]))))
    chunk_of = F.flatten(F.transform("ends", lambda end, k: F.array_repeat(k, end - _chunk_start(k) + 1)))
    numbered = select_once(cut, ["row", "lines"], [gone.alias("gone"), chunk_of.alias("chunk_of")])
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    changed = numbered.select(
        "row",
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n").alias("text"),
        F.size(F.array_distinct(F.transform("gone", lambda i: F.get("chunk_of", i)))).cast("long").alias("n_removed"),
    )
    return untouched.unionByName(changed)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text`` and ``n_chars`` counted anew."""
    left = remove_repeated_chunks(docs)
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("text", "n_chars")]
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*columns, *[new[c].alias(c) for c in docs.columns if c in new]).select(*docs.columns)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after removal of line passages that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs).select("row.doc_id", "text", "n_removed")
