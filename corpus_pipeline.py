"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.llm import decontamination, line_dedup, near_duplicates, packing, repetition
from sightline.llm.common import read_table, save


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.keep_unrepetitive(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of whole lines out of all documents but the first that has them."""
    return line_dedup.drop_repeated_lines(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and give every piece its place in a training sequence."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_deduplication", near_deduplication),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each one's result is stored before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name)
    return docs
