"""Prepares a folder's documents for training a language model.

Each stage works on all documents that the one before has kept, and its output
is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import decontamination, near_duplicates, packing, quality_rules, toxicity
from salesmart.llm.common import stored, table
from salesmart.llm.queries import tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the quality labels."""
    return quality_rules.keep_good(docs, table(spark, folder, "labels"))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without toxic language, judged by a model of the toxicity labels."""
    return toxicity.remove_toxic(docs, toxicity.fit_on_sample(docs, table(spark, folder, "labels"), "toxic"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.remove_leaks(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file(), end_id=0, capacity=2048)


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
