"""The text operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``benchmark.parquet``.  Tokenizer
files are looked up in the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    decontamination,
    infilling,
    language_model,
    near_duplicates as near_duplicate_search,
    packing,
    page_text,
    quality_rules,
    sharding,
    source_divergence as divergence,
    source_mix,
    token_store,
    toxicity,
    url_filter,
)
from salesmart.llm.common import table
from salesmart.session import new_work_folder

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
SHARDS = 40


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled shards and tell where each one is, and where it would be with one more shard."""
    docs = table(spark, folder, "documents")
    shards = new_work_folder(spark, "shards")
    sharding.write_shards(docs, shards, SHARDS)
    return sharding.read_shards(spark, shards, docs.schema).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def token_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a store and read each document's place and checksum back."""
    store = new_work_folder(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), store, tokenizer_file(), end_id=2)
    return token_store.read_tokens(spark, store)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), end_id=0, capacity=2048)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the rules for hosts and paths."""
    return url_filter.filter_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the base rules and by rules learned from the quality labels."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document with a model fitted on a sample of the toxicity labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_on_sample(docs, table(spark, folder, "labels"), "toxic")
    return toxicity.score_severity(docs, model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into its class of near duplicates."""
    return near_duplicate_search.near_duplicate_groups(table(spark, folder, "documents")).select("doc_id", "class_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model that learns from six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(table(spark, folder, "documents"), held_out)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Tell how far each language's sources lie apart and which terms mark each one."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents in frames, make fill-in-the-middle texts of them, and digest both."""
    frames = new_work_folder(spark, "text-frames")
    infilling.write_frames(table(spark, folder, "documents"), frames)
    return infilling.text_digests(infilling.fill_in_middle(spark, frames))


def source_mix_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source and tell how many words of each one the mix takes."""
    mix = source_mix.mix_sources(table(spark, folder, "documents"))
    return source_mix.words_taken(mix).select("doc_id", "size", "source_size", "target", "taken", "source")
