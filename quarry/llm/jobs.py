"""The operators applied to the tables ``documents``, ``embeddings``, ``labels`` and ``benchmark`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decision_list, decontaminate, divergence, language, line_dedup, metric_join, packing, quality, sharding, simhash, token_counts, token_files
from quarry.plans.tables import table_path
from quarry.session import scratch_path


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of all documents to token files, then read each document's place, length and checksum from them."""
    path = scratch_path(spark, "token-files")
    width = token_files.write_token_files(_read(spark, base, "documents"), path, _vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path, width)


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2,048 ids."""
    return packing.pack_documents(_read(spark, base, "documents"), _vocabulary("word_bpe_49k.json"), end_id=0, capacity=2048)


def shard_by_key(spark: SparkSession, base: str) -> DataFrame:
    """All documents in eight shards chosen by ``doc_id``, and their shard if a ninth were added."""
    tree = sharding.balanced_tree(8)
    placed = sharding.shard_documents(_read(spark, base, "documents"), tree, sharding.add_region(tree))
    return placed.selectExpr("doc_id", "size", "text_crc32", "'key' AS law", "shard", "slot", "grown_shard")


def apply_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of all documents and the verdict of rules learned from the labelled ones."""
    return decision_list.filter_by_rules(_read(spark, base, "documents"), _read(spark, base, "labels"))


def find_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of four-word shingles, and the groups linked at four or fewer differing bits."""
    return simhash.near_duplicates(_read(spark, base, "documents"), shingle=4, radius=4)


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 4,096 tokens."""
    return token_counts.count_tokens(_read(spark, base, "documents"), _vocabulary("piece_bpe_32k.model"), limit=4096)


def find_benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document stand in ten or more words of a benchmark item, and which items."""
    matched = decontaminate.with_matches(_read(spark, base, "documents"), _read(spark, base, "benchmark"), window=10)
    return matched.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def identify_document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _read(spark, base, "documents").select("doc_id", "text", "lang").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify_languages(docs.drop("lang"), model).drop("text")


def classify_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the agreement of rules of thumb."""
    docs = _read(spark, base, "documents").select("doc_id", "text")
    scorer, _ = quality.fit_quality(docs)
    return quality.with_quality(docs, scorer).drop("text")


def remove_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without lines that match an earlier line."""
    return line_dedup.dedup_lines(_read(spark, base, "documents"))


def compare_sources(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ, and which terms each of them uses most above the language's share."""
    return divergence.source_divergence(_read(spark, base, "documents"), min_docs=3, top_terms=200)


def find_near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more, counted and grouped."""
    return metric_join.near_duplicate_vectors(_read(spark, base, "embeddings"), min_cosine=0.93)
