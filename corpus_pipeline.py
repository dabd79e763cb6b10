"""From crawled documents to packed training sequences.

Each stage reads what the one before has written, works on all of it and passes on whole
documents with the same columns; the last returns the packed token pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, line_dedup, packing, quality, simhash
from quarry.llm.columns import all_columns
from quarry.plans.tables import table_path
from quarry.session import scratch_path


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after a change of texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier, trained on these documents, takes for junk.

    Null and empty texts are judged like others. Too few documents of either kind to learn from: all stay.
    """
    scorer, _ = quality.fit_quality(docs)
    judged = quality.with_quality(docs.select(F.struct(*all_columns(docs)).alias("doc"), "text"), scorer)
    return judged.where("kept").select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier line; every document stays, null and empty texts unchanged."""
    return _measured(line_dedup.dedup_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; texts without a word are one group."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ten or more words of a benchmark item; leave out documents that mostly consist of them.

    Null and empty texts have no passages and stay.
    """
    return _measured(decontaminate.remove_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), window=10))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 2,048 ids; a null or empty text is one end id."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=0, capacity=2048)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; each result is written to the checkpoint folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
