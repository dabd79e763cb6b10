"""Lookup tables with one header row, such as the genre dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GENRE_SCHEMA = "genre_id int, title string, parent int, top_level int"


def read_dimension_csv(spark: SparkSession, path: str, schema: str = GENRE_SCHEMA) -> DataFrame:
    """Read a headed, quoted UTF-8 CSV with a typed schema; text fields are kept exactly as written."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .csv(path)
    )


def write_dimension_csv(df: DataFrame, path: str) -> None:
    """Write a small lookup table as one headed CSV file, quoting where needed."""
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_genre_table(spark: SparkSession, path: str) -> DataFrame:
    """The genre dimension stored as a table."""
    return spark.read.schema(GENRE_SCHEMA).parquet(path).select(
        F.col("genre_id").cast("int"), "title", F.col("parent").cast("int"), F.col("top_level").cast("int")
    )
