"""Condition records in, ``(patient, code)`` transactions out.

Exports repeat their header line as a data row now and then, and codes arrive
with surrounding spaces, empty, null or as words. A row is valid when its code,
stripped of white space, is a string of decimal digits that fits a bigint;
every other row goes to a quarantine side output with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import is_digits, strip_space

CONDITION_SCHEMA = (
    "start timestamp, stop timestamp, patient string, encounter string, code string, description string"
)
HEADER_VALUES = {"patient": "PATIENT", "encounter": "ENCOUNTER", "code": "CODE", "description": "DESCRIPTION"}


def read_condition_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read condition records with an explicit schema from Parquet or a headed CSV export.

    The CSV reader honours quoting, so descriptions holding commas stay whole.
    """
    if fmt == "csv":
        return (
            spark.read.schema(CONDITION_SCHEMA)
            .option("header", "true")
            .option("escape", '"')
            .option("multiLine", "false")
            .csv(path)
        )
    return spark.read.schema(CONDITION_SCHEMA).parquet(path)


def classify_rows(raw: DataFrame) -> DataFrame:
    """Add ``code_value`` (the parsed code, or null) and ``reason`` (null when valid)."""
    is_header = F.lit(True)
    for col, value in HEADER_VALUES.items():
        is_header = is_header & F.coalesce(F.col(col) == F.lit(value), F.lit(False))
    return raw.withColumn("code_value", parsed_code("code")).withColumn(
        "reason",
        F.when(is_header, F.lit("header")).when(F.col("code_value").isNull(), F.lit("bad_code")),
    )


def parsed_code(col: str = "code"):
    """The code stripped of white space and read as bigint, or null when it is not a digit string."""
    stripped = strip_space(F.col(col))
    return F.when(is_digits(stripped), stripped.try_cast("bigint"))


def valid_transactions(raw: DataFrame) -> DataFrame:
    """``(patient, code bigint)`` for every valid row; repeated rows stay.

    A repeated header row has the code ``CODE``, which is not a digit string, so
    validity needs only the code column: the scan reads ``patient`` and ``code``
    and never the free-text columns.
    """
    return raw.select("patient", parsed_code("code").alias("code")).where(F.col("code").isNotNull())


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Every rejected row with its source columns unchanged and ``reason``."""
    cols = [c for c in raw.columns]
    return classify_rows(raw).where(F.col("reason").isNotNull()).select(*cols, "reason")


def read_transactions(
    spark: SparkSession, path: str, fmt: str = "parquet", quarantine_path: str | None = None
) -> DataFrame:
    """Valid transactions; when ``quarantine_path`` is given the rejected rows are written there first."""
    raw = read_condition_table(spark, path, fmt)
    if quarantine_path is not None:
        rejected_rows(raw).write.mode("errorifexists").parquet(quarantine_path)
    return valid_transactions(raw)
