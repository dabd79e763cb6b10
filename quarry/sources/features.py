"""Wide tables: multi-level column headers flattened to ``level1__level2__level3`` names.

A CSV export with 2 or 3 header rows (and an optional extra row naming the id
column) is read by taking the names from the first rows and the body with a
typed schema; rows whose id does not parse as a bigint (the header rows) drop.
Parquet tables already carry the flattened names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import feature_columns, pack_vectors


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    """Quoted UTF-8 fields, kept as written."""
    return spark.read.options(header=False, multiLine=multiline, escape='"', encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def header_names(spark: SparkSession, path: str, levels: int, multiline: bool = False, sep: str = "__", id_col: str = "track_id") -> list[str]:
    """Column names from the first ``levels`` rows of a CSV export; the first column is the id.

    Of an export in several files, the first by name has the header rows. Only those rows are read.
    """
    first_file = min(spark.read.text(path).inputFiles())
    rows = _csv_reader(spark, multiline).csv(first_file).limit(levels).collect()
    if len(rows) < levels:
        raise ValueError(f"{path} has fewer than {levels} header rows")
    names = [id_col, *[sep.join(part or "" for part in column) for column in list(zip(*rows))[1:]]]
    if repeated := {n for n in names if names.count(n) > 1}:
        raise ValueError(f"{path} names several columns {sorted(repeated)}")
    return names


def read_multiheader_csv(
    spark: SparkSession,
    path: str,
    levels: int = 3,
    multiline: bool = False,
    sep: str = "__",
    id_col: str = "track_id",
    types: Mapping[str, str] | None = None,
    other_type: str = "double",
) -> DataFrame:
    """Read a CSV with ``levels`` header rows and the id in column 0.

    ``types`` maps flattened names to column types, such as ``string`` for text; other columns are
    of ``other_type``, the id is a bigint. Empty fields and values that do not parse are null. Header rows,
    including an extra row naming the index, are dropped because their id is not an integer. With ``multiline``,
    quoted fields may hold line breaks; Spark then reads each file in one task, so a large export should
    consist of several files.
    """
    names = header_names(spark, path, levels, multiline, sep, id_col)
    body = _csv_reader(spark, multiline).schema(", ".join(f"_{i} string" for i in range(len(names)))).csv(path)
    kinds = ["bigint", *[(types or {}).get(n, other_type) for n in names[1:]]]
    columns = [F.nullif(F.col(f"_{i}"), F.lit("")).try_cast(kind).alias(n) for i, (n, kind) in enumerate(zip(names, kinds))]
    return body.select(columns).where(F.col(f"`{id_col}`").isNotNull())


def read_mean_features(spark: SparkSession, path: str, statistic: str = "mean") -> DataFrame:
    """``track_id`` and the columns of a features table with ``statistic`` at the middle level, as double.

    Only those columns are read from the Parquet files.
    """
    df = spark.read.parquet(path)
    cols = feature_columns(df, statistic)
    return df.select(F.col("track_id").cast("bigint"), *[F.col(c).cast("double") for c in cols])


def read_feature_vectors(spark: SparkSession, path: str, statistic: str = "mean") -> tuple[DataFrame, int]:
    """``(track_id, features array<double>)`` and the dimension ``d``."""
    wide = read_mean_features(spark, path, statistic)
    cols = [c for c in wide.columns if c != "track_id"]
    return pack_vectors(wide, "track_id", cols), len(cols)


def restrict_to(points: DataFrame, meta: DataFrame, predicate, key: str = "track_id") -> DataFrame:
    """Keep points whose key has a ``meta`` row satisfying ``predicate``."""
    return points.join(meta.where(predicate).select(key).distinct(), key, "left_semi")
