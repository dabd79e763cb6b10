"""Import of the music archive's CSV export into typed tables for clustering and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.vectors import feature_columns, pack_vectors
from quarry.sources.features import read_multiheader_csv

# Types of the catalogue's columns that are not text.
CATALOGUE_TYPES = {"track__duration": "int", "track__listens": "bigint", "track__date_created": "timestamp"}


def run_archive_csv_import_job(spark: SparkSession, tracks_csv: str, features_csv: str, folder: str, statistic: str = "mean") -> DataFrame:
    """Write ``<folder>/tracks`` and ``<folder>/features`` as typed Parquet tables; return both as one row per track.

    The track catalogue has two header rows and may hold line breaks in quoted text; the audio features have three
    and numbers only. Column names come from the header rows, joined by ``__``. In the returned table,
    ``features`` is the vector of the columns with ``statistic`` at the middle level. A track that only one
    of the files has is null in the other's columns.
    """
    tracks_path, features_path = f"{folder.rstrip('/')}/tracks", f"{folder.rstrip('/')}/features"
    read_multiheader_csv(spark, tracks_csv, 2, multiline=True, types=CATALOGUE_TYPES, other_type="string").write.parquet(tracks_path)
    read_multiheader_csv(spark, features_csv, 3, other_type="float").write.parquet(features_path)
    tracks, features = spark.read.parquet(tracks_path), spark.read.parquet(features_path)
    return tracks.join(pack_vectors(features, "track_id", feature_columns(features, statistic)), "track_id", "full")
