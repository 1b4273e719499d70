"""Input tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import FEED_COLUMNS, RAW_COLUMNS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident export, in its 22-column layout."""
    return read_input(spark, data_dir, "incident_reports").select(*RAW_COLUMNS)


def incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update feed: the raw layout plus received_at and source_file."""
    return read_input(spark, data_dir, "incident_updates").select(*FEED_COLUMNS)


def crime_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offence code dictionary."""
    return read_input(spark, data_dir, "crime_codes")
