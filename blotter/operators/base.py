"""The analysis base and the row-level extracts cut from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.cleaning import MASTER_SQL
from blotter.schema import MAJOR_TYPES

GEO_COLUMNS = ["id", "year", "crimetype", "major_crime", "latitude", "longitude"]
SEVERITY_INPUT_COLUMNS = ["id", "crimetype", "description", "arrest", "major_crime"]


def flag_major(master: DataFrame, major_types: Sequence[str] = MAJOR_TYPES) -> DataFrame:
    """Add major_crime: 1 for a major type, 0 for any other, null for a null type."""
    return master.withColumn("major_crime", F.col("crimetype").isin(list(major_types)).cast("int"))


def analysis_base(master: DataFrame, major_types: Sequence[str] = MAJOR_TYPES) -> DataFrame:
    """Master rows with a readable time, flagged major or not.

    Rows whose time could not be read stay in the master but leave every
    derived table.
    """
    return flag_major(master.where(F.col("hour").isNotNull()), major_types)


def geo_points(base: DataFrame, first_year: int = 2010) -> DataFrame:
    """Positions of major incidents from ``first_year`` on (by the year column).

    Only latitude is required; longitude may be null.
    """
    return base.where(
        (F.col("major_crime") == 1) & (F.col("year") >= first_year) & F.col("latitude").isNotNull()
    ).select(*GEO_COLUMNS)


def severity_input(base: DataFrame) -> DataFrame:
    """Major incidents with the fields the severity rules read."""
    return base.where(F.col("major_crime") == 1).select(*SEVERITY_INPUT_COLUMNS)


_MAJOR_LIST = ", ".join(f"'{t}'" for t in MAJOR_TYPES)

# DuckDB statement of the analysis base.
BASE_SQL = f"""
SELECT *, CAST(crimetype IN ({_MAJOR_LIST}) AS INTEGER) AS major_crime
FROM ({MASTER_SQL}) AS master WHERE hour IS NOT NULL
"""

# DuckDB statements of the two row-level extracts.
GEO_POINTS_SQL = f"""
SELECT id, year, crimetype, major_crime, latitude, longitude FROM ({BASE_SQL}) AS base
WHERE major_crime = 1 AND year >= 2010 AND latitude IS NOT NULL
"""
SEVERITY_INPUT_SQL = f"""
SELECT id, crimetype, description, arrest, major_crime FROM ({BASE_SQL}) AS base
WHERE major_crime = 1
"""
FLAG_MAJOR_SQL = f"""
SELECT *, CAST(crimetype IN ({_MAJOR_LIST}) AS INTEGER) AS major_crime FROM ({MASTER_SQL}) AS master
"""
