"""Parameterised slices for interactive charts and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.base import GEO_POINTS_SQL
from blotter.operators.counts import (
    COUNT_BY_HOUR_MAJOR_SQL,
    COUNT_BY_MONTH_MAJOR_SQL,
    explode_months,
    twelve_months,
)


def geo_slice(geo: DataFrame, crimetype: str = "theft", year: int | None = None) -> DataFrame:
    """(id, latitude, longitude) of one crime type in one year.

    Without a year, the latest year of the extract, as a scalar subquery so
    the plan stays lazy.  The year filter prunes partitions of a stored
    extract partitioned by year.
    """
    chosen = F.lit(year) if year is not None else geo.select(F.max("year")).scalar()
    return geo.where((F.col("crimetype") == crimetype) & (F.col("year") == chosen)).select(
        "id", "latitude", "longitude"
    )


def hourly_slice(hour_counts: DataFrame, crimetype: str = "robbery", am_pm: str = "AM") -> DataFrame:
    """(hour_info, count) of one type in one half-day, by hour."""
    return (
        hour_counts.where((F.col("crimetype") == crimetype) & (F.col("am_pm") == am_pm))
        .select("hour_info", "count")
        .orderBy("hour_info")
    )


def monthly_slice(
    month_counts: DataFrame,
    crimetype: str = "theft",
    year: int = 2018,
    all_types: bool = False,
    first_year: int = 2010,
    last_year: int = 2018,
) -> DataFrame:
    """(month_number, cnt): twelve monthly counts of one type, or all types, in a year.

    A year the monthly table covers always gives twelve rows (0 for empty
    months); any other year gives none.  A global aggregate into a
    twelve-slot array fills the months without a join.
    """
    rows = month_counts.where(F.col("year") == year)
    if not all_types:
        rows = rows.where(F.col("crimetype") == crimetype)
    if not first_year <= year <= last_year:
        rows = rows.where(F.lit(False))
        summed = rows.groupBy("year").agg(twelve_months(F.col("count")).alias("months"))
    else:
        summed = rows.agg(twelve_months(F.col("count")).alias("months"))
    return explode_months(summed, []).orderBy("month_number")


def dimension_values(base: DataFrame, first_year: int = 2010) -> DataFrame:
    """(dimension, value) choices for the pickers: half-days, major types, map years.

    One scan of the base: each major row offers its half-day, its type and,
    when it belongs on the map, its year; the offers are de-duplicated.
    """
    major = base.where(F.col("major_crime") == 1)
    on_map = (F.col("year") >= first_year) & F.col("latitude").isNotNull()
    offers = F.array(
        F.struct(F.lit("am_pm").alias("dimension"), F.col("am_pm").alias("value")),
        F.struct(F.lit("crimetype").alias("dimension"), F.col("crimetype").alias("value")),
        F.struct(F.lit("year").alias("dimension"), F.when(on_map, F.col("year").cast("string")).alias("value")),
    )
    return (
        major.select(F.explode(offers).alias("o"))
        .select("o.dimension", "o.value")
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("dimension", "value")
    )


def year_bounds(geo: DataFrame) -> DataFrame:
    """One row: the lowest and highest year of the map extract."""
    return geo.agg(F.min("year").cast("int").alias("min_year"), F.max("year").cast("int").alias("max_year"))


# DuckDB statements of the slices at their default parameters.
GEO_SLICE_SQL = f"""
WITH g AS ({GEO_POINTS_SQL})
SELECT id, latitude, longitude FROM g WHERE crimetype = 'theft' AND year = (SELECT max(year) FROM g)
"""
HOURLY_SLICE_SQL = f"""
SELECT hour_info, count FROM ({COUNT_BY_HOUR_MAJOR_SQL}) AS h WHERE crimetype = 'robbery' AND am_pm = 'AM'
"""
MONTHLY_SLICE_SQL = f"""
SELECT CAST(r.month_number AS INTEGER) AS month_number, CAST(coalesce(sum(m.count), 0) AS BIGINT) AS cnt
FROM range(1, 13) AS r(month_number)
LEFT JOIN ({COUNT_BY_MONTH_MAJOR_SQL}) AS m
  ON m.month_number = r.month_number AND m.year = 2018 AND m.crimetype = 'theft'
GROUP BY r.month_number
"""
DIMENSION_VALUES_SQL = f"""
SELECT DISTINCT 'am_pm' AS dimension, am_pm AS value FROM ({COUNT_BY_HOUR_MAJOR_SQL}) WHERE am_pm IS NOT NULL
UNION SELECT DISTINCT 'crimetype', crimetype FROM ({COUNT_BY_HOUR_MAJOR_SQL}) WHERE crimetype IS NOT NULL
UNION SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM ({GEO_POINTS_SQL}) WHERE year IS NOT NULL
"""
YEAR_BOUNDS_SQL = f"SELECT min(year) AS min_year, max(year) AS max_year FROM ({GEO_POINTS_SQL})"
