"""Incident counts by type, place, time and area: the summary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.base import BASE_SQL



def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct combination of ``keys`` (nulls form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_type(base: DataFrame) -> DataFrame:
    """(crimetype, count), most frequent first."""
    return count_by(base, ["crimetype"]).orderBy(F.desc("count"), F.asc_nulls_last("crimetype"))


def count_by_year_type(base: DataFrame) -> DataFrame:
    """(year, crimetype, count) by the year column; by year, then count descending."""
    return count_by(base, ["year", "crimetype"]).orderBy(
        F.asc_nulls_last("year"), F.desc("count"), F.asc_nulls_last("crimetype")
    )


def count_by_location(base: DataFrame) -> DataFrame:
    """(location_description, count), most frequent first."""
    return count_by(base, ["location_description"]).orderBy(
        F.desc("count"), F.asc_nulls_last("location_description")
    )


def count_by_hour(base: DataFrame) -> DataFrame:
    """(hour_info, am_pm, count): clock hour 1-12 in each half-day."""
    return (
        count_by(base.withColumnRenamed("hour", "hour_info"), ["hour_info", "am_pm"])
        .orderBy("am_pm", "hour_info")
    )


def count_by_hour_major(base: DataFrame) -> DataFrame:
    """(hour_info, am_pm, crimetype, count) over major incidents."""
    major = base.where(F.col("major_crime") == 1).withColumnRenamed("hour", "hour_info")
    return count_by(major, ["hour_info", "am_pm", "crimetype"]).orderBy(
        "am_pm", "hour_info", F.desc("count"), F.asc_nulls_last("crimetype")
    )


def count_by_month_major(base: DataFrame, first_year: int = 2010, last_year: int = 2018) -> DataFrame:
    """(year, month_number, crimetype, count) for major incidents in a year range.

    One sparse table covers every year of the range; the year column (not the
    time's year) decides which year a row counts in.
    """
    major = base.where((F.col("major_crime") == 1) & F.col("year").between(first_year, last_year))
    return count_by(major.withColumnRenamed("month", "month_number"), ["year", "month_number", "crimetype"])


def arrest_counts(base: DataFrame, area: str) -> DataFrame:
    """(area, arrest, count) over rows with the area set; null arrest is a group."""
    return count_by(base.where(F.col(area).isNotNull()), [area, "arrest"]).orderBy(
        area, F.asc_nulls_first("arrest")
    )


def ward_arrest_counts(base: DataFrame) -> DataFrame:
    """Incidents per ward and arrest outcome."""
    return arrest_counts(base, "ward")


def district_arrest_counts(base: DataFrame) -> DataFrame:
    """Incidents per police district and arrest outcome."""
    return arrest_counts(base, "district")


def communityarea_arrest_counts(base: DataFrame) -> DataFrame:
    """Incidents per community area and arrest outcome."""
    return arrest_counts(base, "communityarea")


def twelve_months(value: Column) -> Column:
    """Array of twelve sums of ``value``, one per month_number 1-12 (0 when none).

    Summing into a fixed array in one aggregation fills empty months without
    a join to a calendar.
    """
    return F.array(
        *[F.coalesce(F.sum(F.when(F.col("month_number") == m, value)), F.lit(0)).cast("long") for m in range(1, 13)]
    )


def explode_months(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Turn a ``months`` array column into twelve rows keyed by month_number."""
    return df.select(*keys, F.posexplode("months").alias("pos", name)).select(
        *keys, (F.col("pos") + 1).cast("int").alias("month_number"), name
    )


def monthly_totals(month_counts: DataFrame) -> DataFrame:
    """(year, month_number, cnt): all major types summed, twelve months per year.

    Years with no rows in ``month_counts`` give nothing.
    """
    per_year = month_counts.groupBy("year").agg(twelve_months(F.col("count")).alias("months"))
    return explode_months(per_year, ["year"]).orderBy("year", "month_number")


# DuckDB statements of the count tables over the analysis base.
COUNT_BY_TYPE_SQL = f"""
SELECT crimetype, count(*) AS count FROM ({BASE_SQL}) AS base GROUP BY crimetype
"""
COUNT_BY_YEAR_TYPE_SQL = f"""
SELECT year, crimetype, count(*) AS count FROM ({BASE_SQL}) AS base GROUP BY year, crimetype
"""
COUNT_BY_LOCATION_SQL = f"""
SELECT location_description, count(*) AS count FROM ({BASE_SQL}) AS base GROUP BY location_description
"""
COUNT_BY_HOUR_SQL = f"""
SELECT hour AS hour_info, am_pm, count(*) AS count FROM ({BASE_SQL}) AS base GROUP BY hour, am_pm
"""
COUNT_BY_HOUR_MAJOR_SQL = f"""
SELECT hour AS hour_info, am_pm, crimetype, count(*) AS count FROM ({BASE_SQL}) AS base
WHERE major_crime = 1 GROUP BY hour, am_pm, crimetype
"""
COUNT_BY_MONTH_MAJOR_SQL = f"""
SELECT year, month AS month_number, crimetype, count(*) AS count FROM ({BASE_SQL}) AS base
WHERE major_crime = 1 AND year BETWEEN 2010 AND 2018 GROUP BY year, month, crimetype
"""
WARD_ARREST_COUNTS_SQL = f"""
SELECT ward, arrest, count(*) AS count FROM ({BASE_SQL}) AS base WHERE ward IS NOT NULL GROUP BY ward, arrest
"""
DISTRICT_ARREST_COUNTS_SQL = f"""
SELECT district, arrest, count(*) AS count FROM ({BASE_SQL}) AS base
WHERE district IS NOT NULL GROUP BY district, arrest
"""
COMMUNITYAREA_ARREST_COUNTS_SQL = f"""
SELECT communityarea, arrest, count(*) AS count FROM ({BASE_SQL}) AS base
WHERE communityarea IS NOT NULL GROUP BY communityarea, arrest
"""
MONTHLY_TOTALS_SQL = f"""
WITH m AS ({COUNT_BY_MONTH_MAJOR_SQL}),
years AS (SELECT DISTINCT year FROM m),
spine AS (SELECT year, CAST(month_number AS INTEGER) AS month_number
          FROM years, range(1, 13) AS r(month_number))
SELECT spine.year, spine.month_number, CAST(coalesce(sum(m.count), 0) AS BIGINT) AS cnt
FROM spine LEFT JOIN m ON m.year = spine.year AND m.month_number = spine.month_number
GROUP BY spine.year, spine.month_number
"""
