"""Arrest outcomes: totals per area and arrest shares overall and per year."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.base import BASE_SQL
from blotter.operators.cleaning import MASTER_SQL

AREA_LEVELS = ("ward", "district", "communityarea")


def outcome_totals(arrest_counts: DataFrame, area: str, max_area: int | None = None) -> DataFrame:
    """(area, arrests, total) from (area, arrest, count) rows.

    ``arrests`` counts arrest true (0 when none); ``total`` sums every count,
    a null outcome included, so arrests never exceed the total.
    """
    rows = arrest_counts if max_area is None else arrest_counts.where(F.col(area) <= max_area)
    return (
        rows.groupBy(area)
        .agg(
            F.coalesce(F.sum(F.when(F.col("arrest"), F.col("count"))), F.lit(0)).cast("long").alias("arrests"),
            F.sum("count").cast("long").alias("total"),
        )
        .orderBy(area)
    )


def ward_totals(ward_counts: DataFrame) -> DataFrame:
    """Arrests and total incidents per ward."""
    return outcome_totals(ward_counts, "ward")


def district_totals(district_counts: DataFrame) -> DataFrame:
    """Arrests and total incidents per district."""
    return outcome_totals(district_counts, "district")


def communityarea_totals(area_counts: DataFrame, max_area: int = 40) -> DataFrame:
    """Arrests and total incidents per community area numbered up to ``max_area``."""
    return outcome_totals(area_counts, "communityarea", max_area)


def area_totals(
    base: DataFrame,
    levels: Sequence[str] = AREA_LEVELS,
    max_area: Mapping[str, int] | None = None,
) -> DataFrame:
    """(level, area, arrests, total) for several area columns in one pass.

    Each base row is fanned out to one (level, area) pair per level and all
    pairs are aggregated together, so the base is scanned once and partially
    aggregated before a single shuffle.  ``max_area`` optionally caps the
    area numbers of some levels.
    """
    caps = dict(max_area or {})
    pairs = F.array(
        *[F.struct(F.lit(level).alias("level"), F.col(level).cast("int").alias("area")) for level in levels]
    )
    fanned = base.select("arrest", F.explode(pairs).alias("p")).select("p.level", "p.area", "arrest")
    keep = F.col("area").isNotNull()
    for level, cap in caps.items():
        keep = keep & ((F.col("level") != level) | (F.col("area") <= cap))
    return (
        fanned.where(keep)
        .groupBy("level", "area")
        .agg(
            F.count_if(F.col("arrest")).cast("long").alias("arrests"),
            F.count(F.lit(1)).alias("total"),
        )
        .orderBy("level", "area")
    )


def area_totals_by_year(base: DataFrame, levels: Sequence[str] = AREA_LEVELS) -> DataFrame:
    """(level, area, year, arrests, total): area totals split by the year column.

    The same single fan-out aggregation as :func:`area_totals`, keyed by year
    too, for per-area trend charts.
    """
    pairs = F.array(
        *[F.struct(F.lit(level).alias("level"), F.col(level).cast("int").alias("area")) for level in levels]
    )
    fanned = base.select("year", "arrest", F.explode(pairs).alias("p")).select("p.level", "p.area", "year", "arrest")
    return (
        fanned.where(F.col("area").isNotNull())
        .groupBy("level", "area", "year")
        .agg(F.count_if(F.col("arrest")).cast("long").alias("arrests"), F.count(F.lit(1)).alias("total"))
        .orderBy("level", "area", "year")
    )


def area_arrest_report(base: DataFrame, max_communityarea: int = 40) -> DataFrame:
    """Ward, district and community-area (up to ``max_communityarea``) totals together."""
    return area_totals(base, AREA_LEVELS, {"communityarea": max_communityarea})


def _share_rows(grouped: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Expand (keys, arrests, others) into one row per arrest value present."""
    pairs = F.array(
        F.struct(F.lit(True).alias("arrest"), F.col("arrests").alias("n")),
        F.struct(F.lit(False).alias("arrest"), F.col("others").alias("n")),
    )
    rows = grouped.select(*keys, (F.col("arrests") + F.col("others")).alias("all"), F.explode(pairs).alias("p"))
    return rows.where(F.col("p.n") > 0).select(
        *keys,
        F.col("p.arrest").alias("arrest"),
        F.col("p.n").alias(count_name),
        (F.lit(100) * F.col("p.n") / F.col("all")).alias("percentage"),
    )


def _outcome_counts(counted: str | None) -> list:
    each = F.col(counted) if counted else F.lit(1)
    return [
        F.coalesce(F.sum(F.when(outcome, each)), F.lit(0)).cast("long").alias(name)
        for outcome, name in ((F.col("arrest"), "arrests"), (~F.col("arrest"), "others"))
    ]


def arrest_share(master: DataFrame, counted: str | None = None) -> DataFrame:
    """(arrest, count, percentage) over rows with a known outcome; sums to 100.

    One global aggregate: no shuffle of rows, only of per-task partial sums.
    Here and below ``counted`` names a column holding how many incidents each
    row stands for.
    """
    grouped = master.where(F.col("arrest").isNotNull()).agg(*_outcome_counts(counted))
    return _share_rows(grouped, [], "count")


def arrest_share_by_year(master: DataFrame, counted: str | None = None) -> DataFrame:
    """(year, arrest, counts, percentage); each year's percentages sum to 100."""
    known = master.where(F.col("arrest").isNotNull() & F.col("year").isNotNull())
    grouped = known.groupBy("year").agg(*_outcome_counts(counted))
    return _share_rows(grouped, ["year"], "counts").orderBy("year", "arrest")


def arrest_rate_by_year(master: DataFrame, counted: str | None = None) -> DataFrame:
    """(year, percentage): percentage of a year's known outcomes that are arrests."""
    known = master.where(F.col("arrest").isNotNull() & F.col("year").isNotNull())
    grouped = known.groupBy("year").agg(*_outcome_counts(counted))
    share = F.lit(100) * F.col("arrests") / (F.col("arrests") + F.col("others"))
    return grouped.select("year", share.alias("percentage")).orderBy("year")


def arrest_rate_by_type_year(master: DataFrame) -> DataFrame:
    """(crimetype, year, incidents, arrests, percentage) over rows with a known outcome.

    Shows which offence types are cleared by arrest more or less often over
    the years.  One aggregation with map-side combining.
    """
    known = master.where(F.col("arrest").isNotNull() & F.col("year").isNotNull() & F.col("crimetype").isNotNull())
    return (
        known.groupBy("crimetype", "year")
        .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest")).cast("long").alias("arrests"))
        .withColumn("percentage", F.lit(100) * F.col("arrests") / F.col("incidents"))
        .orderBy("crimetype", "year")
    )


def _totals_sql(area: str, cap: str = "") -> str:
    return f"""
SELECT {area}, CAST(count(*) FILTER (WHERE arrest) AS BIGINT) AS arrests, CAST(count(*) AS BIGINT) AS total
FROM ({BASE_SQL}) AS base WHERE {area} IS NOT NULL {cap} GROUP BY {area}
"""


# DuckDB statements of the outcome tables.
WARD_TOTALS_SQL = _totals_sql("ward")
DISTRICT_TOTALS_SQL = _totals_sql("district")
COMMUNITYAREA_TOTALS_SQL = _totals_sql("communityarea", "AND communityarea <= 40")
AREA_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{lv}' AS level, {lv} AS area, arrests, total FROM ({_totals_sql(lv)})" for lv in AREA_LEVELS
)
AREA_ARREST_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{lv}' AS level, {lv} AS area, arrests, total FROM ({_totals_sql(lv, cap)})"
    for lv, cap in (("ward", ""), ("district", ""), ("communityarea", "AND communityarea <= 40"))
)
ARREST_SHARE_SQL = f"""
WITH m AS (SELECT arrest FROM ({MASTER_SQL}) AS master WHERE arrest IS NOT NULL)
SELECT arrest, count(*) AS count, 100 * count(*) / (SELECT count(*) FROM m) AS percentage
FROM m GROUP BY arrest
"""
ARREST_SHARE_BY_YEAR_SQL = f"""
WITH m AS (SELECT year, arrest FROM ({MASTER_SQL}) AS master WHERE arrest IS NOT NULL AND year IS NOT NULL),
g AS (SELECT year, arrest, count(*) AS counts FROM m GROUP BY year, arrest)
SELECT year, arrest, counts, 100 * counts / sum(counts) OVER (PARTITION BY year) AS percentage FROM g
"""
ARREST_RATE_BY_YEAR_SQL = f"""
SELECT year, 100 * count(*) FILTER (WHERE arrest) / count(*) AS percentage
FROM ({MASTER_SQL}) AS master WHERE arrest IS NOT NULL AND year IS NOT NULL GROUP BY year
"""
ARREST_RATE_BY_TYPE_YEAR_SQL = f"""
SELECT crimetype, year, count(*) AS incidents, count(*) FILTER (WHERE arrest) AS arrests,
  100 * count(*) FILTER (WHERE arrest) / count(*) AS percentage
FROM ({MASTER_SQL}) AS master WHERE arrest IS NOT NULL AND year IS NOT NULL AND crimetype IS NOT NULL
GROUP BY crimetype, year
"""
AREA_TOTALS_BY_YEAR_SQL = " UNION ALL ".join(
    f"""SELECT '{lv}' AS level, {lv} AS area, year, CAST(count(*) FILTER (WHERE arrest) AS BIGINT) AS arrests,
  CAST(count(*) AS BIGINT) AS total FROM ({BASE_SQL}) AS base WHERE {lv} IS NOT NULL GROUP BY {lv}, year"""
    for lv in AREA_LEVELS
)
