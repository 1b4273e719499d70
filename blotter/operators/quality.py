"""Data-quality checks on raw exports before they are loaded."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse_report_time
from blotter.schema import RAW_COLUMNS

log = logging.getLogger(__name__)

# The checks validate_raw_export reports, in report order.
EXPORT_CHECKS = [
    "rows",
    "exact_repeats",
    "repeated_id",
    "repeated_casenumber",
    "null_id",
    "null_casenumber",
    "null_location_description",
    "unreadable_date1",
    "year_mismatch",
    "missing_position",
]

# Largest shares of all rows that a sound export shows; more deserves a look.
USUAL_LIMITS = {
    "exact_repeats": 0.02,
    "repeated_id": 0.02,
    "repeated_casenumber": 0.02,
    "null_id": 0.005,
    "null_casenumber": 0.005,
    "null_location_description": 0.01,
    "unreadable_date1": 0.01,
    "year_mismatch": 0.005,
    "missing_position": 0.05,
}


class ExportRejected(ValueError):
    """A raw export failed a configured quality threshold."""


def validate_raw_export(raw: DataFrame) -> DataFrame:
    """(check, rows) for the ten export checks; every check appears, 0 if clean.

    Row-level checks are one global aggregate.  Exact repeats need a
    whole-row grouping, and repeated keys a grouping of id and casenumber,
    done together by fanning each row out to its two keys.  All three
    aggregations combine partially before shuffling, so a row or key
    repeated on a large share of the data stays cheap.
    """
    raw = raw.select(*RAW_COLUMNS)
    ts = parse_report_time("date1")
    simple = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("casenumber").isNull()).alias("null_casenumber"),
        F.count_if(F.col("location_description").isNull()).alias("null_location_description"),
        F.count_if(ts.isNull()).alias("unreadable_date1"),
        F.count_if(ts.isNotNull() & (F.year(ts) != F.col("year"))).alias("year_mismatch"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_position"),
    )
    repeats = (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("exact_repeats"))
    )
    keys = F.array(
        F.struct(F.lit("id").alias("k"), F.col("id").cast("string").alias("v")),
        F.struct(F.lit("casenumber").alias("k"), F.col("casenumber").alias("v")),
    )
    repeated = (
        raw.select(F.explode(keys).alias("p"))
        .where(F.col("p.v").isNotNull())
        .groupBy("p.k", "p.v")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(
            F.count_if(F.col("k") == "id").alias("repeated_id"),
            F.count_if(F.col("k") == "casenumber").alias("repeated_casenumber"),
        )
    )
    def stack(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows")) for c in names])
        return df.select(F.explode(pairs).alias("c")).select("c.check", "c.rows")

    stacked = (
        stack(simple, ["rows", "null_id", "null_casenumber", "null_location_description", "unreadable_date1",
                       "year_mismatch", "missing_position"])
        .unionByName(stack(repeats, ["exact_repeats"]))
        .unionByName(stack(repeated, ["repeated_id", "repeated_casenumber"]))
    )
    position = F.array_position(F.array(*[F.lit(c) for c in EXPORT_CHECKS]), F.col("check"))
    return stacked.orderBy(position).select("check", "rows")


def enforce_thresholds(
    checks: DataFrame, limits: Mapping[str, float], fail: bool = True
) -> dict[str, int]:
    """Compare check counts with limits and fail or warn the load.

    ``limits`` maps a check to the largest allowed share of all rows (a
    float below 1) or count (1 or more); an unknown check is an error.  The
    ten-row check table is small by construction, so it is collected.
    Returns the counts.
    """
    unknown = set(limits) - set(EXPORT_CHECKS)
    if unknown:
        raise ValueError(f"unknown checks: {sorted(unknown)}")
    counts = {r["check"]: int(r["rows"]) for r in checks.collect()}
    total = max(counts.get("rows", 0), 1)
    broken = []
    for name, limit in limits.items():
        value = counts.get(name, 0)
        allowed = limit * total if limit < 1 else limit
        if value > allowed:
            broken.append(f"{name}={value} > {allowed:g}")
    if broken:
        if fail:
            raise ExportRejected("; ".join(broken))
        log.warning("raw export over quality thresholds: %s", "; ".join(broken))
    return counts


def pad_code(code) -> F.Column:
    """Offence code trimmed of spaces and left-padded with '0' to four characters."""
    t = F.trim(F.col(code) if isinstance(code, str) else code)
    return F.when(F.length(t) >= 4, t).otherwise(F.lpad(t, 4, "0"))


def unknown_code_audit(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """(iucr, padded, known, rows): each exported code, its padded form and frequency.

    Codes are aggregated first, so the dictionary join sees one row per
    distinct code; the dictionary is tiny and Spark broadcasts it by size.
    """
    per_code = raw.groupBy("iucr").agg(F.count(F.lit(1)).alias("rows")).withColumn("padded", pad_code("iucr"))
    known = codes.select(F.col("iucr").alias("code")).distinct()
    return (
        per_code.join(known, per_code["padded"] == known["code"], "left")
        .select("iucr", "padded", F.col("code").isNotNull().alias("known"), "rows")
        .orderBy(F.desc("rows"), "iucr")
    )


# DuckDB statement of the code audit.
UNKNOWN_CODE_AUDIT_SQL = """
WITH per_code AS (
  SELECT iucr, count(*) AS rows,
    CASE WHEN length(trim(iucr, ' ')) >= 4 THEN trim(iucr, ' ') ELSE lpad(trim(iucr, ' '), 4, '0') END AS padded
  FROM incident_reports GROUP BY iucr)
SELECT iucr, padded, padded IN (SELECT iucr FROM crime_codes) AS known, rows FROM per_code
"""

# DuckDB statement of the export checks.
VALIDATE_RAW_EXPORT_SQL = """
WITH r AS (SELECT *, CASE WHEN regexp_full_match(date1,
      '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
    THEN try_strptime(date1, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM incident_reports)
SELECT 'rows' AS "check", count(*) AS rows FROM r
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ts) FROM r))
UNION ALL SELECT 'repeated_id', (SELECT count(*) FROM (SELECT id FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'repeated_casenumber', (SELECT count(*) FROM (SELECT casenumber FROM r WHERE casenumber IS NOT NULL
  GROUP BY casenumber HAVING count(*) > 1))
UNION ALL SELECT 'null_id', count(*) FILTER (WHERE id IS NULL) FROM r
UNION ALL SELECT 'null_casenumber', count(*) FILTER (WHERE casenumber IS NULL) FROM r
UNION ALL SELECT 'null_location_description', count(*) FILTER (WHERE location_description IS NULL) FROM r
UNION ALL SELECT 'unreadable_date1', count(*) FILTER (WHERE ts IS NULL) FROM r
UNION ALL SELECT 'year_mismatch', count(*) FILTER (WHERE ts IS NOT NULL AND year(ts) <> year) FROM r
UNION ALL SELECT 'missing_position', count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) FROM r
"""
