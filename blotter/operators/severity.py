"""Rule-based severity labels for major incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import incident_count
from blotter.operators.base import BASE_SQL, SEVERITY_INPUT_SQL

# Severity rules, first match wins: (crime type, description substrings, label).
# An empty substring list matches any description.  Matching is a
# case-sensitive substring test on the cleaned description.
SEVERITY_RULES = [
    ("deceptive_practice", [], "moderate"),
    ("assault", ["aggravated"], "severe"),
    ("assault", ["agg_pro"], "moderate"),
    ("battery", ["aggravated:", "aggr"], "severe"),
    ("other_offense", ["harassment", "violation", "explosive", "hazardous"], "severe"),
    ("narcotics", ["manu", "criminal"], "severe"),
    ("narcotics", ["poss", "sale", "cannabis"], "moderate"),
    ("robbery", ["armed"], "severe"),
    ("robbery", ["aggravated"], "moderate"),
]
DEFAULT_SEVERITY = "moderate"
SEVERITY_LABELS = ["severe", "moderate"]

# The crime types the severity report covers.
REPORTED_TYPES = ["assault", "battery", "narcotics", "other_offense", "robbery"]


def classify_severity(
    incidents: DataFrame,
    rules: Sequence[tuple[str, Sequence[str], str]] = SEVERITY_RULES,
    default: str = DEFAULT_SEVERITY,
) -> DataFrame:
    """Add ``severity``: the label of the first rule the row matches, else ``default``.

    The rules fold into one CASE expression of equality and ``contains``
    tests, evaluated in generated code with no regular expressions.
    """
    label = None
    for crimetype, needles, out in rules:
        cond = F.col("crimetype") == crimetype
        if needles:
            hit = None
            for needle in needles:
                test = F.col("description").contains(needle)
                hit = test if hit is None else hit | test
            cond = cond & hit
        label = F.when(cond, F.lit(out)) if label is None else label.when(cond, F.lit(out))
    label = F.lit(default) if label is None else label.otherwise(F.lit(default))
    return incidents.withColumn("severity", label)


def severity_counts(classified: DataFrame, crimetypes: Sequence[str] = REPORTED_TYPES,
                    counted: str | None = None) -> DataFrame:
    """(crimetype, severity, occurrence) for the reported crime types.

    ``counted`` names a column holding how many incidents each row stands for.
    """
    return (
        classified.where(F.col("crimetype").isin(list(crimetypes)))
        .groupBy("crimetype", "severity")
        .agg(incident_count(counted).alias("occurrence"))
        .orderBy("crimetype", "severity")
    )


def severity_pivot(counts: DataFrame, labels: Sequence[str] = SEVERITY_LABELS) -> DataFrame:
    """One row per crime type with a column per label; 0 where a label is absent.

    Conditional sums by key rather than ``pivot``, so no extra job discovers
    the labels and no type's count can land on another's row.
    """
    return (
        counts.groupBy("crimetype")
        .agg(
            *[
                F.coalesce(F.sum(F.when(F.col("severity") == lab, F.col("occurrence"))), F.lit(0))
                .cast("long")
                .alias(lab)
                for lab in labels
            ]
        )
        .orderBy("crimetype")
    )


def severity_by_year(classified: DataFrame, crimetypes: Sequence[str] = REPORTED_TYPES,
                     labels: Sequence[str] = SEVERITY_LABELS) -> DataFrame:
    """(crimetype, year, severe, moderate) for the reported types, 0 where a label is absent."""
    return (
        classified.where(F.col("crimetype").isin(list(crimetypes)))
        .groupBy("crimetype", "year")
        .agg(*[F.count_if(F.col("severity") == lab).cast("long").alias(lab) for lab in labels])
        .orderBy("crimetype", "year")
    )


def description_breakdown(incidents: DataFrame, crimetype: str = "assault", n: int = 200,
                          counted: str | None = None) -> DataFrame:
    """The ``n`` most frequent descriptions of one crime type, ties by description.

    ``counted`` names a column holding how many incidents each row stands for.
    """
    return (
        incidents.where(F.col("crimetype") == crimetype)
        .groupBy("description")
        .agg(incident_count(counted).alias("occurrence"))
        .orderBy(F.desc("occurrence"), F.asc_nulls_last("description"))
        .limit(n)
    )


def _rules_sql() -> str:
    arms = []
    for crimetype, needles, out in SEVERITY_RULES:
        cond = f"crimetype = '{crimetype}'"
        if needles:
            cond += " AND (" + " OR ".join(f"contains(description, '{x}')" for x in needles) + ")"
        arms.append(f"WHEN {cond} THEN '{out}'")
    return "CASE " + " ".join(arms) + f" ELSE '{DEFAULT_SEVERITY}' END"


_TYPES = ", ".join(f"'{t}'" for t in REPORTED_TYPES)

# DuckDB statements of the severity tables.
CLASSIFY_SEVERITY_SQL = f"SELECT *, {_rules_sql()} AS severity FROM ({SEVERITY_INPUT_SQL}) AS s"
SEVERITY_COUNTS_SQL = f"""
SELECT crimetype, severity, count(*) AS occurrence FROM ({CLASSIFY_SEVERITY_SQL}) AS c
WHERE crimetype IN ({_TYPES}) GROUP BY crimetype, severity
"""
SEVERITY_PIVOT_SQL = f"""
SELECT crimetype, CAST(coalesce(sum(occurrence) FILTER (WHERE severity = 'severe'), 0) AS BIGINT) AS severe,
  CAST(coalesce(sum(occurrence) FILTER (WHERE severity = 'moderate'), 0) AS BIGINT) AS moderate
FROM ({SEVERITY_COUNTS_SQL}) AS c GROUP BY crimetype
"""
SEVERITY_REPORT_SQL = SEVERITY_PIVOT_SQL
DESCRIPTION_BREAKDOWN_SQL = f"""
SELECT description, count(*) AS occurrence FROM ({SEVERITY_INPUT_SQL}) AS s WHERE crimetype = 'assault'
GROUP BY description ORDER BY occurrence DESC, description ASC NULLS LAST LIMIT 200
"""
SEVERITY_BY_YEAR_SQL = f"""
WITH c AS (SELECT s.*, b.year FROM ({CLASSIFY_SEVERITY_SQL}) AS s JOIN ({BASE_SQL}) AS b USING (id))
SELECT crimetype, year, count(*) FILTER (WHERE severity = 'severe') AS severe,
  count(*) FILTER (WHERE severity = 'moderate') AS moderate
FROM c WHERE crimetype IN ({_TYPES}) GROUP BY crimetype, year
"""
