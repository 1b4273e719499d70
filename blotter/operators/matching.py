"""Linking the public's online reports to police incidents that describe the same event."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import elapsed_micros
from blotter.operators.cleaning import DEDUPLICATE_SQL
from blotter.operators.patterns import placed_incidents
from blotter.operators.spatial import CITY_BOX
from blotter.session import store_rows

_HOUR = 3_600_000_000
MARKS = ["same_hour", "same_place", "same_type", "same_kind_of_place"]


def label_core(label: Column | str) -> Column:
    """A label's letters and digits in lower case, to compare labels written by different hands."""
    return F.lower(F.regexp_replace(label, r"[^\p{L}\p{N}]", ""))


def candidate_pairs(reports: DataFrame, online: DataFrame, hours: int = 24, feet: float = 2000,
                    box: Sequence[float] = CITY_BOX) -> DataFrame:
    """Pairs of an online report and an incident close in time and place, with their marks.

    (report_id, id, then one boolean per mark): at most an hour apart, at most
    300 feet apart, same type, same kind of place.  Pairs meet through an
    equi-join on grid cell and period; online reports, the smaller table,
    enter the cells and periods around their own.
    """
    start = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")

    def cells(x: str, y: str, at: str) -> dict[str, Column]:
        return {"cell_x": F.floor(F.col(x) / feet), "cell_y": F.floor(F.col(y) / feet),
                "period": F.floor(elapsed_micros(start, F.col(at)) / F.lit(hours * _HOUR))}

    places = reports.select("id", label_core("location_description").alias("place"), label_core("crimetype").alias("type"))
    incidents = placed_incidents(reports, box).drop("crimetype").join(places, "id").withColumns(cells("x", "y", "occurrence_date"))
    filed = online.select(
        "report_id", "occurred_at", F.col("x_coordinate").alias("online_x"), F.col("y_coordinate").alias("online_y"),
        label_core("crimetype").alias("online_type"), label_core("location_description").alias("online_place"),
    ).dropna(subset=["occurred_at", "online_x", "online_y"]).withColumns(cells("online_x", "online_y", "occurred_at"))
    for cell in ("cell_x", "cell_y", "period"):
        filed = filed.withColumn(cell, F.explode(F.array(*[F.col(cell) + step for step in (-1, 0, 1)])))

    dx, dy = F.col("x") - F.col("online_x"), F.col("y") - F.col("online_y")
    apart, gap = dx * dx + dy * dy, F.abs(elapsed_micros(F.col("occurred_at"), F.col("occurrence_date")))
    marks = [gap <= _HOUR, apart <= 300**2, F.col("type") == F.col("online_type"), F.col("place") == F.col("online_place")]
    return (incidents.join(filed, ["cell_x", "cell_y", "period"]).where((gap <= hours * _HOUR) & (apart <= feet * feet))
            .select("report_id", "id", *[F.coalesce(m, F.lit(False)).alias(n) for m, n in zip(marks, MARKS)]))


def fit_match_model(patterns: dict[tuple[bool, ...], int], rounds: int = 100) -> dict[tuple[bool, ...], float]:
    """The match probability of each combination of marks, fitted by expectation maximisation.

    Pairs with the same marks have the same probability, so the fit needs
    only how many pairs have each combination, 16 numbers for any table.
    """
    size = len(next(iter(patterns), ()))
    share, agree, differ = 0.1, [0.9] * size, [0.1] * size
    weights: dict[tuple[bool, ...], float] = {}

    def chance(marks: tuple[bool, ...], odds: list[float]) -> float:
        return math.prod(o if mark else 1 - o for mark, o in zip(marks, odds))

    total = sum(patterns.values())
    for step in range(rounds + 1):
        for marks in patterns:
            match, other = share * chance(marks, agree), (1 - share) * chance(marks, differ)
            weights[marks] = match / (match + other) if match + other else 0.0
        if step == rounds or not total:
            return weights
        matches = sum(n * weights[m] for m, n in patterns.items())
        others = sum(n * (1 - weights[m]) for m, n in patterns.items())
        share = matches / total
        for k in range(size):
            if matches:
                agree[k] = sum(n * weights[m] for m, n in patterns.items() if m[k]) / matches
            if others:
                differ[k] = sum(n * (1 - weights[m]) for m, n in patterns.items() if m[k]) / others
    return weights


def same_incident_candidates(reports: DataFrame, online: DataFrame, least: float = 0.5) -> DataFrame:
    """Online reports and incidents that likely describe one event: (report_id, id, probability).

    How much each mark tells is fitted to the pairs themselves; pairs below
    ``least`` are left out.
    """
    pairs = store_rows(candidate_pairs(reports, online))
    patterns = {tuple(r[m] for m in MARKS): r["n"] for r in pairs.groupBy(*MARKS).agg(F.count("*").alias("n")).collect()}
    probability = F.lit(None).cast("double")
    for marks, chance in fit_match_model(patterns).items():
        same = F.lit(True)
        for name, mark in zip(MARKS, marks):
            same &= F.col(name) if mark else ~F.col(name)
        probability = F.when(same, F.lit(chance)).otherwise(probability)
    return pairs.select("report_id", "id", probability.alias("probability")).where(F.col("probability") >= least)


_TIME = (r"CASE WHEN regexp_full_match(date1, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') "
         r"THEN CAST(try_strptime(date1, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) END")


def _core_sql(column: str) -> str:
    return f"lower(regexp_replace({column}, '[^\\p{{L}}\\p{{N}}]', '', 'g'))"


def _odds_sql(odds: str) -> str:
    return " * ".join(f"(CASE WHEN k{k} THEN {odds}{k} ELSE 1 - {odds}{k} END)" for k in range(4))


# DuckDB statement: every report compared with every incident, the model fitted in a recursive query.
SAME_INCIDENT_CANDIDATES_SQL = f"""
WITH RECURSIVE i AS (SELECT id, {_TIME} AS t, x_coordinate AS x, y_coordinate AS y, {_core_sql("crimetype")} AS type,
    {_core_sql("location_description")} AS place FROM ({DEDUPLICATE_SQL}) AS d
  WHERE latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -88.0 AND -87.5),
o AS (SELECT report_id, occurred_at AS t, x_coordinate AS x, y_coordinate AS y, {_core_sql("crimetype")} AS type,
    {_core_sql("location_description")} AS place FROM online_reports),
pairs AS (SELECT report_id, id, abs(epoch_us(i.t) - epoch_us(o.t)) <= 3600000000 AS k0,
    (i.x - o.x) * (i.x - o.x) + (i.y - o.y) * (i.y - o.y) <= 90000 AS k1, coalesce(i.type = o.type, false) AS k2,
    coalesce(i.place = o.place, false) AS k3
  FROM i JOIN o ON abs(epoch_us(i.t) - epoch_us(o.t)) <= 86400000000
    AND (i.x - o.x) * (i.x - o.x) + (i.y - o.y) * (i.y - o.y) <= 4000000),
patterns AS MATERIALIZED (SELECT k0, k1, k2, k3, count(*) AS n FROM pairs GROUP BY ALL),
em AS (SELECT 0 AS step, 0.1::DOUBLE AS p, {", ".join(f"0.9::DOUBLE AS m{k}, 0.1::DOUBLE AS u{k}" for k in range(4))}
  UNION ALL
  SELECT step + 1, sum(n * w) / sum(n), {", ".join(
    f"coalesce(sum(n * w) FILTER (k{k}), 0) / sum(n * w), coalesce(sum(n * (1 - w)) FILTER (k{k}), 0) / sum(n * (1 - w))" for k in range(4))}
  FROM (SELECT *, p * {_odds_sql("m")} / (p * {_odds_sql("m")} + (1 - p) * {_odds_sql("u")}) AS w FROM em, patterns WHERE step < 100)
  GROUP BY step)
SELECT report_id, id, probability FROM (
  SELECT report_id, id, p * {_odds_sql("m")} / (p * {_odds_sql("m")} + (1 - p) * {_odds_sql("u")}) AS probability
  FROM pairs, em WHERE step = 100) WHERE probability >= 0.5
"""
