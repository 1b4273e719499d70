"""Groups of incident ids that stand for one real incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import trim_spaces
from blotter.operators.components import connected_components
from blotter.session import store_rows


def link_incident_identities(reports: DataFrame) -> DataFrame:
    """(id, incident_id, ids, casenumbers): ids tied together by shared case numbers.

    ``reports`` has ``id`` and ``casenumber``; rows with a null in either are
    left out and other columns are ignored.  Ids belong together when a chain
    of shared case numbers, of any length, leads from one to the other.
    ``incident_id`` is the least id of the group, ``ids`` and ``casenumbers``
    say how many of each it has.

    Each id is linked with the least id of its case number only, so a case
    number shared by very many ids costs one link for each of them.
    """
    pairs = store_rows(reports.select("id", trim_spaces("casenumber").alias("casenumber")).dropna().distinct())
    cases = pairs.groupBy("casenumber").agg(F.min("id").alias("first_id"))
    parts = store_rows(connected_components(pairs.join(cases, "casenumber").select("id", "first_id")))

    def grouped(rows: DataFrame, key: str) -> DataFrame:
        found = parts.select(F.col("node").alias(key), "component")
        return rows.join(found, key, "left").withColumn("incident_id", F.coalesce("component", key))

    ids = grouped(pairs.select("id").distinct(), "id").select("id", "incident_id")
    sizes = ids.groupBy("incident_id").agg(F.count(F.lit(1)).alias("ids"))
    case_counts = grouped(cases, "first_id").groupBy("incident_id").agg(F.count(F.lit(1)).alias("casenumbers"))
    return ids.join(sizes, "incident_id").join(case_counts, "incident_id").select("id", "incident_id", "ids", "casenumbers")


# DuckDB statement of the groups over the export and the update feed.
LINK_INCIDENT_IDENTITIES_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT id, trim(casenumber, ' ') AS casenumber
  FROM (SELECT id, casenumber FROM incident_reports UNION ALL SELECT id, casenumber FROM incident_updates)
  WHERE id IS NOT NULL AND casenumber IS NOT NULL),
reached AS (
  SELECT id, id AS other FROM pairs
  UNION SELECT r.id, b.id FROM reached AS r JOIN pairs AS a ON a.id = r.other JOIN pairs AS b USING (casenumber)),
grouped AS (SELECT id, min(other) AS incident_id FROM reached GROUP BY id)
SELECT id, incident_id, ids, casenumbers FROM grouped JOIN (
  SELECT incident_id, count(DISTINCT id) AS ids, count(DISTINCT casenumber) AS casenumbers
  FROM grouped JOIN pairs USING (id) GROUP BY incident_id) USING (incident_id)
"""
