"""Offences by national class, with damaged offence codes repaired from the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import label_form
from blotter.operators.cleaning import DEDUPLICATE_SQL
from blotter.operators.quality import pad_code


def index_offence_report(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """(year, index_code, fbicode, incidents, arrests) over deduplicated raw reports.

    A report's padded code is looked up in the dictionary; if it isn't there,
    its type and description are (lowest code on ties).  What matches neither
    way keeps its exported class under index_code 'unknown'.  Reports are
    counted per distinct code and label first, so the lookups join few rows.
    """
    labels = [label_form("crimetype").alias("type_label"), label_form("description").alias("description_label")]
    counts = reports.groupBy("year", pad_code("iucr").alias("padded"), "fbicode", *labels).agg(
        F.count(F.lit(1)).alias("incidents"), F.count(F.when(F.col("arrest"), 1)).alias("arrests"))
    entry = F.struct("index_code", "fbicode")
    by_code = codes.groupBy(F.col("iucr").alias("padded")).agg(F.min(entry).alias("by_code"))
    by_label = codes.groupBy(label_form("primary_type").alias("type_label"), label_form("description").alias("description_label")).agg(
        F.min_by(entry, "iucr").alias("by_label"))
    found = F.coalesce("by_code", "by_label", F.struct(F.lit("unknown").alias("index_code"), F.col("fbicode")))
    return (
        counts.join(by_code, "padded", "left").join(by_label, ["type_label", "description_label"], "left")
        .select("year", found.alias("found"), "incidents", "arrests")
        .groupBy("year", F.col("found.index_code").alias("index_code"), F.col("found.fbicode").alias("fbicode"))
        .agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"))
    )


# DuckDB statement of the report.
INDEX_OFFENCE_REPORT_SQL = f"""
WITH r AS (SELECT *, CASE WHEN length(trim(iucr, ' ')) >= 4 THEN trim(iucr, ' ') ELSE lpad(trim(iucr, ' '), 4, '0') END AS padded,
    replace(lower(trim(crimetype, ' ')), ' ', '_') AS t, replace(lower(trim(description, ' ')), ' ', '_') AS d FROM ({DEDUPLICATE_SQL})),
c AS (SELECT *, replace(lower(trim(primary_type, ' ')), ' ', '_') AS t, replace(lower(trim(description, ' ')), ' ', '_') AS d FROM crime_codes),
l AS (SELECT t, d, min(iucr) AS iucr FROM c GROUP BY t, d)
SELECT r.year, coalesce(a.index_code, b.index_code, 'unknown') AS index_code, coalesce(a.fbicode, b.fbicode, r.fbicode) AS fbicode,
  count(*) AS incidents, count(*) FILTER (WHERE r.arrest) AS arrests
FROM r LEFT JOIN c AS a ON a.iucr = r.padded LEFT JOIN l ON l.t = r.t AND l.d = r.d LEFT JOIN c AS b ON b.iucr = l.iucr
GROUP BY ALL
"""
