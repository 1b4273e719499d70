"""Top-k lists and word-cloud term weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import incident_count
from blotter.operators.cleaning import MASTER_SQL
from blotter.operators.counts import COUNT_BY_LOCATION_SQL, COUNT_BY_TYPE_SQL


def top_k(df: DataFrame, column: str, k: int = 15, counted: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column``, ties by value.

    ``counted`` names a column holding how many incidents each row stands for.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most k rows per task, never a global sort.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(incident_count(counted).alias("count"))
        .orderBy(F.desc("count"), F.asc(column))
        .limit(k)
    )


def top_types(master: DataFrame, k: int = 15, counted: str | None = None) -> DataFrame:
    """The ``k`` most frequent crime types over the whole master."""
    return top_k(master, "crimetype", k, counted)


def top_locations(master: DataFrame, k: int = 15, counted: str | None = None) -> DataFrame:
    """The ``k`` most frequent kinds of place over the whole master."""
    return top_k(master, "location_description", k, counted)


def term_weights(counts: DataFrame, label: str, max_terms: int = 2000, min_count: int | None = None) -> DataFrame:
    """(term, count, weight) from (label, count) rows; the top term weighs 1.

    Labels are kept whole.  The weight divides by the largest kept count,
    computed over at most ``max_terms`` rows.
    """
    rows = counts.where(F.col(label).isNotNull())
    if min_count is not None:
        rows = rows.where(F.col("count") >= min_count)
    kept = rows.orderBy(F.desc("count"), F.asc(label)).limit(max_terms)
    top = F.max("count").over(Window.partitionBy())
    return kept.select(
        F.col(label).alias("term"), "count", (F.col("count") / top).cast("double").alias("weight")
    )


def type_term_weights(type_counts: DataFrame, max_terms: int = 2000) -> DataFrame:
    """Word-cloud weights of crime types."""
    return term_weights(type_counts, "crimetype", max_terms)


def location_term_weights(location_counts: DataFrame, min_count: int = 1000, max_terms: int = 2000) -> DataFrame:
    """Word-cloud weights of kinds of place with at least ``min_count`` incidents."""
    return term_weights(location_counts, "location_description", max_terms, min_count)


def wordcloud_report(base: DataFrame, min_location_count: int = 1000, max_terms: int = 2000) -> DataFrame:
    """Both word clouds' weights in one table, tagged by source, from one scan.

    Each base row offers its crime type (source 'crimetype') and its kind of
    place (source 'location'); one aggregation counts every (source, term).
    Places need at least ``min_location_count`` incidents.  Each source keeps
    its ``max_terms`` most frequent terms (ties by term) and weighs them by
    its largest count; the ranking window holds one source's distinct
    labels, a vocabulary, not incident rows.
    """
    offers = F.array(
        F.struct(F.lit("crimetype").alias("source"), F.col("crimetype").alias("term")),
        F.struct(F.lit("location").alias("source"), F.col("location_description").alias("term")),
    )
    counts = (
        base.select(F.explode(offers).alias("o"))
        .select("o.source", "o.term")
        .where(F.col("term").isNotNull())
        .groupBy("source", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    eligible = counts.where((F.col("source") == "crimetype") | (F.col("count") >= min_location_count))
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("count"), F.asc("term")))
    kept = eligible.withColumn("rank", rank).where(F.col("rank") <= max_terms)
    top = F.max("count").over(Window.partitionBy("source"))
    return kept.select("source", "term", "count", (F.col("count") / top).cast("double").alias("weight"))


def _top_sql(column: str, k: int = 15) -> str:
    return f"""
SELECT {column}, count(*) AS count FROM ({MASTER_SQL}) AS master WHERE {column} IS NOT NULL
GROUP BY {column} ORDER BY count DESC, {column} ASC LIMIT {k}
"""


def _weights_sql(counts_sql: str, label: str, where: str = "") -> str:
    return f"""
WITH kept AS (SELECT {label} AS term, count FROM ({counts_sql}) AS c WHERE {label} IS NOT NULL {where}
              ORDER BY count DESC, {label} ASC LIMIT 2000)
SELECT term, count, count / max(count) OVER () AS weight FROM kept
"""


# DuckDB statements of the rankings.
TOP_TYPES_SQL = _top_sql("crimetype")
TOP_LOCATIONS_SQL = _top_sql("location_description")
TYPE_TERM_WEIGHTS_SQL = _weights_sql(COUNT_BY_TYPE_SQL, "crimetype")
LOCATION_TERM_WEIGHTS_SQL = _weights_sql(COUNT_BY_LOCATION_SQL, "location_description", "AND count >= 1000")
WORDCLOUD_REPORT_SQL = (
    f"SELECT 'crimetype' AS source, * FROM ({TYPE_TERM_WEIGHTS_SQL}) UNION ALL "
    f"SELECT 'location' AS source, * FROM ({LOCATION_TERM_WEIGHTS_SQL})"
)
