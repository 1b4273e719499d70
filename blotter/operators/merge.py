"""Merging the update feed into the master: latest version per incident wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.cleaning import (
    DEDUPLICATE_SQL,
    MASTER_SQL,
    REQUIRED_COLUMNS,
    keep_lowest,
    require_columns,
    split_shared,
    with_update_time,
)
from blotter.schema import FEED_COLUMNS, MASTER_COLUMNS, VERSIONED_COLUMNS

VERSION_COLUMNS = VERSIONED_COLUMNS + ["received_at", "from_feed"]

# Why a feed row cannot be merged, first that applies.
FEED_REJECT_REASONS = [("id", "null_id"), ("casenumber", "null_casenumber"),
                       ("location_description", "null_location_description")]


def clean_feed(feed: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Feed rows that pass the null checks, cleaned like the master.

    Columns: the versioned master columns plus ``received_at``.
    """
    rows = require_columns(feed.select(*FEED_COLUMNS), required)
    return with_update_time(rows).select(*VERSIONED_COLUMNS, "received_at")


def rejected_feed(feed: DataFrame) -> DataFrame:
    """Feed rows failing the null checks, with the first reason that applies."""
    reason = F.lit(None).cast("string")
    for col, why in reversed(FEED_REJECT_REASONS):
        reason = F.when(F.col(col).isNull(), F.lit(why)).otherwise(reason)
    return feed.select(*FEED_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: its newest version.

    ``versions`` has the versioned master columns, ``received_at`` and
    ``from_feed`` (1 for a feed row).  Newest ``updatedon`` wins (an
    unreadable one counts as oldest); ties go to a feed row over a master
    row, then to the later ``received_at``, then to the lowest remaining
    columns, nulls last.  The result does not depend on the order in which
    versions arrived or on repeats.  Spark keeps one row per id in each task
    before the shuffle, so an id with very many versions stays cheap.
    """
    newest = Window.partitionBy("id").orderBy(*_newest_version())
    ranked = versions.withColumn("version_rank", F.row_number().over(newest))
    return ranked.where("version_rank = 1").select(*versions.columns)


def _newest_version() -> list[Column]:
    rest = [F.col(c).asc_nulls_last() for c in MASTER_COLUMNS if c != "id"]
    return [F.desc_nulls_last("updatedon"), F.desc("from_feed"), F.desc_nulls_last("received_at"), *rest]


def one_per_casenumber(versions: DataFrame) -> DataFrame:
    """Keep one row per case number, the lowest id winning."""
    cols = [c for c in versions.columns if c != "casenumber"]
    order = ["id"] + [c for c in cols if c != "id"]
    return keep_lowest(versions, "casenumber", order)


def merged_versions(versions: DataFrame, gather: str | None = None) -> DataFrame:
    """The newest version per id, then one row per case number, of stored versions.

    Takes versions as :func:`latest_versions` does; returns the versioned
    master columns.  Only versions that share an id or a case number with
    another are compared.  ``gather`` names a column by which the master's
    versions are stored together; the other rows are then brought together by
    it too, and those stay where they are.
    """
    alone, shared = split_shared(versions, ["id", "casenumber"])
    chosen = one_per_casenumber(latest_versions(shared).select(*VERSIONED_COLUMNS))
    if gather is None:
        return alone.select(*VERSIONED_COLUMNS).unionByName(chosen)
    moved = alone.where("from_feed = 1").select(*VERSIONED_COLUMNS).unionByName(chosen)
    return alone.where("from_feed = 0").select(*VERSIONED_COLUMNS).unionByName(moved.hint("rebalance", gather))


def candidate_versions(master_versions: DataFrame, feed: DataFrame) -> DataFrame:
    """Master rows and cleaned feed rows together, as :func:`latest_versions` takes them."""
    stored = master_versions.select(*VERSIONED_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("received_at"),
                                    F.lit(0).alias("from_feed"))
    return stored.unionByName(clean_feed(feed).withColumn("from_feed", F.lit(1)))


def upsert_incident_updates(master_versions: DataFrame, feed: DataFrame) -> DataFrame:
    """The master after merging the feed: one row per id, latest version.

    Columns: the master's plus ``updatedon``.
    """
    latest = latest_versions(candidate_versions(master_versions, feed))
    return one_per_casenumber(latest.select(*VERSIONED_COLUMNS))


def incident_version_history(versions: DataFrame) -> DataFrame:
    """Every version of each incident with the span in which it was valid.

    Takes versions as :func:`latest_versions` does; repeats change nothing.
    The master's columns plus ``valid_from`` (the version's update time, null
    if unreadable), ``valid_to`` (the next version's, null for the newest)
    and ``is_current``.  Of versions of one id with the same update time only
    the one that a merge would choose stays.  Case numbers may repeat.
    Incidents with one version need no comparison.
    """
    alone, versions = split_shared(versions, ["id"])
    only = alone.select(*MASTER_COLUMNS, F.col("updatedon").alias("valid_from"),
                        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current"))
    same_moment = Window.partitionBy("id", "updatedon").orderBy(*_newest_version()[1:])
    chosen = versions.withColumn("version_rank", F.row_number().over(same_moment))
    later = Window.partitionBy("id").orderBy(F.asc_nulls_first("updatedon"))
    return only.unionByName(chosen.where("version_rank = 1").select(
        *MASTER_COLUMNS,
        F.col("updatedon").alias("valid_from"),
        F.lead("updatedon").over(later).alias("valid_to"),
        F.lead(F.lit(True)).over(later).isNull().alias("is_current"),
    ))


def restated_arrest_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(id, arrest_before, arrest_after, updatedon) where the merge changed the outcome.

    Null counts as a value of its own; ids in only one version are skipped.
    """
    b = before.select("id", F.col("arrest").alias("arrest_before"))
    a = after.select("id", F.col("arrest").alias("arrest_after"), "updatedon")
    return (
        b.join(a, "id", "inner")
        .where(~F.col("arrest_before").eqNullSafe(F.col("arrest_after")))
        .select("id", "arrest_before", "arrest_after", "updatedon")
    )


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} "
            f"(AM|PM)') THEN CAST(try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) END")


def _normalised_sql(src: str, extra: str = "") -> str:
    return f"""
SELECT id, trim(casenumber, ' ') AS casenumber, ts AS occurrence_date, arrest,
  replace(lower(trim(block, ' ')), ' ', '_') AS block,
  replace(lower(trim(crimetype, ' ')), ' ', '_') AS crimetype,
  replace(lower(trim(description, ' ')), ' ', '_') AS description,
  replace(lower(trim(location_description, ' ')), ' ', '_') AS location_description,
  year, latitude, longitude, CAST((hour(ts) + 11) % 12 + 1 AS INTEGER) AS hour,
  CASE WHEN hour(ts) < 12 THEN 'AM' WHEN hour(ts) >= 12 THEN 'PM' END AS am_pm,
  trim(location, ' ') AS location, CAST(month(ts) AS INTEGER) AS month,
  CAST(trunc(district) AS INTEGER) AS district, CAST(trunc(ward) AS INTEGER) AS ward,
  CAST(trunc(communityarea) AS INTEGER) AS communityarea, upd AS updatedon {extra}
FROM (SELECT *, {_ts("date1")} AS ts, {_ts("updatedon")} AS upd FROM ({src}) AS s) AS t
"""


_REST = [c for c in MASTER_COLUMNS if c != "id"]

# DuckDB statement of the merged master over incident_reports and incident_updates.
UPSERT_INCIDENT_UPDATES_SQL = f"""
WITH mv AS ({_normalised_sql(DEDUPLICATE_SQL)}),
fv AS ({_normalised_sql("SELECT * FROM incident_updates WHERE id IS NOT NULL AND casenumber IS NOT NULL "
                        "AND location_description IS NOT NULL", ", received_at")}),
cand AS (SELECT *, CAST(NULL AS TIMESTAMP) AS received_at, 0 AS from_feed FROM mv
         UNION ALL SELECT *, 1 AS from_feed FROM fv),
by_id AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    updatedon DESC NULLS LAST, from_feed DESC, received_at DESC NULLS LAST,
    {", ".join(f"{c} NULLS LAST" for c in _REST)}) AS rn FROM cand) WHERE rn = 1),
by_case AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY casenumber ORDER BY id)
    AS rn FROM by_id) WHERE rn = 1)
SELECT {", ".join(VERSIONED_COLUMNS)} FROM by_case
"""
INCIDENT_VERSION_HISTORY_SQL = f"""
WITH mv AS ({_normalised_sql(DEDUPLICATE_SQL)}),
fv AS ({_normalised_sql("SELECT * FROM incident_updates WHERE id IS NOT NULL AND casenumber IS NOT NULL "
                        "AND location_description IS NOT NULL", ", received_at")}),
cand AS (SELECT *, CAST(NULL AS TIMESTAMP) AS received_at, 0 AS from_feed FROM mv
         UNION ALL SELECT *, 1 AS from_feed FROM fv),
chosen AS (SELECT *, row_number() OVER (PARTITION BY id, updatedon ORDER BY from_feed DESC,
    received_at DESC NULLS LAST, {", ".join(f"{c} NULLS LAST" for c in _REST)}) AS rn FROM cand)
SELECT {", ".join(MASTER_COLUMNS)}, updatedon AS valid_from,
  lead(updatedon) OVER later AS valid_to, lead(1) OVER later IS NULL AS is_current
FROM chosen WHERE rn = 1 WINDOW later AS (PARTITION BY id ORDER BY updatedon NULLS FIRST)
"""
RESTATED_ARREST_CHANGES_SQL = f"""
SELECT b.id, b.arrest AS arrest_before, a.arrest AS arrest_after, a.updatedon
FROM ({MASTER_SQL}) AS b JOIN ({UPSERT_INCIDENT_UPDATES_SQL}) AS a ON a.id = b.id
WHERE b.arrest IS DISTINCT FROM a.arrest
"""
