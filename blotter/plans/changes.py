"""Keeping the count tables current by signed changes.

A merge changes few incidents.  Their old versions are taken off the counts
and their new ones added, so no other incident is read again.  Both follow
from the stored loads: the old versions are those of the loads that are
counted already.

The counts are kept together in one table with two slots.  An update reads
the slot in use, fills the other one, writes the count tables from it, and
only then records that slot with its loads.  A stop at any point leaves the
record as it was, so the next run counts the same changes from the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.base import BASE_SQL, analysis_base
from blotter.operators.cleaning import rows_with
from blotter.operators.merge import UPSERT_INCIDENT_UPDATES_SQL, VERSION_COLUMNS, latest_versions, merged_versions, one_per_casenumber
from blotter.plans.versions import VERSIONS_TABLE, stored_loads
from blotter.schema import MAJOR_TYPES, VERSIONED_COLUMNS
from blotter.session import cut_lineage
from blotter.sources.store import IncidentStore

COUNTS_TABLE = "counts"
COUNTED_TABLE = "counted_loads"

#: Key columns of each count table, and which incidents of the analysis base it counts.
COUNT_TABLES: dict[str, tuple[tuple[str, ...], str]] = {
    "crimetype": (("crimetype",), "true"),
    "crimetype_yearly": (("year", "crimetype"), "true"),
    "location_crime": (("location_description",), "true"),
    "hourly_crime": (("hour_info", "am_pm"), "true"),
    "hourly_major_crime": (("hour_info", "am_pm", "crimetype"), "major_crime = 1"),
    "crime_monthly": (("year", "month_number", "crimetype"), "major_crime = 1 AND year BETWEEN 2010 AND 2018"),
    "ward_arrest": (("ward", "arrest"), "ward IS NOT NULL"),
    "district_arrest": (("district", "arrest"), "district IS NOT NULL"),
    "communityarea_arrest": (("communityarea", "arrest"), "communityarea IS NOT NULL"),
}
KEY_TYPES = {"year": "int", "month_number": "int", "hour_info": "int", "am_pm": "string", "crimetype": "string",
             "location_description": "string", "ward": "int", "district": "int", "communityarea": "int", "arrest": "boolean"}
KEYS = ["table_name", *KEY_TYPES]


def count_all(base: DataFrame, weight: Column | None = None) -> DataFrame:
    """Rows of all count tables at once: ``table_name``, every key column (null where it isn't a key) and ``count``.

    One scan and one shuffle: each incident enters every table it counts in,
    and is added up before the shuffle.  ``weight`` counts a row other than once.
    """
    named = base.withColumnsRenamed({"hour": "hour_info", "month": "month_number"}).withColumn("weight", F.lit(1) if weight is None else weight)

    def entry(name: str, keys: tuple[str, ...], condition: str) -> Column:
        columns = [(F.col(k) if k in keys else F.lit(None)).cast(kind).alias(k) for k, kind in KEY_TYPES.items()]
        return F.when(F.expr(condition), F.struct(F.lit(name).alias("table_name"), *columns))

    entries = F.array(*[entry(name, *spec) for name, spec in COUNT_TABLES.items()])
    rows = named.select(F.explode(entries).alias("entry"), "weight").where("entry IS NOT NULL")
    return rows.select("entry.*", "weight").groupBy(*KEYS).agg(F.sum("weight").cast("long").alias("count"))


def _merged(versions: DataFrame, cases: DataFrame | None = None) -> DataFrame:
    """The master rows that versions give, or only those with one of the case numbers."""
    if cases is None:
        return merged_versions(versions.select(*VERSION_COLUMNS))
    latest = latest_versions(versions.select(*VERSION_COLUMNS)).select(*VERSIONED_COLUMNS)
    return one_per_casenumber(latest.join(cases, "casenumber", "left_semi"))


def _signed_changes(store: IncidentStore, counted: DataFrame) -> DataFrame:
    """What loads that aren't counted yet add to each count, or take from it.

    An added version can change its own id's row, and those of ids that meet
    it in a case number.  So rows are compared for all case numbers that any
    version of an added id has; other rows are the same before and after.
    """
    versions = store.history.read(VERSIONS_TABLE)
    added = versions.join(counted, "load", "left_anti").select("id").distinct()
    keys = versions.select("id", "casenumber")
    cases = cut_lineage(rows_with(keys, "id", added).select("casenumber").distinct())
    ids = cut_lineage(rows_with(keys, "casenumber", cases).select("id").distinct())
    touched = cut_lineage(rows_with(versions, "id", ids))
    before = _merged(touched.join(counted, "load", "left_semi"), cases).withColumn("sign", F.lit(-1))
    after = _merged(touched, cases).withColumn("sign", F.lit(1))
    return count_all(analysis_base(before.unionByName(after)), F.col("sign")).where("count != 0")


def update_counts(store: IncidentStore, master: DataFrame | None = None) -> DataFrame:
    """Bring the nine count tables up to date with all stored loads.

    Returns every count that moved: the key columns, ``before`` and
    ``after``, 0 for a row that a table didn't or doesn't have.  The first
    time, and after the master was built anew, all incidents are counted: those
    of ``master``, if it is known to hold what all stored loads give, or else
    they are merged from the versions.  Running it again changes nothing.
    """
    loads = stored_loads(store).coalesce(1)
    history = store.history
    record = history.read(COUNTED_TABLE) if history.exists(COUNTED_TABLE) else None
    last = record.first() if record is not None else None
    slot = last["slot"] if last else 0
    if last and record.join(loads, "load", "left_anti").isEmpty():
        old = history.read(COUNTS_TABLE).where(F.col("slot") == slot).drop("slot")
        changes = _signed_changes(store, history.read(COUNTED_TABLE).select("load"))
    else:
        changes = count_all(analysis_base(_merged(history.read(VERSIONS_TABLE)) if master is None else master))
        old = changes.limit(0)
    both = old.withColumn("after", F.lit(0)).unionByName(changes.withColumnsRenamed({"count": "after"}).withColumn("count", F.lit(0).cast("long")))
    counts = cut_lineage(both.groupBy(*KEYS).agg(F.sum("count").alias("before"), F.sum(F.col("count") + F.col("after")).alias("after")))
    history.write(COUNTS_TABLE, counts.where("after != 0").select(*KEYS, F.col("after").alias("count"), F.lit(1 - slot).alias("slot")),
                  partition_by=["slot"], only_partitions_written=True)
    for name, (keys, _) in COUNT_TABLES.items():
        rows = counts.where((F.col("table_name") == name) & (F.col("after") != 0)).select(*keys, F.col("after").alias("count"))
        store.write(name, rows.coalesce(1), partition_by=["year"] if "year" in keys else [])
    history.write(COUNTED_TABLE, loads.withColumn("slot", F.lit(1 - slot)))
    return counts.where("before != after")


def _count_sql(source: str) -> str:
    """All count tables over a master, one below the other."""
    selected = {"hour_info": "hour AS hour_info", "month_number": "month AS month_number"}
    parts = [f"SELECT '{name}' AS table_name, {', '.join(selected.get(k, k) for k in keys)}, count(*) AS count FROM {source} "
             f"WHERE {condition} GROUP BY ALL" for name, (keys, condition) in COUNT_TABLES.items()]
    return " UNION ALL BY NAME ".join(parts)


_MAJOR = ", ".join(f"'{t}'" for t in MAJOR_TYPES)
_SAME = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in KEYS)

# DuckDB statement of the counts that merging the update feed changes, from two full counts.
SUMMARY_CHANGES_SQL = f"""
WITH old AS ({BASE_SQL}),
new AS (SELECT *, CAST(crimetype IN ({_MAJOR}) AS INTEGER) AS major_crime FROM ({UPSERT_INCIDENT_UPDATES_SQL}) AS m WHERE hour IS NOT NULL),
b AS ({_count_sql("old")}), a AS ({_count_sql("new")})
SELECT {", ".join(f"coalesce(b.{k}, a.{k}) AS {k}" for k in KEYS)}, coalesce(b.count, 0) AS before, coalesce(a.count, 0) AS after
FROM b FULL JOIN a ON {_SAME} WHERE coalesce(b.count, 0) != coalesce(a.count, 0)
"""
