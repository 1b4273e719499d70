"""Building and refreshing every derived table from the stored master."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import base as B
from blotter.operators import counts as K
from blotter.plans.changes import COUNT_TABLES, update_counts
from blotter.plans.versions import mark_summarised, stored_loads, years_to_refresh
from blotter.schema import MASTER_COLUMNS, MASTER_SCHEMA
from blotter.sources.store import MASTER_TABLE, IncidentStore


@dataclass(frozen=True)
class Summary:
    """A derived table: how to compute it from the base, and its layout."""

    build: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()

    @property
    def by_year(self) -> bool:
        return self.partition_by == ("year",)


# The derived tables one refresh stores, by table name.
SUMMARIES: dict[str, Summary] = {
    "crimetype": Summary(K.count_by_type),
    "crimetype_yearly": Summary(K.count_by_year_type, ("year",)),
    "location_crime": Summary(K.count_by_location),
    "hourly_crime": Summary(K.count_by_hour),
    "hourly_major_crime": Summary(K.count_by_hour_major),
    "crime_monthly": Summary(K.count_by_month_major, ("year",)),
    "geolocation": Summary(B.geo_points, ("year",)),
    "crime_severity": Summary(B.severity_input),
    "ward_arrest": Summary(K.ward_arrest_counts),
    "district_arrest": Summary(K.district_arrest_counts),
    "communityarea_arrest": Summary(K.communityarea_arrest_counts),
}


def build_summaries(store: IncidentStore, names: Iterable[str] | None = None, only_missing: bool = False) -> DataFrame:
    """Derive and store the summary tables from the stored master.

    Each table reads only its own columns of the master and replaces its
    earlier copy, so a rerun or a restart after a stop ends with every table
    complete and none duplicated; ``only_missing`` skips tables that already
    have rows.  Returns (table_name, rows) per table.
    """
    chosen = list(names) if names is not None else list(SUMMARIES)
    todo = [n for n in chosen if not (only_missing and store.exists(n) and not store.read(n).isEmpty())]
    loads = stored_loads(store)
    base = B.analysis_base(store.read(MASTER_TABLE, MASTER_COLUMNS))
    for name in todo:
        store.write(name, SUMMARIES[name].build(base), partition_by=SUMMARIES[name].partition_by)
    if set(todo) == set(SUMMARIES):
        mark_summarised(store, loads)
    return store.row_counts(chosen)


def refresh_summaries(store: IncidentStore, just_published: bool = False) -> DataFrame:
    """Bring every summary up to date with what was merged since the last time.

    The count tables add and subtract what the merged loads changed.  Extracts
    partitioned by year rewrite only the years that can have changed, reading
    only those years of the master; the others are rebuilt whole.  The merged
    loads are marked as done at the end, so a run after a stop covers them
    again.  ``just_published`` says that the master holds all stored loads, so
    that a first count needn't merge them again.  Returns (table_name, rows).
    """
    loads = stored_loads(store)
    years = years_to_refresh(store, loads)
    master = store.read(MASTER_TABLE, MASTER_COLUMNS)
    base = B.analysis_base(master)
    known = [y for y in years if y is not None]
    changed = F.col("year").isin(known) | (F.col("year").isNull() if None in years else F.lit(False))
    update_counts(store, master if just_published else None)
    for name, spec in SUMMARIES.items():
        if name in COUNT_TABLES:
            continue
        filled = store.exists(name) and not store.read(name).isEmpty()
        if filled and not years:
            continue
        if filled and spec.by_year:
            store.replace_partitions(name, spec.build(base.where(changed)), "year", years)
        else:
            store.write(name, spec.build(base), partition_by=spec.partition_by)
    mark_summarised(store, loads)
    return store.row_counts(list(SUMMARIES))


def create_tables(store: IncidentStore) -> list[str]:
    """Create the namespace, the master and every summary table, typed, if absent.

    Schemas come from the operators themselves (applied to an empty
    master), so they cannot drift from what a refresh writes.  Existing
    tables and their rows are left alone.  Returns the table names.
    """
    store.create_namespace()
    store.create_table(MASTER_TABLE, MASTER_SCHEMA, ["year"])
    empty = B.analysis_base(store.spark.createDataFrame([], MASTER_SCHEMA))
    for name, spec in SUMMARIES.items():
        store.create_table(name, spec.build(empty).schema, spec.partition_by)
    return [MASTER_TABLE, *SUMMARIES]
