"""Stored versions of every incident, from which the master is published.

Each load (an export, a feed delivery, a micro-batch of a stream) adds its
cleaned rows as one partition and changes no other.  The master is derived
from all of them, so a load that is repeated, or stopped at any point and
run again, ends with the same master.  The tables here live in the history
namespace beside the incident tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.cleaning import rows_with
from blotter.operators.merge import (
    VERSION_COLUMNS,
    clean_feed,
    incident_version_history,
    merged_versions,
    rejected_feed,
)
from blotter.session import cut_lineage
from blotter.sources.store import MASTER_TABLE, IncidentStore

VERSIONS_TABLE = "versions"
DATED_VERSIONS_TABLE = "dated_versions"
FEED_REJECTS_TABLE = "feed_rejects"
SUMMARISED_TABLE = "summarised_loads"


class MissingVersions(LookupError):
    """A stored master without versions, left by a build that did not finish."""


def new_load(kind: str) -> str:
    """A load name not used before."""
    return f"{kind}-{uuid.uuid4().hex}"


def start_versions(store: IncidentStore, cleaned: DataFrame) -> None:
    """Begin anew with the cleaned rows of an export, dropping all earlier loads.

    Each year's rows are stored together, so that the master can be written
    from them without another shuffle.
    """
    rows = cleaned.hint("rebalance", "year").withColumns({"received_at": F.lit(None).cast("timestamp_ntz"), "from_feed": F.lit(0),
                                "load": F.lit(new_load("export"))})
    store.history.write(VERSIONS_TABLE, rows, partition_by=["load"])


def add_feed(store: IncidentStore, feed: DataFrame, load: str | None = None) -> None:
    """Add feed rows as one load, and those failing the null checks to the rejects.

    A load of a name used before replaces what it wrote then.
    """
    versions = store.history.read(VERSIONS_TABLE)
    if versions.isEmpty() and not store.read(MASTER_TABLE).isEmpty():
        raise MissingVersions("the last build of the master stopped part way; build it again")
    name = F.lit(load or new_load("feed"))
    store.history.write(FEED_REJECTS_TABLE, rejected_feed(feed).withColumn("load", name), partition_by=["load"],
                        only_partitions_written=True)
    store.history.write(VERSIONS_TABLE, clean_feed(feed).withColumns({"from_feed": F.lit(1), "load": name}),
                        partition_by=["load"], only_partitions_written=True)


def current_incidents(store: IncidentStore, by_year: bool = False) -> DataFrame:
    """The master with ``updatedon``: the latest version per id, then one row per case number.

    With ``by_year``, each year's rows are in few tasks, ready to be written.
    """
    return merged_versions(store.history.read(VERSIONS_TABLE, VERSION_COLUMNS), "year" if by_year else None)


def store_version_history(store: IncidentStore) -> DataFrame:
    """Store every version with its span of validity as a table, and return it."""
    history = incident_version_history(store.history.read(VERSIONS_TABLE, VERSION_COLUMNS))
    store.history.write(DATED_VERSIONS_TABLE, history)
    return store.history.read(DATED_VERSIONS_TABLE, history.columns)


def stored_loads(store: IncidentStore) -> DataFrame:
    """Names of the loads stored now, fixed at the time of the call."""
    return cut_lineage(store.history.read(VERSIONS_TABLE).select("load").distinct())


def years_to_refresh(store: IncidentStore, loads: DataFrame) -> list[int | None]:
    """Years whose master rows may have changed since the summaries were last brought up to date.

    An added version can change the rows of its own id, and of other ids that
    meet it in a case number.  So these are the years of all versions with a
    case number that any version of an added id has.  They follow from stored
    loads alone, so a stop between merge and refresh loses none.  Of ``loads``,
    all that are stored, only the added ones are read for their ids.
    """
    versions = store.history.read(VERSIONS_TABLE)
    if store.history.exists(SUMMARISED_TABLE):
        loads = loads.join(store.history.read(SUMMARISED_TABLE), "load", "left_anti")
    added = versions.where(F.col("load").isin([r["load"] for r in loads.collect()]))
    cases = cut_lineage(rows_with(versions.select("id", "casenumber"), "id", added.select("id").distinct()).select("casenumber").distinct())
    years = rows_with(versions.select("casenumber", "year"), "casenumber", cases).select("year").distinct()
    return sorted((r["year"] for r in years.collect()), key=lambda y: (y is None, y or 0))


def mark_summarised(store: IncidentStore, loads: DataFrame) -> None:
    """Record that the summaries hold everything the given loads brought."""
    store.history.write(SUMMARISED_TABLE, loads)
