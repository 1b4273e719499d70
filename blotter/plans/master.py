"""Building the stored master table and merging the update feed into it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from blotter.operators.cleaning import clean_versions, quarantine_rejected_rows
from blotter.operators.quality import enforce_thresholds, validate_raw_export
from blotter.plans.summaries import refresh_summaries
from blotter.plans.versions import VERSIONS_TABLE, add_feed, current_incidents, start_versions
from blotter.schema import MASTER_COLUMNS
from blotter.sources.store import MASTER_TABLE, IncidentStore

QUARANTINE_TABLE = "master_rejects"


def build_master(
    store: IncidentStore,
    raw: DataFrame,
    drop_first: bool = False,
    truncate_first: bool = False,
    keep_rejects: bool = False,
    limits: Mapping[str, float] | None = None,
    fail_on_limits: bool = True,
) -> DataFrame:
    """Clean ``raw`` and store it as the master, partitioned by year.

    The cleaned rows are stored once with their update times, as the versions
    that later merges compare, and the master is copied from them.  Reruns
    and restarts leave exactly one copy.  ``drop_first`` or
    ``truncate_first`` empty the table before the write.  ``keep_rejects``
    also stores every dropped raw row with its reason.
    ``limits`` gates the load on the export checks (see
    :func:`blotter.operators.quality.enforce_thresholds`): over a limit the
    load fails before anything is written, or only warns when
    ``fail_on_limits`` is false.  Returns the stored table read back by
    column name.
    """
    if limits:
        enforce_thresholds(validate_raw_export(raw), limits, fail=fail_on_limits)
    store.create_namespace()
    if drop_first:
        store.drop(MASTER_TABLE)
    elif truncate_first and store.exists(MASTER_TABLE):
        store.truncate(MASTER_TABLE)
    start_versions(store, clean_versions(raw))
    store.write(MASTER_TABLE, store.history.read(VERSIONS_TABLE, MASTER_COLUMNS), partition_by=["year"], gathered=True)
    if keep_rejects:
        store_rejects(store, raw)
    return store.read(MASTER_TABLE, MASTER_COLUMNS)


def store_rejects(store: IncidentStore, raw: DataFrame) -> DataFrame:
    """Store every raw row that cleaning drops, with the reason; returns the stored rows."""
    rejects = quarantine_rejected_rows(raw)
    store.history.write(QUARANTINE_TABLE, rejects)
    return store.history.read(QUARANTINE_TABLE, rejects.columns)


def publish_master(store: IncidentStore) -> None:
    """Bring the stored master up to date with all stored versions.

    The new rows are complete before old ones go, year by year.  The master
    itself is never read for it, so after a stop it only takes another run.
    """
    store.replace_partitions(MASTER_TABLE, current_incidents(store, by_year=True).select(*MASTER_COLUMNS), "year", gathered=True)


def merge_updates(store: IncidentStore, feed: DataFrame, refresh: bool = False, load: str | None = None) -> DataFrame:
    """Merge an update feed into the stored master by id.

    Feed rows failing the null checks go to a table of rejects.  Applying the
    same feed again changes nothing; naming the ``load`` also keeps its rows
    from being stored twice.  With ``refresh``, the summary tables are brought
    up to date too.  Returns the master with ``updatedon``.
    """
    add_feed(store, feed, load)
    publish_master(store)
    if refresh:
        refresh_summaries(store, just_published=True)
    return current_incidents(store)
