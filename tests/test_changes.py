"""Count tables kept current by signed changes equal a full recount, whatever the order, repeats or stops."""

import pytest

from blotter.plans import changes
from blotter.plans.master import build_master, merge_updates
from blotter.plans.versions import add_feed, current_incidents
from blotter.operators.base import analysis_base
from blotter.sources.store import IncidentStore
from blotter.sources.tables import incident_reports, incident_updates


def stored(store):
    return {name: sorted(map(tuple, store.read(name, [*keys, "count"]).collect()), key=repr)
            for name, (keys, _) in changes.COUNT_TABLES.items()}


def recounted(store):
    counts = changes.count_all(analysis_base(current_incidents(store))).collect()
    return {name: sorted((tuple(r[k] for k in (*keys, "count")) for r in counts if r.table_name == name), key=repr)
            for name, (keys, _) in changes.COUNT_TABLES.items()}


def test_merges_in_parts_equal_a_recount(spark, odd_dir, tmp_path, monkeypatch):
    store = IncidentStore(spark, str(tmp_path / "tables"), "counted_in_parts")
    raw, feed = incident_reports(spark, odd_dir), incident_updates(spark, odd_dir)
    build_master(store, raw)
    assert changes.update_counts(store).where("before != 0").isEmpty()
    assert stored(store) == recounted(store)

    parts = [feed.where(f"pmod(coalesce(id, 0), 3) = {k}") for k in range(3)]
    add_feed(store, parts[0], "first")
    moved = changes.update_counts(store).collect()
    assert moved and all(r.before != r.after for r in moved)
    assert stored(store) == recounted(store)

    # A stop after some tables are written: the record is still the old one.
    add_feed(store, parts[1], "second")
    write = IncidentStore.write

    def stop(self, name, *args, **kwargs):
        if name == "hourly_crime":
            raise InterruptedError
        write(self, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncidentStore, "write", stop)
        changes.update_counts(store)
    add_feed(store, parts[2], "third")
    changes.update_counts(store)
    assert stored(store) == recounted(store)

    add_feed(store, feed, "all again")
    assert changes.update_counts(store).isEmpty()
    build_master(store, raw)
    changes.update_counts(store)
    assert stored(store) == recounted(store)


def test_first_refresh_counts_the_published_master(spark, odd_dir, tmp_path, monkeypatch):
    store = IncidentStore(spark, str(tmp_path / "tables"), "counted_once_merged")
    build_master(store, incident_reports(spark, odd_dir))
    with monkeypatch.context() as patch:
        patch.setattr(changes, "_merged", lambda *_: pytest.fail("versions were merged again"))
        merge_updates(store, incident_updates(spark, odd_dir), refresh=True)
    assert stored(store) == recounted(store)
