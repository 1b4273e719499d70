"""Stored tables: round trips, key checks, names, truncation, drops and refreshes."""

import uuid

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators import cleaning as C
from blotter.operators import counts as K
from blotter.plans import master as PM
from blotter.plans import summaries as PS
from blotter.schema import MASTER_COLUMNS, MASTER_SCHEMA
from blotter.sources.store import DuplicateKey, IncidentStore, InvalidTableName, UnknownTable
from blotter.sources.tables import incident_reports, incident_updates


def fresh_store(spark):
    return IncidentStore.default(spark, f"t_{uuid.uuid4().hex[:10]}")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_master_round_trip_keeps_types_and_rows(spark, odd_dir):
    store = fresh_store(spark)
    raw = incident_reports(spark, odd_dir)
    stored = PM.build_master(store, raw)
    assert stored.schema == MASTER_SCHEMA
    expected = rows(C.clean_incidents(raw))
    assert rows(stored) == expected
    PM.build_master(store, raw)
    assert rows(store.read("master", MASTER_COLUMNS)) == expected


def test_key_check_rejects_repeats_and_writes_nothing(spark):
    store = fresh_store(spark)
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(DuplicateKey):
        store.write("dups", df, key=["k"])
    assert not store.exists("dups")
    ok = spark.createDataFrame([(1, "a"), (None, "b"), (2, None)], "k int, v string")
    store.write("keyed", ok, key=["k"])
    store.write("keyed", ok, key=["k"])
    assert store.read("keyed").count() == 3


@pytest.mark.parametrize("name", ["Bad", "x;drop", "a b", "", "1abc", "t`x"])
def test_invalid_names_rejected(spark, name):
    store = fresh_store(spark)
    with pytest.raises(InvalidTableName):
        store.write(name, spark.range(1))


def test_unknown_table_is_an_error(spark):
    store = fresh_store(spark)
    store.create_namespace()
    with pytest.raises(UnknownTable):
        store.read("nothing_here")
    with pytest.raises(UnknownTable):
        store.truncate("nothing_here")
    store.drop("nothing_here")


def test_summaries_truncate_and_drop(spark, small_dir):
    store = fresh_store(spark)
    PM.build_master(store, incident_reports(spark, small_dir))
    first = rows(PS.build_summaries(store))
    assert rows(PS.build_summaries(store)) == first
    assert len(first) == 11
    base = jobs.base(spark, small_dir)
    assert dict(first)["crimetype"] == K.count_by_type(base).count()
    n_master = store.read("master").count()
    store.truncate("none")
    store.truncate("crimetype")
    counts = dict(rows(store.row_counts()))
    assert counts["crimetype"] == 0 and counts["location_crime"] > 0
    store.truncate("all")
    counts = dict(rows(store.row_counts()))
    assert counts.pop("master") == n_master and set(counts.values()) == {0}
    assert store.read("crimetype").columns == ["crimetype", "count"]
    store.drop("none")
    assert len(store.tables()) == 12
    store.drop("all")
    assert store.tables() == ["master"]


def test_refresh_after_merge_equals_full_rebuild(spark, odd_dir):
    raw, feed = incident_reports(spark, odd_dir), incident_updates(spark, odd_dir)
    store = fresh_store(spark)
    PM.build_master(store, raw)
    PS.build_summaries(store)
    PM.merge_updates(store, feed, refresh=True)
    again = PM.merge_updates(store, feed)
    full = fresh_store(spark)
    PM.build_master(full, raw)
    merged = PM.merge_updates(full, feed)
    assert rows(again) == rows(merged)
    PS.build_summaries(full)
    for name in PS.SUMMARIES:
        assert rows(store.read(name)) == rows(full.read(name)), name


def test_geolocation_year_slice_prunes_partitions(spark, small_dir):
    store = fresh_store(spark)
    PM.build_master(store, incident_reports(spark, small_dir))
    PS.build_summaries(store, ["geolocation"])
    plan = store.read("geolocation").where(F.col("year") == 2015)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2015)" in plan


def test_create_tables_is_typed_and_idempotent(spark, small_dir):
    store = fresh_store(spark)
    names = PS.create_tables(store)
    assert sorted(names) == store.tables()
    assert all(r["rows"] == 0 for r in store.row_counts().collect())
    assert store.read("ward_arrest").schema.simpleString() == "struct<ward:int,arrest:boolean,count:bigint>"
    PM.build_master(store, incident_reports(spark, small_dir))
    PS.create_tables(store)
    assert store.read("master").count() == C.clean_incidents(incident_reports(spark, small_dir)).count()


def test_load_gated_by_export_checks(spark, odd_dir):
    from blotter.operators.quality import ExportRejected

    store = fresh_store(spark)
    raw = incident_reports(spark, odd_dir)
    with pytest.raises(ExportRejected):
        PM.build_master(store, raw, limits={"null_id": 0, "exact_repeats": 0.5})
    assert not store.exists("master")
    PM.build_master(store, raw, limits={"null_id": 0}, fail_on_limits=False)
    assert store.read("master").count() > 0
    PM.build_master(store, raw, limits={"rows": 10**9, "missing_position": 0.5})


def test_unknown_check_is_an_error(spark, odd_dir):
    with pytest.raises(ValueError, match="null_idd"):
        PM.build_master(fresh_store(spark), incident_reports(spark, odd_dir), limits={"null_idd": 0})
