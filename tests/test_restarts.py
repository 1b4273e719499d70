"""Merges, refreshes and replays that are stopped part way end like one clean run."""

import uuid

import pytest
from pyspark.sql import functions as F

from blotter.operators import cleaning as C
from blotter.operators import merge as MG
from blotter.plans import master as PM
from blotter.plans import summaries as PS
from blotter.schema import FEED_COLUMNS, FEED_SCHEMA, MASTER_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from blotter.sources.store import IncidentStore
from blotter.sources.tables import incident_reports, incident_updates


def fresh_store(spark):
    return IncidentStore.default(spark, f"r_{uuid.uuid4().hex[:10]}")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up(spark, schema, columns, *records):
    """Made-up raw rows: (id, casenumber, month of update), else alike."""
    fixed = {"location_description": "STREET", "date1": "05/01/2015 01:00:00 PM", "year": 2015, "crimetype": "THEFT"}
    full = [{**dict.fromkeys(columns), **fixed, "id": i, "casenumber": c, "updatedon": f"{m:02d}/01/2019 01:00:00 PM"}
            for i, c, m in records]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in full], schema)


def cases(df):
    return {r["id"]: r["casenumber"] for r in df.collect()}


def test_replay_remembers_versions_that_lost_their_case_number(spark):
    store = fresh_store(spark)
    PM.build_master(store, made_up(spark, RAW_SCHEMA, RAW_COLUMNS, (7, "E", 4)))
    feed = made_up(spark, FEED_SCHEMA, FEED_COLUMNS, (7, "F", 3), (6, "E", 2))
    assert cases(PM.merge_updates(store, feed)) == {6: "E"}
    assert cases(PM.merge_updates(store, feed)) == {6: "E"}
    assert cases(store.read("master")) == {6: "E"}


def test_case_numbers_that_differ_in_padding_are_one_after_a_merge(spark):
    store = fresh_store(spark)
    PM.build_master(store, made_up(spark, RAW_SCHEMA, RAW_COLUMNS, (1, "A", 1), (2, "A ", 1)))
    assert cases(PM.merge_updates(store, made_up(spark, FEED_SCHEMA, FEED_COLUMNS, (3, "B", 1)))) == {1: "A", 3: "B"}


def test_emptying_all_tables_keeps_what_merges_need(spark, odd_dir):
    store = fresh_store(spark)
    raw, feed = incident_reports(spark, odd_dir), incident_updates(spark, odd_dir)
    PM.build_master(store, raw)
    store.truncate("all")
    want = rows(MG.upsert_incident_updates(C.clean_versions(raw), feed).select(*MASTER_COLUMNS))
    PM.merge_updates(store, feed)
    assert rows(store.read("master", MASTER_COLUMNS)) == want


def test_rebuilding_the_master_forgets_earlier_feeds(spark):
    store = fresh_store(spark)
    raw = made_up(spark, RAW_SCHEMA, RAW_COLUMNS, (1, "A", 1))
    PM.build_master(store, raw)
    PM.merge_updates(store, made_up(spark, FEED_SCHEMA, FEED_COLUMNS, (2, "B", 1)))
    PM.build_master(store, raw)
    assert cases(PM.merge_updates(store, made_up(spark, FEED_SCHEMA, FEED_COLUMNS, (3, "C", 1)))) == {1: "A", 3: "C"}


def test_years_left_without_rows_are_emptied(spark):
    store = fresh_store(spark)
    raw = made_up(spark, RAW_SCHEMA, RAW_COLUMNS, (1, "A", 1), (2, "B", 1), (3, "C", 1))
    year = F.when(F.col("id") == 1, 2014).when(F.col("id") == 2, F.lit(None)).otherwise(2015)
    PM.build_master(store, raw.withColumn("year", year))
    PM.merge_updates(store, made_up(spark, FEED_SCHEMA, FEED_COLUMNS, (1, "A", 2), (2, "B", 2)))
    assert [r["year"] for r in store.read("master").collect()] == [2015] * 3


def test_stop_between_merge_and_refresh(spark, odd_dir):
    raw, feed = incident_reports(spark, odd_dir), incident_updates(spark, odd_dir)
    store = fresh_store(spark)
    PM.build_master(store, raw)
    PS.build_summaries(store)
    PM.merge_updates(store, feed, load="march")  # stopped here, before the refresh
    PM.merge_updates(store, feed, refresh=True, load="march")
    refreshed = {name: rows(store.read(name)) for name in PS.SUMMARIES}
    PS.build_summaries(store)
    for name in PS.SUMMARIES:
        assert refreshed[name] == rows(store.read(name)), name


def test_few_files_per_year(spark, medium_dir):
    store = fresh_store(spark)
    PM.build_master(store, incident_reports(spark, medium_dir).repartition(40))
    files = store.read("master").select("year", "_metadata.file_name").distinct().groupBy("year").count()
    assert files.agg(F.max("count")).first()[0] <= 2
    PM.merge_updates(store, incident_updates(spark, medium_dir).repartition(40))
    files = store.read("master").select("year", "_metadata.file_name").distinct().groupBy("year").count()
    assert files.agg(F.max("count")).first()[0] <= 4
