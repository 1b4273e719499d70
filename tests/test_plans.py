"""Physical plans have the shape the design relies on."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators import areas as AR
from blotter.operators import density as DN
from blotter.operators import forecast as FC
from blotter.operators import merge as MG
from blotter.plans import changes as PC
from blotter.plans import master as PM
from blotter.plans.versions import VERSIONS_TABLE
from blotter.sources.store import IncidentStore
from blotter.sources.tables import incident_reports, incident_updates

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_avoids_a_global_sort(spark, small_dir):
    p = plan(jobs.top_types(spark, small_dir))
    assert "TakeOrderedAndProject" in p


def test_code_audit_reads_one_column(spark, small_dir):
    p = plan(jobs.unknown_code_audit(spark, small_dir))
    assert "ReadSchema: struct<iucr:string>" in p


def test_stored_master_prunes_and_pushes_down(spark, small_dir):
    store = IncidentStore.default(spark, f"p_{uuid.uuid4().hex[:8]}")
    PM.build_master(store, incident_reports(spark, small_dir))
    q = store.read("master").where((F.col("year") == 2015) & (F.col("crimetype") == "theft")).select("id", "ward")
    p = plan(q)
    assert "PartitionFilters: [isnotnull(year" in p
    assert "PushedFilters: [IsNotNull(crimetype), EqualTo(crimetype,theft)]" in p
    assert "ReadSchema: struct<id:bigint,crimetype:string,ward:int>" in p


@pytest.mark.parametrize(
    "name",
    ["clean_incidents", "count_by_year_type", "area_arrest_report", "severity_pivot", "monthly_slice",
     "forecast_predict", "forecast_by_type", "upsert_incident_updates", "quarantine_rejected_rows",
     "validate_raw_export", "dimension_values", "wordcloud_report", "approx_distinct_blocks"],
)
def test_no_python_in_the_plan(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in p for node in PYTHON_NODES)


def test_changepoint_is_the_python_step(spark, small_dir):
    p = plan(FC.forecast_fit_changepoint(jobs.monthly_series(spark, small_dir)))
    assert "FlatMapGroupsInPandas" in p


def test_deduplication_combines_before_the_shuffle(spark, small_dir):
    p = plan(jobs.deduplicate(spark, small_dir))
    first = p[p.rindex("Exchange hashpartitioning(id"):]
    assert "WindowGroupLimit" in first and "Partial" in first


def test_severity_rules_use_no_regular_expressions(spark, small_dir):
    p = plan(jobs.classify_severity(spark, small_dir))
    assert "Contains(" in p or "contains(" in p
    assert p.count("RLIKE") <= 1


@pytest.mark.parametrize("name", ["clean_incidents", "upsert_incident_updates", "incident_version_history"])
def test_incidents_without_repeats_are_not_shuffled(spark, small_dir, name, monkeypatch):
    monkeypatch.setattr(jobs, "store_version_history", lambda store: MG.incident_version_history(
        store.history.read(VERSIONS_TABLE, MG.VERSION_COLUMNS)))
    p = plan(getattr(jobs, name)(spark, small_dir))
    alone = p[p.index("Union"):p.index("Window [")]
    assert "Exchange hashpartitioning(id#" not in alone and "BroadcastHashJoin" in alone


def test_merging_shuffles_only_the_incidents_it_compares(spark, small_dir, monkeypatch):
    store, written = IncidentStore.default(spark, f"p_{uuid.uuid4().hex[:8]}"), []
    PM.build_master(store, incident_reports(spark, small_dir))
    hint = type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, *args: written.append(plan(df)) or hint(df, *args))
    PM.merge_updates(store, incident_updates(spark, small_dir))
    # What is brought together by year comes from the feed or was compared; the export's other rows are left where they are.
    assert written and all("from_feed" in p and "= 1)" in p for p in written)


def test_summary_changes_read_few_versions(spark, small_dir, monkeypatch):
    stored, cut = [], PC.cut_lineage
    monkeypatch.setattr(PC, "cut_lineage", lambda df: stored.append((df.columns, plan(df))) or cut(df))
    jobs.summary_changes(spark, small_dir)
    touched = [p for columns, p in stored if "updatedon" in columns]
    assert touched and all("BroadcastHashJoin [word_id" in p for p in touched)


def test_near_repeats_add_up_pairs_without_sorting_them(spark, small_dir):
    assert "SortAggregate" not in plan(jobs.near_repeat_incidents(spark, small_dir))


def test_candidates_for_an_area_are_ranked_where_they_meet(spark, monkeypatch):
    ranked = []

    def stored(df):
        if "rank" in df.columns:
            ranked.append(plan(df))
        return df.localCheckpoint()

    monkeypatch.setattr(AR, "store_rows", stored)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = spark.range(400).selectExpr("id", "double(id % 20) * 100 AS x", "double(id div 20) * 100 AS y", "int(id % 7) AS area")
        spots = spark.range(50).selectExpr("double(id) * 31 AS x", "double(id) * 17 AS y")
        assert AR.nearest_rows(spots, known, 5).count() == 250
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ranked and not any("Exchange hashpartitioning(x" in p for p in ranked)


def test_crowded_spots_are_compared_with_few_rows(spark, monkeypatch):
    limits = []

    def stored(df):
        if "rank" in df.columns:
            limits.append([float(n) ** 0.5 for n in re.findall(r"<= (\d+\.\d+(?:E\d+)?)\)", plan(df))])
        return df.localCheckpoint()

    monkeypatch.setattr(AR, "store_rows", stored)
    # Made up: a row every 100 feet, six more at one place, and one far from all others.
    known = [(k, k % 50 * 100.0, k // 50 * 100.0, k % 7) for k in range(2500)]
    known += [(3000 + k, 220.0, 220.0, 7) for k in range(6)] + [(4000, 30_000.0, 30_000.0, 8)]
    spots = [(x * 431.0, x * 389.0) for x in range(11)] + [(220.0, 220.0), (29_000.0, 30_000.0)]
    found = AR.nearest_rows(spark.createDataFrame(spots, "x double, y double"),
                            spark.createDataFrame(known, "id long, x double, y double, area int"), 5)
    want = []
    for x, y in spots:
        nearest = sorted(((x - kx) ** 2 + (y - ky) ** 2, i, area) for i, kx, ky, area in known)[:5]
        want += [(x, y, rank, area, squared) for rank, (squared, _, area) in enumerate(nearest, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert 0 < max(limits[0]) < 600 and len(limits) > 1


def test_scattered_incidents_are_not_compared_for_hotspots(spark, monkeypatch):
    compared, near = [], DN._near
    monkeypatch.setattr(DN, "_near", lambda spots, *rest: compared.append(spots.count()) or near(spots, *rest))
    rows = spark.range(20).selectExpr("id", "2018 AS year", "'theft' AS crimetype", "double(id) * 5000 AS x", "0D AS y")
    assert DN.density_clusters(rows).where("core").isEmpty()
    assert compared[0] == 0


def test_hotspots_read_their_incidents_once(spark):
    # Made up: five incidents at one spot, two of them with the same id, one apart, and one without a type.
    rows = spark.range(8).selectExpr("if(id = 4, 3, id) AS id", "2018 AS year", "if(id = 7, NULL, 'theft') AS crimetype",
                                     "if(id = 6, 9000D, 0D) AS x", "0D AS y").where("id != 5")
    found = DN.density_clusters(rows)
    assert "Range" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [(i, 2018, 0, True) for i in (0, 1, 2, 3, 3)] + [(6, 2018, None, False)]
