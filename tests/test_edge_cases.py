"""Stated results on the hand-written edge rows."""

import datetime as dt

import pytest

from blotter.operators import base as B
from blotter.operators import cleaning as C
from blotter.operators import counts as K
from blotter.operators import forecast as FC
from blotter.operators import outcomes as O
from blotter.operators import severity as S
from tests.edge_rows import edge_raw


@pytest.fixture(scope="module")
def master(spark):
    return C.clean_incidents(edge_raw(spark)).cache()


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_master_keeps_pass_two_survivor(master):
    # (1, C2) loses the id pass first, so id 2 keeps C2.
    assert ids(master) == [1, 2, 8, 9, 10, 11, 12]


def test_base_drops_unreadable_time_only(master):
    assert ids(B.analysis_base(master)) == [1, 2, 8, 10, 11, 12]


def test_clock_fields(master):
    got = {r["id"]: (r["hour"], r["am_pm"]) for r in master.collect()}
    assert got[1] == (7, "PM")
    assert got[2] == (12, "AM")
    assert got[8] == (2, "AM")
    assert got[10] == (12, "PM")
    assert got[9] == (None, None)


def test_daylight_saving_gap_keeps_written_time(master):
    row = master.where("id = 8").first()
    assert row["occurrence_date"] == dt.datetime(2018, 3, 11, 2, 30)


def test_labels_are_cleaned(master):
    row = master.where("id = 10").first()
    assert row["crimetype"] == "motor_vehicle_theft"
    assert master.where("id = 8").first()["location_description"] == "school,_public,_building"


def test_geo_points(master):
    assert ids(B.geo_points(B.analysis_base(master))) == [1, 2, 10]


def test_ward_totals_with_no_arrests_and_null_outcome(master):
    base = B.analysis_base(master)
    got = {tuple(r) for r in O.ward_totals(K.ward_arrest_counts(base)).collect()}
    assert got == {(1, 2, 2), (2, 0, 1), (3, 1, 2)}


def test_severity_counts(master):
    classified = S.classify_severity(B.severity_input(B.analysis_base(master)))
    got = {tuple(r) for r in S.severity_counts(classified).collect()}
    assert got == {("assault", "moderate", 1), ("narcotics", "severe", 1), ("robbery", "severe", 1)}


def test_arrest_share_denominator(master):
    got = {r["arrest"]: (r["count"], r["percentage"]) for r in O.arrest_share(master).collect()}
    assert got[True][0] == 4 and got[False][0] == 2
    assert got[True][1] == pytest.approx(100 * 4 / 6)


def test_arrest_rate_reads_master(master):
    got = {r["year"]: r["percentage"] for r in O.arrest_rate_by_year(master).collect()}
    assert got == {2009: 100.0, 2018: 60.0}


def test_monthly_series_fills_empty_month(master):
    got = [(r["ds"], r["y"]) for r in FC.monthly_series(master).orderBy("ds").collect()]
    assert got == [
        (dt.date(2018, 1, 31), 2),
        (dt.date(2018, 2, 28), 0),
        (dt.date(2018, 3, 31), 2),
        (dt.date(2018, 4, 30), 2),
    ]


def test_quarantine_accounts_for_every_row(spark):
    raw = edge_raw(spark)
    rejected = {(r["id"], r["casenumber"], r["reason"]) for r in C.quarantine_rejected_rows(raw).collect()}
    assert rejected == {
        (None, "C5", "null_id"),
        (6, None, "null_casenumber"),
        (7, "C7", "null_location_description"),
        (1, "C2", "duplicate_id"),
        (3, "C1", "duplicate_casenumber"),
    }
    assert C.clean_incidents(raw).count() + len(rejected) == raw.count()


@pytest.mark.parametrize(
    "crimetype, description, label",
    [
        ("deceptive_practice", "aggravated", "moderate"),
        ("assault", "aggravated:_handgun", "severe"),
        ("assault", "agg_pro.emp:_other", "moderate"),
        ("battery", "aggr_battery", "severe"),
        ("battery", "aggravated:_blade", "severe"),
        ("other_offense", "harassment_by_telephone", "severe"),
        ("other_offense", "license_violation", "severe"),
        ("narcotics", "manu/del:cannabis", "severe"),
        ("narcotics", "criminal_drug_conspiracy", "severe"),
        ("narcotics", "poss:_cannabis", "moderate"),
        ("robbery", "unarmed", "severe"),
        ("robbery", "aggravated", "moderate"),
        ("robbery", None, "moderate"),
        ("theft", "simple", "moderate"),
    ],
)
def test_each_severity_rule(spark, crimetype, description, label):
    df = spark.createDataFrame([(1, crimetype, description)], "id long, crimetype string, description string")
    assert S.classify_severity(df).first()["severity"] == label
