"""Every table of a report equals the operator it stands for, run over all incidents."""

from blotter import jobs
from blotter.operators import base as B
from blotter.operators import forecast as FC
from blotter.operators import outcomes as O
from blotter.operators import ranking as R
from blotter.operators import severity as S
from blotter.plans import reports as RP


def in_order(df):
    return [tuple(r) for r in df.collect()]


def test_side_tables(spark, odd_dir):
    base, master = jobs.base(spark, odd_dir).cache(), jobs.master(spark, odd_dir).cache()
    severity = RP.severity_report(base)
    incidents = B.severity_input(base)
    assert in_order(severity.counts) == in_order(S.severity_counts(S.classify_severity(incidents))) != []
    assert in_order(severity.breakdown) == in_order(S.description_breakdown(incidents)) != []
    arrests = RP.arrest_history_report(master)
    assert in_order(arrests.overall) == in_order(O.arrest_share(master)) != []
    assert in_order(arrests.rate) == in_order(O.arrest_rate_by_year(master)) != []
    forecast = RP.forecast_report(master)
    series = FC.monthly_series(master)
    assert in_order(forecast.top_types) == in_order(R.top_types(master)) != []
    assert in_order(forecast.top_locations) == in_order(R.top_locations(master)) != []
    assert sorted(in_order(forecast.series)) == sorted(in_order(series)) != []
    predicted = FC.forecast_predict(FC.forecast_fit(series), FC.forecast_horizon(series))
    want = {r["ds"]: round(r["yhat"], 6) for r in predicted.collect()}
    assert {r["ds"]: round(r["yhat"], 6) for r in forecast.table.collect()} == want


def test_created_tables_have_the_types_of_what_fills_them(spark, small_dir):
    got = jobs.create_tables(spark, small_dir).collect()
    master = {r["column_name"]: r["data_type"] for r in got if r["table_name"] == "master"}
    assert master == dict(jobs.master(spark, small_dir).dtypes)
    assert len({r["table_name"] for r in got}) == 12
    assert {r["rows"] for r in got if r["table_name"] != "master"} == {0}
    assert {r["rows"] for r in got if r["table_name"] == "master"} == {jobs.master(spark, small_dir).count()}
