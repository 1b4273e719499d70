"""Forecasts recover planted trends and seasons; parts add up."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.operators import forecast as FC


def series_frame(spark, name, months, fn):
    start = pd.Timestamp("2001-01-31")
    dates = [(start + pd.offsets.MonthEnd(i)).date() for i in range(months)]
    rows = [(name, d, float(fn((pd.Timestamp(d) - start).days))) for d in dates]
    return spark.createDataFrame(rows, "series string, ds date, y double")


PLANTED = {
    "flat": (36, lambda d: 100.0),
    "line": (60, lambda d: 50 + 0.1 * d),
    "seasonal": (216, lambda d: 1000 + 200 * math.sin(2 * math.pi * d / 365.25)),
    "kink": (216, lambda d: 3000 - 0.3 * d + 0.3 * max(0, d - 4000)),
    "single": (1, lambda d: 7.0),
}


@pytest.fixture(scope="module")
def planted(spark):
    frames = [series_frame(spark, n, m, f) for n, (m, f) in PLANTED.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.cache()


def test_flat_and_single_are_constant(spark, planted):
    fit = FC.forecast_fit(planted.where(F.col("series").isin("flat", "single")))
    pred = FC.forecast_predict(fit, FC.forecast_horizon(planted.where(F.col("series").isin("flat", "single"))))
    for r in pred.collect():
        want = 100.0 if r["series"] == "flat" else 7.0
        assert r["yhat"] == pytest.approx(want)
        assert r["yhat_upper"] - r["yhat_lower"] == pytest.approx(0.0, abs=1e-9)


def test_line_slope_recovered(planted):
    fit = FC.forecast_fit(planted.where(F.col("series") == "line")).first()
    assert fit["slope"] == pytest.approx(0.1, rel=1e-9)
    assert fit["intercept"] == pytest.approx(50.0, rel=1e-9)


def test_trend_plus_seasonal_is_yhat(planted):
    fit = FC.forecast_fit(planted)
    horizon = FC.forecast_horizon(planted, periods=30)
    pred = FC.forecast_predict(fit, horizon)
    parts = FC.forecast_components(fit, horizon)
    joined = pred.join(parts, ["series", "ds"])
    bad = joined.where(F.abs(F.col("yhat") - F.col("trend") - F.col("seasonal")) > 1e-6)
    assert bad.count() == 0
    assert joined.count() == horizon.count()


def test_horizon_steps(planted):
    line = planted.where(F.col("series") == "line")
    daily = FC.forecast_horizon(line, periods=365)
    assert daily.count() == 60 + 365
    assert daily.count() == daily.distinct().count()
    monthly = FC.forecast_horizon(line, periods=12, step="month").orderBy("ds").collect()
    assert monthly[-1]["ds"] == dt.date(2006, 12, 31)


def test_seasonal_amplitude(planted):
    fit = FC.forecast_fit(planted.where(F.col("series") == "seasonal")).collect()
    amplitude = (max(r["seasonal"] for r in fit) - min(r["seasonal"] for r in fit)) / 2
    assert amplitude == pytest.approx(200, rel=0.1)


def _holdout_mae(spark, planted, name, method):
    data = planted.where(F.col("series") == name).orderBy("ds").toPandas()
    train, test = data.iloc[:-12], data.iloc[-12:]
    tr = spark.createDataFrame(train)
    if method == "linear":
        pred = FC.forecast_predict(FC.forecast_fit(tr), FC.forecast_horizon(tr, 12, "month")).toPandas()
    else:
        pred = FC.forecast_predict_changepoint(tr, 12, "month").toPandas()
    merged = test.merge(pred, on=["series", "ds"])
    assert len(merged) == 12
    return float(np.mean(np.abs(merged["y"] - merged["yhat"])))


def test_changepoint_beats_linear_on_kink(spark, planted):
    assert _holdout_mae(spark, planted, "kink", "changepoint") < _holdout_mae(spark, planted, "kink", "linear")


def test_changepoint_recovers_line_and_flat(spark, planted):
    assert _holdout_mae(spark, planted, "line", "changepoint") < 1e-3
    assert _holdout_mae(spark, planted, "flat", "changepoint") < 1e-6


def test_changepoint_fit_table(planted):
    fit = FC.forecast_fit_changepoint(planted).collect()
    assert {r["series"] for r in fit} == set(PLANTED)
    seasonal = next(r for r in fit if r["series"] == "seasonal")
    assert len(seasonal["coefficients"]) == 2 + len(seasonal["hinges"]) + 10
    single = next(r for r in fit if r["series"] == "single")
    assert single["hinges"] == [] and single["sigma"] == 0.0


def test_backtest_of_a_line_and_of_a_jump_after_the_cutoff(spark):
    line = series_frame(spark, "line", 60, lambda d: 50 + 0.1 * d)
    jump = series_frame(spark, "jump", 48, lambda d: 10.0 if d < 1070 else 40.0)  # from January 2004
    short = series_frame(spark, "short", 35, lambda d: 1.0)
    got = {(r["series"], r["cutoff"].year): (r["mae"], r["rmse"], r["naive_mae"])
           for r in FC.forecast_backtest(line.unionByName(jump).unionByName(short)).collect()}
    assert set(got) == {("line", 2002), ("line", 2003), ("line", 2004), ("jump", 2002), ("jump", 2003)}
    assert got["line", 2002] == pytest.approx((0, 0, 36.5), abs=1e-6)
    assert got["jump", 2002] == pytest.approx((0, 0, 0), abs=1e-6)
    assert got["jump", 2003] == pytest.approx((30, 30, 30), abs=1e-6)
