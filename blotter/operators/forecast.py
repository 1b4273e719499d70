"""Monthly incident series and trend-plus-season forecasts, many series at once.

Both models are additive, ``y(t) = trend(t) + seasonal(t) + error``:

* ``linear`` fits an ordinary least-squares line on days since the series'
  first month end, and a seasonal offset per calendar month (the mean
  residual of that month).  It is expressed entirely as Spark aggregates
  and window functions, so it needs no Python at all.
* ``changepoint`` fits a piecewise-linear trend with hinges spread over the
  first 80% of history plus yearly Fourier terms, by ridge least squares in
  NumPy, one series per group of ``applyInPandas``.

A series is bounded by its number of months, not by incident rows, so a
window or group per series stays small however large the input grows.
Forecasts are in incidents per month, also when scored on daily dates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import incident_count
from blotter.operators.cleaning import MASTER_SQL

# z-value of a central 80% band of a normal distribution.
BAND_Z = 1.2816

# Months of history needed before a seasonal term is fitted.
MIN_SEASONAL_MONTHS = 24

SERIES_VALUE = "all"


def series_keys(series: DataFrame) -> list[str]:
    """The key columns of a series table: everything but ds and y."""
    return [c for c in series.columns if c not in ("ds", "y")]


def monthly_series(master: DataFrame, keys: Sequence[str] = (), counted: str | None = None) -> DataFrame:
    """Incident counts per calendar month, empty months filled with 0.

    One series per combination of ``keys`` (rows with a null key or time are
    skipped), running from its first to its last month with an incident;
    ``ds`` is the month's last day.  Without keys there is one series named
    ``'all'`` in a ``series`` column.

    Months are counted with a partial aggregation, then each series gathers
    its (month, count) pairs, which are at most one per calendar month, and
    lays them over a generated run of months.  Two shuffles, no join.
    ``counted`` names a column holding how many incidents each row stands for.
    """
    keys = list(keys)
    rows = master.where(F.col("occurrence_date").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if not keys:
        rows = rows.withColumn("series", F.lit(SERIES_VALUE))
        keys = ["series"]
    month = F.trunc(F.to_date("occurrence_date"), "month")
    counts = rows.groupBy(*keys, month.alias("month")).agg(incident_count(counted).alias("y"))
    per_series = counts.groupBy(*keys).agg(
        F.min("month").alias("lo"),
        F.max("month").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("month", "y"))).alias("by_month"),
    )
    months = per_series.select(
        *keys, "by_month", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.select(
        *keys,
        F.last_day("month").alias("ds"),
        F.coalesce(F.element_at("by_month", F.col("month")), F.lit(0)).cast("long").alias("y"),
    )


def monthly_series_by_area(master: DataFrame) -> DataFrame:
    """(level, area, ds, y): the monthly series of every ward and every community area.

    Each incident counts once in each level whose area it names; both levels
    share one scan and one aggregation.
    """
    levels = [F.struct(F.lit(level).alias("level"), F.col(level).alias("area")) for level in ("ward", "communityarea")]
    return monthly_series(master.select("occurrence_date", F.inline(F.array(*levels))), ["level", "area"])


def forecast_fit(series: DataFrame) -> DataFrame:
    """Fit a least-squares line plus a monthly season to every series.

    Returns twelve rows per series, ``(*keys, origin, intercept, slope,
    sigma, month, seasonal)``: origin is the first ds, the line is in days
    since origin (slope 0 and intercept y for a single point), seasonal is
    the mean residual of each calendar month when the series has at least
    24 months (else 0), and sigma the sample standard deviation of what the
    line and season leave (0 below two points).
    """
    keys = series_keys(series)
    w = Window.partitionBy(*keys)
    wm = Window.partitionBy(*keys, "month")
    s = series.withColumn("origin", F.min("ds").over(w)).withColumn("t", F.datediff("ds", "origin"))
    s = s.withColumns(
        {
            "n": F.count(F.lit(1)).over(w),
            "slope": F.coalesce(F.regr_slope("y", "t").over(w), F.lit(0.0)),
            "intercept": F.coalesce(F.regr_intercept("y", "t").over(w), F.avg("y").over(w)),
            "month": F.month("ds"),
        }
    )
    s = s.withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t")))
    s = s.withColumn(
        "seasonal", F.when(F.col("n") >= MIN_SEASONAL_MONTHS, F.avg("r").over(wm)).otherwise(F.lit(0.0))
    )
    s = s.withColumn("sigma", F.coalesce(F.stddev_samp(F.col("r") - F.col("seasonal")).over(w), F.lit(0.0)))
    per_series = s.groupBy(*keys).agg(
        F.min("origin").alias("origin"),
        F.max("intercept").alias("intercept"),
        F.max("slope").alias("slope"),
        F.max("sigma").alias("sigma"),
        F.array(*[F.max(F.when(F.col("month") == m, F.col("seasonal"))) for m in range(1, 13)]).alias("months"),
    )
    return per_series.select(
        *keys, "origin", "intercept", "slope", "sigma", F.posexplode("months").alias("pos", "seasonal")
    ).select(
        *keys,
        "origin",
        F.col("intercept").cast("double").alias("intercept"),
        F.col("slope").cast("double").alias("slope"),
        F.col("sigma").cast("double").alias("sigma"),
        (F.col("pos") + 1).cast("int").alias("month"),
        F.coalesce(F.col("seasonal"), F.lit(0.0)).cast("double").alias("seasonal"),
    )


def forecast_horizon(series: DataFrame, periods: int = 365, step: str = "day") -> DataFrame:
    """Every history date of each series plus ``periods`` further dates.

    ``step`` 'day' gives consecutive days after the last ds; 'month' gives
    the following month ends.
    """
    keys = series_keys(series)
    last = series.groupBy(*keys).agg(F.max("ds").alias("last"))
    if step == "day":
        ahead = F.sequence(F.date_add("last", 1), F.date_add("last", periods))
        future = last.select(*keys, F.explode(ahead).alias("ds"))
    elif step == "month":
        future = last.select(*keys, "last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("i")).select(
            *keys, F.last_day(F.add_months("last", F.col("i"))).alias("ds")
        )
    else:
        raise ValueError(f"step must be 'day' or 'month', not {step!r}")
    return series.select(*keys, "ds").unionByName(future)


def _scored(fit: DataFrame, horizon: DataFrame) -> DataFrame:
    keys = [c for c in horizon.columns if c != "ds"]
    dated = horizon.withColumn("month", F.month("ds").cast("int"))
    joined = dated.join(fit, on=keys + ["month"], how="inner")
    return joined.withColumn(
        "trend", F.col("intercept") + F.col("slope") * F.datediff("ds", "origin")
    ), keys


def forecast_predict(fit: DataFrame, horizon: DataFrame) -> DataFrame:
    """(keys, ds, yhat, yhat_lower, yhat_upper) for every horizon date.

    The fit table has twelve rows per series; the join is on series and
    calendar month, so each horizon row meets exactly one fit row.
    """
    scored, keys = _scored(fit, horizon)
    yhat = F.col("trend") + F.col("seasonal")
    band = F.lit(BAND_Z) * F.col("sigma")
    return scored.select(
        *keys, "ds", yhat.alias("yhat"), (yhat - band).alias("yhat_lower"), (yhat + band).alias("yhat_upper")
    )


def forecast_components(fit: DataFrame, horizon: DataFrame) -> DataFrame:
    """(keys, ds, trend, seasonal): the two parts that add up to yhat."""
    scored, keys = _scored(fit, horizon)
    return scored.select(*keys, "ds", "trend", "seasonal")


def forecast_table(fit: DataFrame, horizon: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """Forecast, band and components per horizon date, with the actual y where known."""
    scored, keys = _scored(fit, horizon)
    yhat = F.col("trend") + F.col("seasonal")
    band = F.lit(BAND_Z) * F.col("sigma")
    out = scored.select(
        *keys, "ds", yhat.alias("yhat"), (yhat - band).alias("yhat_lower"), (yhat + band).alias("yhat_upper"),
        "trend", "seasonal",
    )
    if series is not None:
        out = out.join(series.select(*keys, "ds", "y"), on=keys + ["ds"], how="left")
    return out


def forecast_by_key(master: DataFrame, keys: Sequence[str], periods: int = 12) -> DataFrame:
    """Fit and forecast one monthly series per key value, ``periods`` month ends ahead."""
    series = monthly_series(master, keys)
    return forecast_predict(forecast_fit(series), forecast_horizon(series, periods, "month"))


def forecast_by_type(master: DataFrame, periods: int = 12) -> DataFrame:
    """Every crime type's monthly series fitted and forecast twelve month ends ahead."""
    return forecast_by_key(master, ["crimetype"], periods)


def forecast_backtest(series: DataFrame, months: int = 12) -> DataFrame:
    """How well the linear model would have predicted each past year.

    Every 31 December with at least 24 months up to it and ``months`` after
    it in the series is a cutoff.  The model is fitted to the months up to
    the cutoff alone and scored on those after it: ``(*keys, cutoff, mae,
    rmse, naive_mae)``, the last one for repeating the year before.

    A month enters the history of every later cutoff, so rows grow with the
    square of the years in a series, whatever the incident count.
    """
    keys = series_keys(series)
    places = series.withColumns({
        "place": F.row_number().over(Window.partitionBy(*keys).orderBy("ds")),
        "months": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
        "year_before": F.lag("y", 12).over(Window.partitionBy(*keys).orderBy("ds")),
    })
    cutoffs = places.where(
        (F.month("ds") == 12) & (F.col("place") >= MIN_SEASONAL_MONTHS) & (F.col("months") - F.col("place") >= months)
    ).select(*keys, F.col("ds").alias("cutoff"), F.col("place").alias("last"))
    dated = places.join(cutoffs, keys)
    fit = forecast_fit(dated.where("place <= last").select(*keys, "cutoff", "ds", "y"))
    ahead = dated.where(F.col("place").between(F.col("last") + 1, F.col("last") + months))
    predicted = forecast_predict(fit, ahead.select(*keys, "cutoff", "ds"))
    error = F.col("y") - F.col("yhat")
    return ahead.join(predicted, [*keys, "cutoff", "ds"]).groupBy(*keys, "cutoff").agg(
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("y") - F.col("year_before"))).alias("naive_mae"),
    )


# Changepoint model -----------------------------------------------------------

N_HINGES = 25
HINGE_SPAN = 0.8
FOURIER_ORDER = 5
YEAR_DAYS = 365.25
RIDGE = 0.1


def _design(days: np.ndarray, t_scale: float, hinges: np.ndarray, seasonal: bool) -> np.ndarray:
    tt = days / t_scale
    cols = [np.ones_like(tt), tt]
    cols += [np.maximum(0.0, tt - h) for h in hinges]
    if seasonal:
        for k in range(1, FOURIER_ORDER + 1):
            angle = 2.0 * np.pi * k * days / YEAR_DAYS
            cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def fit_changepoint_arrays(days: np.ndarray, y: np.ndarray) -> dict:
    """Ridge fit of hinge trend plus yearly Fourier season to one series.

    Time is scaled to [0, 1] by the last day and y by its largest absolute
    value; the penalty applies to hinge and Fourier terms, not to the
    intercept or slope.  A single point gives a constant.
    """
    days = np.asarray(days, dtype=float)
    y = np.asarray(y, dtype=float)
    t_scale = float(days.max()) if len(days) and days.max() > 0 else 1.0
    y_scale = float(np.abs(y).max()) if len(y) and np.abs(y).max() > 0 else 1.0
    if len(days) < 2:
        return {"t_scale": t_scale, "y_scale": y_scale, "sigma": 0.0, "hinges": [],
                "coefficients": [float(y[0]) / y_scale if len(y) else 0.0, 0.0], "seasonal": False}
    span = HINGE_SPAN * (days.max() / t_scale)
    n_h = min(N_HINGES, max(len(days) - 2, 0))
    hinges = np.linspace(0.0, span, n_h + 2)[1:-1] if n_h > 0 else np.array([])
    seasonal = len(days) >= MIN_SEASONAL_MONTHS
    X = _design(days, t_scale, hinges, seasonal)
    ys = y / y_scale
    penalty = np.full(X.shape[1], RIDGE)
    penalty[:2] = 0.0
    coef = np.linalg.solve(X.T @ X + np.diag(penalty), X.T @ ys)
    resid = ys - X @ coef
    sigma = float(np.std(resid, ddof=1) * y_scale) if len(ys) > 1 else 0.0
    return {"t_scale": t_scale, "y_scale": y_scale, "sigma": sigma, "hinges": [float(h) for h in hinges],
            "coefficients": [float(c) for c in coef], "seasonal": seasonal}


def predict_changepoint_arrays(model: dict, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(trend, seasonal) in the series' units at ``days`` since origin."""
    days = np.asarray(days, dtype=float)
    hinges = np.asarray(model["hinges"], dtype=float)
    coef = np.asarray(model["coefficients"], dtype=float)
    X = _design(days, model["t_scale"], hinges, model["seasonal"])
    n_trend = 2 + len(hinges)
    trend = X[:, :n_trend] @ coef[:n_trend] * model["y_scale"]
    season = X[:, n_trend:] @ coef[n_trend:] * model["y_scale"] if X.shape[1] > n_trend else np.zeros(len(days))
    return trend, season


def _changepoint_schema(keys_schema: T.StructType) -> T.StructType:
    return T.StructType(
        list(keys_schema.fields)
        + [
            T.StructField("origin", T.DateType()),
            T.StructField("t_scale", T.DoubleType()),
            T.StructField("y_scale", T.DoubleType()),
            T.StructField("sigma", T.DoubleType()),
            T.StructField("hinges", T.ArrayType(T.DoubleType())),
            T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        ]
    )


def forecast_fit_changepoint(series: DataFrame) -> DataFrame:
    """One coefficient row per series for the changepoint model.

    ``(*keys, origin, t_scale, y_scale, sigma, hinges, coefficients)``;
    coefficients are intercept, slope, one per hinge, then sine and cosine
    pairs of the yearly Fourier terms (absent below 24 months).
    """
    keys = series_keys(series)
    schema = _changepoint_schema(T.StructType([series.schema[k] for k in keys]))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds = pd.to_datetime(pdf["ds"])
        origin = ds.iloc[0]
        days = (ds - origin).dt.days.to_numpy()
        m = fit_changepoint_arrays(days, pdf["y"].to_numpy())
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(origin=origin.date(), t_scale=m["t_scale"], y_scale=m["y_scale"], sigma=m["sigma"],
                   hinges=m["hinges"], coefficients=m["coefficients"])
        return pd.DataFrame([row], columns=schema.fieldNames())

    return series.groupBy(*keys).applyInPandas(fit, schema)


def forecast_predict_changepoint(series: DataFrame, periods: int = 365, step: str = "day") -> DataFrame:
    """(keys, ds, yhat, yhat_lower, yhat_upper, trend, seasonal) of the changepoint model.

    Each group fits its series and scores its own horizon, so history and
    forecast never leave the series' task.
    """
    keys = series_keys(series)
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(
        key_fields
        + [T.StructField(n, T.DateType() if n == "ds" else T.DoubleType())
           for n in ("ds", "yhat", "yhat_lower", "yhat_upper", "trend", "seasonal")]
    )

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds = pd.to_datetime(pdf["ds"])
        origin = ds.iloc[0]
        m = fit_changepoint_arrays((ds - origin).dt.days.to_numpy(), pdf["y"].to_numpy())
        last = ds.iloc[-1]
        if step == "day":
            future = pd.date_range(last + pd.Timedelta(days=1), periods=periods, freq="D")
        else:
            future = pd.date_range(last + pd.offsets.MonthEnd(1), periods=periods, freq="ME")
        dates = pd.DatetimeIndex(ds).append(future)
        trend, season = predict_changepoint_arrays(m, (dates - origin).days.to_numpy())
        yhat = trend + season
        out = pd.DataFrame({"ds": dates.date, "yhat": yhat, "yhat_lower": yhat - BAND_Z * m["sigma"],
                            "yhat_upper": yhat + BAND_Z * m["sigma"], "trend": trend, "seasonal": season})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[schema.fieldNames()]

    return series.groupBy(*keys).applyInPandas(score, schema)


def _series_sql(keys: Sequence[str] = ()) -> str:
    """DuckDB monthly series per key combination (one 'all' series without keys)."""
    if keys:
        k = ", ".join(keys)
        filt = " AND ".join(f"{c} IS NOT NULL" for c in keys)
        src = f"SELECT {k}, occurrence_date FROM ({MASTER_SQL}) AS master WHERE {filt}"
    else:
        k = "series"
        src = f"SELECT 'all' AS series, occurrence_date FROM ({MASTER_SQL}) AS master"
    return f"""
WITH m AS (SELECT {k}, CAST(date_trunc('month', occurrence_date) AS DATE) AS month, count(*) AS y
           FROM ({src}) AS src WHERE occurrence_date IS NOT NULL GROUP BY ALL),
b AS (SELECT {k}, min(month) AS lo, max(month) AS hi FROM m GROUP BY ALL),
spine AS (SELECT {k}, CAST(unnest(range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY,
          INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT {", ".join(f"spine.{c}" for c in k.split(", "))}, last_day(spine.month) AS ds,
  CAST(coalesce(m.y, 0) AS BIGINT) AS y
FROM spine LEFT JOIN m ON {" AND ".join(f"m.{c} = spine.{c}" for c in k.split(", "))} AND m.month = spine.month
"""


def _fit_sql(series_sql: str, keys: Sequence[str]) -> str:
    k = ", ".join(keys)

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{c} = {b}.{c}" for c in keys)

    return f"""
WITH s AS ({series_sql}),
st AS (SELECT {k}, min(ds) AS origin, count(*) AS n FROM s GROUP BY ALL),
p AS (SELECT s.*, st.origin, st.n, date_diff('day', st.origin, s.ds) AS t FROM s JOIN st USING ({k})),
l AS (SELECT {k}, CASE WHEN count(*) < 2 THEN 0 ELSE regr_slope(y, t) END AS slope,
      CASE WHEN count(*) < 2 THEN avg(y) ELSE regr_intercept(y, t) END AS intercept FROM p GROUP BY ALL),
r AS (SELECT {", ".join(f"p.{c}" for c in keys)}, p.n, month(p.ds) AS m, p.y - (l.intercept + l.slope * p.t) AS r
      FROM p JOIN l USING ({k})),
sm AS (SELECT {k}, m, CASE WHEN max(n) >= 24 THEN avg(r) ELSE 0 END AS seasonal FROM r GROUP BY ALL),
sg AS (SELECT {", ".join(f"r.{c}" for c in keys)}, coalesce(stddev_samp(r.r - sm.seasonal), 0) AS sigma
       FROM r JOIN sm ON {on("r", "sm")} AND r.m = sm.m GROUP BY ALL),
mm AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT {", ".join(f"st.{c}" for c in keys)}, st.origin, l.intercept, l.slope, sg.sigma, mm.month,
  coalesce(sm.seasonal, 0) AS seasonal
FROM st JOIN l USING ({k}) JOIN sg USING ({k}) JOIN mm ON TRUE
LEFT JOIN sm ON {on("sm", "st")} AND sm.m = mm.month
"""


def _horizon_sql(series_sql: str, keys: Sequence[str], periods: int = 365, step: str = "day") -> str:
    k = ", ".join(keys)
    ahead = (
        "CAST(last + CAST(i AS INTEGER) AS DATE)"
        if step == "day"
        else "last_day(CAST(last + to_months(CAST(i AS INTEGER)) AS DATE))"
    )
    return f"""
WITH s AS ({series_sql}),
last AS (SELECT {k}, max(ds) AS last FROM s GROUP BY ALL)
SELECT {k}, ds FROM s
UNION ALL SELECT {k}, {ahead} AS ds FROM last, range(1, {periods + 1}) AS r(i)
"""


def _predict_sql(series_sql: str, keys: Sequence[str], periods: int = 365, step: str = "day",
                 parts: bool = False) -> str:
    h = ", ".join(f"h.{c}" for c in keys)
    on = " AND ".join(f"f.{c} = h.{c}" for c in keys)
    scored = f"""
SELECT {h}, h.ds, f.intercept + f.slope * date_diff('day', f.origin, h.ds) AS trend, f.seasonal, f.sigma
FROM ({_horizon_sql(series_sql, keys, periods, step)}) AS h JOIN ({_fit_sql(series_sql, keys)}) AS f
  ON {on} AND f.month = month(h.ds)
"""
    k = ", ".join(keys)
    if parts:
        return f"SELECT {k}, ds, trend, seasonal FROM ({scored})"
    return f"""
SELECT {k}, ds, trend + seasonal AS yhat, trend + seasonal - {BAND_Z} * sigma AS yhat_lower,
  trend + seasonal + {BAND_Z} * sigma AS yhat_upper FROM ({scored})
"""


def _backtest_sql(key: str) -> str:
    dated = f"""
SELECT s.*, c.ds AS cutoff FROM ({_series_sql([key])}) AS s JOIN (
  SELECT {key}, ds FROM (SELECT {key}, ds, row_number() OVER (PARTITION BY {key} ORDER BY ds) AS place,
    count(*) OVER (PARTITION BY {key}) AS months FROM ({_series_sql([key])}))
  WHERE month(ds) = 12 AND place >= 24 AND months - place >= 12) AS c USING ({key})
"""
    history = f"SELECT {key}, cutoff, ds, y FROM ({dated}) WHERE ds <= cutoff"
    return f"""
WITH d AS ({dated}),
p AS (SELECT d.{key}, d.cutoff, d.y, f.intercept + f.slope * date_diff('day', f.origin, d.ds) + f.seasonal AS yhat, b.y AS before
      FROM d JOIN ({_fit_sql(history, [key, "cutoff"])}) AS f
        ON f.{key} = d.{key} AND f.cutoff = d.cutoff AND f.month = month(d.ds)
      JOIN d AS b ON b.{key} = d.{key} AND b.cutoff = d.cutoff AND b.ds = last_day(d.ds - INTERVAL 1 YEAR)
      WHERE d.ds > d.cutoff AND d.ds <= d.cutoff + INTERVAL 1 YEAR)
SELECT {key}, cutoff, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
  avg(abs(y - before)) AS naive_mae FROM p GROUP BY {key}, cutoff
"""


# DuckDB statements of the series and the linear model.
MONTHLY_SERIES_SQL = _series_sql()
MONTHLY_SERIES_BY_TYPE_DISTRICT_SQL = _series_sql(["crimetype", "district"])
MONTHLY_SERIES_BY_AREA_SQL = " UNION ALL ".join(
    f"SELECT '{level}' AS level, {level} AS area, ds, y FROM ({_series_sql([level])})" for level in ("ward", "communityarea"))
FORECAST_FIT_SQL = _fit_sql(MONTHLY_SERIES_SQL, ["series"])
FORECAST_HORIZON_SQL = _horizon_sql(MONTHLY_SERIES_SQL, ["series"])
FORECAST_PREDICT_SQL = _predict_sql(MONTHLY_SERIES_SQL, ["series"])
FORECAST_COMPONENTS_SQL = _predict_sql(MONTHLY_SERIES_SQL, ["series"], parts=True)
FORECAST_BY_TYPE_SQL = _predict_sql(_series_sql(["crimetype"]), ["crimetype"], 12, "month")
FORECAST_BACKTEST_SQL = _backtest_sql("crimetype")
