"""Months in which the level of a monthly series changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs closer than this, for their size, count as equal.
_ROUNDING = 1e-10


def best_cuts(counts: np.ndarray, shortest: int = 12) -> list[int]:
    """Where to cut a series of counts into runs of steady level.

    A run of L months with S incidents costs -S ln(S / L), and each cut costs
    ln(n) for the n months of the series; the cuts returned cost least over all
    numbers and places of cuts.  Of equally good ones fewer cuts win, then
    earlier ones.

    Runs are settled from the end.  Where ending a run at some month costs more
    than the best answer from the present month on does, even without the cut,
    it is better cut here as well.  So that month is dropped, as soon as the run
    before the present month is long enough.
    """
    n = len(counts)
    if n < 2 * shortest:
        return []
    sums = np.r_[0, np.cumsum(counts)].astype(np.float64)
    rounding = _ROUNDING * (1 + sums[-1] * np.log(2 + sums[-1]))
    penalty = np.log(n)
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[n] = -penalty
    ends, dropped_at = np.array([n]), np.full(n + 1, -1)
    for start in range(n - shortest, -1, -1):
        if start + shortest < n and np.isfinite(cost[start + shortest]):
            ends = np.r_[start + shortest, ends]
        ends = ends[start > dropped_at[ends]]
        incidents, length = sums[ends] - sums[start], ends - start
        run = -incidents * np.log(np.where(incidents > 0, incidents, 1) / length)
        total = run + cost[ends] + penalty
        least = total.min()
        equal = np.flatnonzero(total <= least + rounding)
        number = cuts[ends[equal]] + (ends[equal] < n)
        chosen = ends[equal[number == number.min()][0]]
        cost[start], cuts[start], following[start] = least, number.min(), chosen
        worse = ends[run + cost[ends] > least + rounding]
        dropped_at[worse] = np.maximum(dropped_at[worse], start - shortest)
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def level_shifts(series: DataFrame, shortest: int = 12) -> DataFrame:
    """Lasting changes of level in monthly series: (crimetype, district, month, before, after).

    ``series`` is a table of monthly counts (``ds`` the month's last day,
    ``y``) by crime type and district, empty months included.  ``month`` is
    the first day of the first month on the new level; ``before`` and
    ``after`` are the mean monthly counts of the runs that it parts, each of at
    least ``shortest`` months.  Tasks work on one series at a time, a row for
    each month however many incidents there are.
    """
    def shifts(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("ds")
        counts = months["y"].to_numpy()
        cuts = best_cuts(counts, shortest)
        means = [float(run.mean()) for run in np.split(counts, cuts)]
        first = months.iloc[0]
        return pd.DataFrame({"crimetype": first["crimetype"], "district": first["district"],
                             "month": pd.Series([months["ds"].iloc[c].replace(day=1) for c in cuts], dtype=object), "before": means[:-1], "after": means[1:]})

    return series.select("crimetype", "district", "ds", F.col("y").cast("double")).groupBy("crimetype", "district").applyInPandas(
        shifts, "crimetype string, district int, month date, before double, after double")
