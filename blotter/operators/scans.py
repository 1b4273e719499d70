"""Areas and spans of weeks with far more incidents than expected: a space-time scan."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 53
#: Scores closer than this, for their size, count as equal.
_ROUNDING = 1e-9


def _window_sums(counts: np.ndarray, side: int) -> np.ndarray:
    """Incidents in the square of ``side`` cells from each cell on, by week."""
    sums = np.zeros((counts.shape[0] + 1, counts.shape[1] + 1, counts.shape[2]), dtype=np.int64)
    sums[1:, 1:] = counts.cumsum(axis=0).cumsum(axis=1)
    return sums[side:, side:] - sums[:-side, side:] - sums[side:, :-side] + sums[:-side, :-side]


def scan(cells: np.ndarray, counts: np.ndarray, sides: int = 4, spans: int = 8, least: float = 10.0) -> list[tuple]:
    """The windows of one group whose counts stand out, none sharing a cell and week with another.

    ``cells`` holds the column, row and week of each count.  Returns (column,
    row, side, first week, weeks, observed, expected, score), the highest
    score first.
    """
    low = cells[:, :2].min(axis=0) - (sides - 1)  # squares may begin before the first cell
    high = cells[:, :2].max(axis=0) + sides
    grid = np.zeros((*(high - low), WEEKS), dtype=np.int64)
    np.add.at(grid, (cells[:, 0] - low[0], cells[:, 1] - low[1], cells[:, 2]), counts)
    total = grid.sum()
    by_week = np.r_[0, grid.sum(axis=(0, 1)).cumsum()]
    found = []
    for side in range(1, sides + 1):
        square = _window_sums(grid, side)
        in_square = square.sum(axis=2)
        running = np.concatenate([np.zeros((*square.shape[:2], 1), dtype=np.int64), square.cumsum(axis=2)], axis=2)
        for weeks in range(1, spans + 1):
            observed = running[:, :, weeks:] - running[:, :, :-weeks]
            in_weeks = by_week[weeks:] - by_week[:-weeks]
            # Whole numbers decide whether a window holds more than expected.
            x, y, week = np.nonzero(observed * total > in_square[:, :, None] * in_weeks)
            seen, rest = observed[x, y, week], total - observed[x, y, week]
            expected = in_square[x, y] * in_weeks[week] / total
            with np.errstate(divide="ignore", invalid="ignore"):
                score = seen * np.log(seen / expected) + np.where(rest > 0, rest * np.log(rest / (total - expected)), 0.0)
            found.append(np.column_stack([x + low[0], y + low[1], np.full(len(x), side), week, np.full(len(x), weeks), seen, expected, score]))
    windows = np.concatenate(found)
    taken = []
    while len(windows):
        best = windows[:, 7].max()
        if best <= 0 or taken and best < least - _ROUNDING * (1 + least):
            break
        equal = windows[windows[:, 7] >= best - _ROUNDING * (1 + best)]
        chosen = equal[np.lexsort(equal[:, [1, 0, 3, 4, 2]].T)[0]]
        taken.append(tuple(chosen))
        if len(taken) == 1:
            windows = windows[windows[:, 7] >= least - _ROUNDING * (1 + least)]
        apart = np.zeros(len(windows), dtype=bool)
        for at, size in ((0, 2), (1, 2), (3, 4)):
            apart |= (windows[:, at] >= chosen[at] + chosen[size]) | (chosen[at] >= windows[:, at] + windows[:, size])
        windows = windows[apart]
    return taken


def unusual_clusters(incidents: DataFrame, cell: float = 5000, least: float = 10.0) -> DataFrame:
    """Squares of the city and spans of weeks with far more incidents than their place and time explain.

    ``incidents`` has ``crimetype``, ``occurrence_date``, ``x`` and ``y``.
    Each crime type and year is judged by itself: a window of 1 to 4 cells a
    side and 1 to 8 weeks is expected to hold the square's incidents times the
    weeks' over all.  One row per window found (crimetype, year, cell_x,
    cell_y, side, first_week, weeks, observed, expected, score): the most
    unusual of each group, then those that share no cell and week with it and
    score at least ``least``.

    Incidents are counted by cell and week first, so what a task holds is
    bounded by the city's size, not by the number of incidents.
    """
    week = F.floor((F.dayofyear("occurrence_date") - 1) / 7).cast("int")
    counts = incidents.groupBy(
        "crimetype", F.year("occurrence_date").alias("year"), F.floor(F.col("x") / cell).cast("int").alias("cell_x"),
        F.floor(F.col("y") / cell).cast("int").alias("cell_y"), week.alias("week")).agg(F.count("*").alias("n"))
    names = ["cell_x", "cell_y", "side", "first_week", "weeks", "observed", "expected", "score"]

    def clusters(group: pd.DataFrame) -> pd.DataFrame:
        windows = scan(group[["cell_x", "cell_y", "week"]].to_numpy(), group["n"].to_numpy(), least=least)
        out = pd.DataFrame(windows, columns=names, dtype=float)
        out = out.astype({n: "int64" for n in names[:6]})
        out.insert(0, "crimetype", group["crimetype"].iloc[0])
        out.insert(1, "year", group["year"].iloc[0])
        return out

    return counts.groupBy("crimetype", "year").applyInPandas(
        clusters, "crimetype string, year int, cell_x int, cell_y int, side int, first_week int, weeks int, observed long, expected double, score double")
