"""Level shifts and unusual clusters equal exhaustive searches; hidden areas and twice-filed events are found again."""

import itertools
import math
import random

import numpy as np
import pytest

from blotter import jobs
from blotter.operators.areas import area_recovery
from blotter.operators.levels import best_cuts
from blotter.operators.matching import fit_match_model
from blotter.operators.scans import scan


@pytest.mark.parametrize("seed", range(60))
def test_cuts_equal_an_exhaustive_search(seed):
    pick = random.Random(seed)
    n = pick.randrange(6, 17)
    levels = [pick.choice([0, 0, 1, 4, 9, 30]) for _ in range(4)]
    counts = [max(0, levels[4 * k // n] + pick.choice([0, 0, 1, -1])) for k in range(n)]

    def cost(cuts):
        runs = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        return sum(-sum(r) * math.log(sum(r) / len(r)) if sum(r) else 0 for r in runs) + len(cuts) * math.log(n)

    options = [c for size in range(n) for c in itertools.combinations(range(1, n), size)
               if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))]
    least = min(map(cost, options))
    want = min((c for c in options if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))
    assert tuple(best_cuts(np.array(counts), shortest=3)) == want


def test_steady_and_short_series_have_no_cuts():
    assert best_cuts(np.full(100, 7)) == best_cuts(np.zeros(100)) == best_cuts(np.array([0] * 11 + [99] * 12)) == []
    assert best_cuts(np.array([2] * 12 + [40] * 12)) == [12]


@pytest.mark.parametrize("seed", range(6))
def test_scan_equals_trying_every_window(seed):
    pick = random.Random(seed)
    points = [(pick.randrange(5), pick.randrange(4), pick.randrange(14)) for _ in range(pick.choice([1, 2, 60]))]
    points += [(2, 1 + k % 2, 6 + k % 2) for k in range(pick.choice([0, 25]))]
    total, options = len(points), []
    for side, weeks in itertools.product(range(1, 5), range(1, 9)):
        for first, x, y in itertools.product(range(53 - weeks + 1), range(-3, 5), range(-3, 4)):
            inside = [(x <= a < x + side and y <= b < y + side, first <= w < first + weeks) for a, b, w in points]
            seen, expected = sum(s and t for s, t in inside), sum(s for s, _ in inside) * sum(t for _, t in inside) / total
            if seen > expected + 1e-12:
                rest = total - seen
                score = seen * math.log(seen / expected) + (rest * math.log(rest / (total - expected)) if rest else 0)
                options.append((-round(score, 7), side, weeks, first, x, y, seen))
    options.sort()
    want = []
    for score, side, weeks, first, x, y, seen in options:
        if want and -score < 10:
            break
        if all(x >= a + s or a >= x + side or y >= b + s or b >= y + side or first >= f + w or f >= first + weeks
               for a, b, s, f, w, *_ in want):
            want.append((x, y, side, first, weeks, seen, -score))
    got = scan(np.array(points), np.ones(total, dtype=int))
    assert [(*map(int, w[:6]), round(w[7], 6)) for w in got] == [(*w[:6], round(w[6], 6)) for w in want]


def test_hidden_areas_are_found_again(spark):
    # Made up: areas are squares of 3000 feet, and one value in twenty is wrong.
    pick = random.Random(1)
    rows = []
    for k in range(4000):
        x, y = pick.random() * 30_000, pick.random() * 30_000
        area = 1 + int(x // 3000) + 10 * int(y // 3000) if pick.random() < 0.95 else pick.randrange(1, 100)
        rows.append((k, x, y, 41.8, -87.7, float(area), None))
    reports = spark.createDataFrame(rows, "id long, x_coordinate double, y_coordinate double, latitude double, longitude double, ward double, communityarea double")
    shares = {r.level: (r.hidden, r.share) for r in area_recovery(reports).collect()}
    assert 300 < shares["ward"][0] < 500 and 0.75 < shares["ward"][1] < 0.95
    assert shares["communityarea"] == (0, None)


def test_match_model_recovers_planted_chances():
    # Made up: a fifth of the pairs match; marks agree in 9 of 10 matches and in 1 of 5 others.
    patterns = {m: round(1e6 * (0.2 * 0.9 ** sum(m) * 0.1 ** (4 - sum(m)) + 0.8 * 0.2 ** sum(m) * 0.8 ** (4 - sum(m))))
                for m in itertools.product([False, True], repeat=4)}
    fitted = fit_match_model(patterns, rounds=2000)
    for marks, chance in fitted.items():
        match, other = 0.2 * 0.9 ** sum(marks) * 0.1 ** (4 - sum(marks)), 0.8 * 0.2 ** sum(marks) * 0.8 ** (4 - sum(marks))
        assert chance == pytest.approx(match / (match + other), abs=0.01)
    assert fit_match_model({}) == {}


def test_jobs_run_over_odd_rows(spark, odd_dir):
    shifts = jobs.level_shifts(spark, odd_dir)
    assert shifts.columns == ["crimetype", "district", "month", "before", "after"]
    assert shifts.where("month != trunc(month, 'month') OR before = after").count() == 0
    clusters = jobs.unusual_clusters(spark, odd_dir)
    assert clusters.count() > 0 and clusters.where("observed <= expected OR score <= 0").count() == 0
