"""Laws the operators keep whatever the input order or layout."""

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators import base as B
from blotter.operators import cleaning as C
from blotter.operators import counts as K
from blotter.operators import outcomes as O
from blotter.sources.tables import incident_reports
from tests.edge_rows import edge_raw


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return incident_reports(spark, odd_dir)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_deduplication_ignores_order_and_partitioning(raw):
    once = rows(C.deduplicate(C.require_columns(raw)))
    shuffled = raw.repartition(13, F.rand(7)).orderBy(F.rand(3))
    assert rows(C.deduplicate(C.require_columns(shuffled))) == once


def test_keys_unique_after_cleaning(raw):
    master = C.clean_incidents(raw)
    assert master.count() == master.select("id").distinct().count()
    assert master.count() == master.select("casenumber").distinct().count()


def test_normalisation_is_idempotent(raw):
    once = C.underscore_spaces(C.trim_lower(C.drop_unused_columns(raw)))
    twice = C.underscore_spaces(C.trim_lower(once))
    assert rows(once) == rows(twice)


def test_counts_sum_to_base_rows(spark, odd_dir):
    base = jobs.base(spark, odd_dir).cache()
    n = base.count()
    for table in (K.count_by_type(base), K.count_by_location(base), K.count_by_hour(base),
                  K.count_by_year_type(base)):
        assert table.agg(F.sum("count")).first()[0] == n
    assert K.count_by_hour(base).count() <= 24


def test_shares_sum_to_100(spark, odd_dir):
    master = jobs.master(spark, odd_dir)
    assert O.arrest_share(master).agg(F.sum("percentage")).first()[0] == pytest.approx(100.0)
    per_year = O.arrest_share_by_year(master).groupBy("year").agg(F.sum("percentage").alias("p")).collect()
    assert all(r["p"] == pytest.approx(100.0) for r in per_year)


def test_arrests_never_exceed_totals(spark, odd_dir):
    base = jobs.base(spark, odd_dir)
    totals = O.area_totals(base)
    assert totals.where(F.col("arrests") > F.col("total")).count() == 0
    for level in ("ward", "district", "communityarea"):
        expected = base.where(F.col(level).isNotNull()).count()
        got = totals.where(F.col("level") == level).agg(F.sum("total")).first()[0]
        assert got == expected


def test_area_report_is_union_of_level_totals(spark, odd_dir):
    base = jobs.base(spark, odd_dir)
    report = rows(O.area_arrest_report(base))
    parts = []
    for level, fn, cap in (("ward", O.ward_totals, None), ("district", O.district_totals, None),
                           ("communityarea", O.communityarea_totals, 40)):
        counts = K.arrest_counts(base, level)
        t = fn(counts)
        parts += [(level, *r) for r in t.collect()]
    assert report == sorted(parts, key=repr)


def test_monthly_totals_have_twelve_months(spark, odd_dir):
    totals = jobs.monthly_totals(spark, odd_dir)
    per_year = totals.groupBy("year").count().collect()
    assert per_year and all(r["count"] == 12 for r in per_year)


def test_monthly_slice_outside_range_is_empty(spark, odd_dir):
    from blotter.operators.slices import monthly_slice

    months = K.count_by_month_major(jobs.base(spark, odd_dir))
    assert monthly_slice(months, year=2019).count() == 0
    assert monthly_slice(months, crimetype="no_such_type", year=2012).count() == 12


def test_quarantine_law(spark, raw):
    kept = C.clean_incidents(raw).count()
    rejected = C.quarantine_rejected_rows(raw).count()
    assert kept + rejected == raw.count()


def test_severity_pivot_has_no_gaps(spark, odd_dir):
    pivot = jobs.severity_pivot(spark, odd_dir)
    assert pivot.where(F.col("severe").isNull() | F.col("moderate").isNull()).count() == 0
    counts = jobs.severity_input(spark, odd_dir)
    per_type = {r["crimetype"]: r["count"] for r in counts.groupBy("crimetype").count().collect()}
    for r in pivot.collect():
        assert r["severe"] + r["moderate"] == per_type[r["crimetype"]]


def test_dimension_values_have_no_repeats(spark, odd_dir):
    dims = jobs.dimension_values(spark, odd_dir)
    assert dims.count() == dims.distinct().count()
    assert dims.where(F.col("value").isNull()).count() == 0


def test_base_major_flag(spark, odd_dir):
    flagged = jobs.flag_major(spark, odd_dir)
    assert flagged.where(F.col("crimetype").isNull() & F.col("major_crime").isNotNull()).count() == 0
    assert set(r[0] for r in flagged.select("major_crime").distinct().collect()) <= {0, 1, None}
    assert B.analysis_base(C.clean_incidents(incident_reports(flagged.sparkSession, odd_dir))).where(
        F.col("hour").isNull()).count() == 0


def test_hot_key_deduplicates_exactly(spark, raw):
    # A third of the rows share one made-up id, as a sentinel value in a dirty export might.
    hot = raw.withColumn("id", F.when(F.rand(5) < 1 / 3, F.lit(0)).otherwise(F.col("id"))).cache()
    valid = C.require_columns(hot)
    cols = valid.columns
    order = ["casenumber", "date1"] + [c for c in cols if c not in ("id", "casenumber", "date1")]
    got = C.keep_lowest(valid, "id", order)

    def sort_key(r):
        return tuple((r[c] is None, 0 if r[c] is None else r[c]) for c in order)

    best = {}
    for r in valid.collect():
        if r["id"] not in best or sort_key(r) < sort_key(best[r["id"]]):
            best[r["id"]] = r
    assert rows(got) == sorted((tuple(r) for r in best.values()), key=repr)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_only_reports_that_share_a_key_are_compared(spark):
    raw = C.require_columns(edge_raw(spark))
    alone, shared = C.split_shared(raw, ["id", "casenumber"])
    assert sorted(r["id"] for r in alone.collect()) == [8, 9, 10, 11, 12]
    assert sorted(r["id"] for r in shared.collect()) == [1, 1, 2, 3]


def test_millions_of_repeated_ids_leave_the_others_out(spark):
    ids = spark.range(4_000_000).union(spark.range(3_000_000))
    alone, shared = C.split_shared(ids, ["id"])
    assert shared.where("id < 3000000").count() == 6_000_000
    assert 990_000 < alone.count() <= 1_000_000


def test_rows_with_some_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, text string")
    keys = spark.createDataFrame([(1,), (3,), (None,)], "id long")
    assert sorted(r.text for r in C.rows_with(rows, "id", keys).collect()) == ["a", "b"]
