"""Approximate aggregates stay within their stated error."""

from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions import elapsed_micros, label_form, parse_report_time
from blotter.operators import approx as X
from blotter.sources.tables import incident_updates


def test_distinct_blocks_within_five_percent(spark, medium_dir):
    base = jobs.base(spark, medium_dir)
    est = X.approx_distinct_blocks(base)
    exact = base.where(F.col("district").isNotNull()).groupBy("district", "year").agg(
        F.countDistinct("block").alias("exact")
    )
    joined = est.join(exact, ["district", "year"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("blocks_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("blocks_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_distinct_blocks_of_large_groups(spark):
    base = spark.range(60_000).selectExpr("cast(id % 2 as int) district", "2015 year", "concat('block ', id) block")
    for row in X.approx_distinct_blocks(base.union(base)).collect():
        assert abs(row["blocks_estimate"] - 30_000) < 0.05 * 30_000


def test_delay_quantiles_within_rank_bounds(spark, medium_dir):
    feed = incident_updates(spark, medium_dir)
    got = {r["crimetype"]: r for r in X.approx_arrival_delay_quantiles(feed).collect()}
    rows = feed.distinct().select(
        label_form("crimetype").alias("crimetype"),
        (elapsed_micros(parse_report_time("date1"), F.col("received_at")) / 3.6e9).alias("h"),
    ).where(F.col("h").isNotNull())
    exact = rows.groupBy("crimetype").agg(F.sort_array(F.collect_list("h")).alias("hs")).collect()
    assert {r["crimetype"] for r in exact} == set(got)
    for r in exact:
        hs = r["hs"]
        n = len(hs)
        g = got[r["crimetype"]]
        assert g["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = hs[max(0, int((q - 0.01) * n) - 1)]
            hi = hs[min(n - 1, int((q + 0.01) * n))]
            assert lo <= g[name] <= hi, (r["crimetype"], name)
