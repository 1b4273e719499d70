"""Approximate aggregates: distinct counts and quantiles with stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import elapsed_micros, label_form, parse_report_time


def approx_distinct_blocks(base: DataFrame, log2_registers: int = 14) -> DataFrame:
    """(district, year, blocks_estimate): distinct blocks per district and year.

    Each group is one HyperLogLog sketch.  Sketches merge map-side, so memory
    per group is fixed however many rows it holds.  Small groups are held
    exactly; at 2**14 registers the relative error of large ones is about 1%.
    """
    sketch = F.hll_sketch_agg("block", F.lit(log2_registers))
    return (
        base.where(F.col("district").isNotNull())
        .groupBy("district", "year")
        .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("blocks_estimate"))
        .orderBy("district", "year")
    )


def approx_arrival_delay_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(crimetype, n, p50, p90, p99) of hours from occurrence to arrival.

    Over distinct feed rows with a readable time.  ``percentile_approx``
    keeps a fixed-size summary per group; with ``accuracy`` 10000 the rank
    error is at most 1/10000 of the group.  Negative delays are kept.
    """
    rows = feed.dropDuplicates()
    ts = parse_report_time("date1")
    delays = rows.select(
        label_form("crimetype").alias("crimetype"),
        (elapsed_micros(ts, F.col("received_at")) / F.lit(3.6e9)).alias("delay_hours"),
    ).where(F.col("delay_hours").isNotNull())
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        delays.groupBy("crimetype")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("crimetype", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
        .orderBy("crimetype")
    )
