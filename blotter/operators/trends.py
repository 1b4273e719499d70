"""Year-over-year change of incident counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.counts import COUNT_BY_YEAR_TYPE_SQL


def year_over_year_type_change(year_type_counts: DataFrame) -> DataFrame:
    """(year, crimetype, count, prev_count, change_pct) per count_by_year_type row.

    ``prev_count`` is the same type's count in the year before (null if that
    year has no row).  A window over each type's yearly rows (one row per
    year, so bounded by the years covered) replaces a self-join.
    """
    w = Window.partitionBy("crimetype").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("count").over(w))
    out = year_type_counts.select("year", "crimetype", "count", prev.alias("prev_count"))
    return out.withColumn(
        "change_pct", (F.lit(100) * (F.col("count") - F.col("prev_count")) / F.col("prev_count")).cast("double")
    ).orderBy("year", "crimetype")


# DuckDB statement of the year-over-year change.
YEAR_OVER_YEAR_TYPE_CHANGE_SQL = f"""
WITH c AS ({COUNT_BY_YEAR_TYPE_SQL})
SELECT c.year, c.crimetype, c.count, p.count AS prev_count,
  100 * (c.count - p.count) / p.count AS change_pct
FROM c LEFT JOIN c AS p ON p.crimetype = c.crimetype AND p.year = c.year - 1
"""
