"""Filling in wards and community areas that reports lack, from their nearest known neighbours."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.cleaning import DEDUPLICATE_SQL
from blotter.operators.spatial import CITY_BOX, in_city
from blotter.session import store_rows

AREA_COLUMNS = ("ward", "communityarea")


def nearest_rows(spots: DataFrame, known: DataFrame, neighbours: int) -> DataFrame:
    """The known rows nearest to each spot: (x, y, rank, area, squared), rank 1 being the nearest.

    ``spots`` has ``x`` and ``y``, each pair once; ``known`` has ``id``,
    ``x``, ``y`` and ``area``.  At equal distance the lower id is nearer.

    Each round looks for rows no farther than a limit.  A grid with cells six
    times as wide lies over the city; a spot is in one cell, and a known row
    enters each cell that it can reach, so a spot meets all its candidates in
    one place.  Spots with enough of them are done.  The others, fewer each
    time, go on with a wider limit, until it spans the whole city.  Of known
    rows at one spot only the first few ids can matter, so no cell holds more
    rows than it has spots for.

    The first limit is as wide as needed where it's less crowded than around
    four in five known rows.  An even spread over the city would give a far
    wider one, and most spots would be ranked with many more rows than they need.
    """
    at_spot = Window.partitionBy("x", "y").orderBy("id")
    known = store_rows(known.withColumn("n", F.row_number().over(at_spot)).where(F.col("n") <= neighbours)
                       .select("id", "area", F.col("x").alias("known_x"), F.col("y").alias("known_y")))
    final, pending = None, store_rows(spots.select("x", "y"))
    extent = known.select(F.col("known_x").alias("x"), F.col("known_y").alias("y"), F.lit(1).alias("known")).unionByName(
        pending.withColumn("known", F.lit(0))).agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.sum("known")).first()
    rows = extent[4]
    if not rows:
        return spots.join(known.select("area"), F.lit(False)).select("x", "y", F.lit(1).alias("rank"), "area", F.lit(0.0).alias("squared"))
    width, height = extent[1] - extent[0], extent[3] - extent[2]
    size = max(1.0, math.sqrt((width + 1) * (height + 1) * neighbours / rows))
    # A square this wide would hold nine times as many rows as are looked for, were they spread evenly.
    square = [F.floor(F.col(f"known_{c}") / (3 * size)) for c in "xy"]
    crowd = known.groupBy(*square).agg(F.count("*").alias("n")).agg(F.expr("percentile(n, 0.2, n)")).first()[0]
    size = max(1.0, size * math.sqrt(min(1.0, 9 * neighbours / crowd)))
    spot = Window.partitionBy("cell_x", "cell_y", "x", "y")
    while True:
        whole = size >= max(width, height)
        side, reach = 6 * size, size * (1 + 1e-9)
        entered = known
        for c in "xy":
            first, last = (F.floor((F.col(f"known_{c}") + step) / side) for step in (-reach, reach))
            entered = entered.withColumn(f"cell_{c}", F.explode(F.sequence(first, last)))
        dx, dy = F.col("x") - F.col("known_x"), F.col("y") - F.col("known_y")
        near = (pending.withColumns({f"cell_{c}": F.floor(F.col(c) / side) for c in "xy"}).join(entered, ["cell_x", "cell_y"])
                .withColumn("squared", dx * dx + dy * dy).where(F.lit(whole) | (F.col("squared") <= size * size)))
        ranked = near.withColumn("rank", F.row_number().over(spot.orderBy("squared", "id"))).where(F.col("rank") <= neighbours)
        found = store_rows(ranked.withColumn("found", F.count("*").over(spot)).where(F.lit(whole) | (F.col("found") == neighbours))
                           .select("x", "y", "rank", "area", "squared"))
        final = found if final is None else final.unionByName(found)
        if whole:
            return final
        pending = store_rows(pending.join(found.where("rank = 1").select("x", "y"), ["x", "y"], "left_anti"))
        if pending.isEmpty():
            return final
        size *= 3


def _placed(box: Sequence[float]) -> F.Column:
    return F.coalesce(in_city(box) & F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull(), F.lit(False))


def _judged(missing: DataFrame, known: DataFrame, neighbours: int) -> DataFrame:
    """Each missing row's (id, area, votes, distance) from the known rows around it."""
    spots = missing.where("x IS NOT NULL").select("x", "y").distinct()
    nearest = nearest_rows(spots, known, neighbours)
    values = nearest.groupBy("x", "y", "area").agg(F.count("*").alias("votes"), F.min("rank").alias("first"), F.min("squared").alias("squared"))
    best = values.groupBy("x", "y").agg(
        F.max(F.struct("votes", (-F.col("first")).alias("near"), "area")).alias("best"), F.min("squared").alias("squared"))
    return missing.join(best, ["x", "y"], "left").select(
        "id", F.col("best.area").alias("area"), F.coalesce("best.votes", F.lit(0)).cast("int").alias("votes"),
        F.sqrt("squared").alias("distance"))


def _known_and_missing(reports: DataFrame, column: str, box: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    value = F.when(F.col(column) != 0, F.col(column).cast("int"))
    placed = _placed(box)
    rows = reports.select("id", F.when(placed, F.col("x_coordinate")).alias("x"), F.when(placed, F.col("y_coordinate")).alias("y"),
                          value.alias("area"))
    return rows.where("area IS NOT NULL AND x IS NOT NULL"), rows.where("area IS NULL").drop("area")


def fill_missing_areas(reports: DataFrame, neighbours: int = 5, box: Sequence[float] = CITY_BOX) -> DataFrame:
    """The likely ward and community area of incidents that lack one.

    Takes raw reports, one per incident; null and 0 are missing.  One row per
    incident and missing column: ``id``, ``level`` ('ward' or
    'communityarea'), ``area`` (the most frequent value among the
    ``neighbours`` nearest incidents that have one, ties to the nearest),
    ``votes`` for it and ``distance`` in feet to the nearest.  Without a
    position in ``box``, or without any known incident, area and distance are
    null.
    """
    filled = None
    for column in AREA_COLUMNS:
        known, missing = _known_and_missing(reports, column, box)
        own = _judged(missing, known, neighbours).select("id", F.lit(column).alias("level"), "area", "votes", "distance")
        filled = own if filled is None else filled.unionByName(own)
    return filled


def area_recovery(reports: DataFrame, one_in: int = 10, neighbours: int = 5, box: Sequence[float] = CITY_BOX) -> DataFrame:
    """How often known areas are found again when hidden: (level, hidden, found, share).

    One in ``one_in`` known incidents, drawn by id, is judged from the others.
    """
    measured = None
    for column in AREA_COLUMNS:
        known, _ = _known_and_missing(reports, column, box)
        is_hidden = F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0
        hidden = known.where(is_hidden)
        guessed = _judged(hidden.drop("area"), known.where(~is_hidden), neighbours).select("id", F.col("area").alias("guess"))
        own = hidden.join(guessed, "id").agg(F.count("*").alias("hidden"), F.count(F.when(F.expr("guess = area"), 1)).alias("found"))
        own = own.select(F.lit(column).alias("level"), "hidden", "found", F.try_divide("found", "hidden").alias("share"))
        measured = own if measured is None else measured.unionByName(own)
    return measured


def _level_sql(column: str) -> str:
    return f"""
SELECT m.id, '{column}' AS level, n.area, coalesce(n.votes, 0) AS votes, n.distance
FROM (SELECT * FROM r WHERE coalesce({column}, 0) = 0) AS m LEFT JOIN (
  SELECT id, first(area ORDER BY votes DESC, first) AS area, CAST(max(votes) AS INTEGER) AS votes, sqrt(min(d)) AS distance
  FROM (SELECT id, area, count(*) AS votes, min(rn) AS first, min(d) AS d FROM (
      SELECT a.id, CAST(b.{column} AS INTEGER) AS area, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d,
        row_number() OVER (PARTITION BY a.id ORDER BY (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), b.id) AS rn
      FROM r AS a JOIN r AS b ON coalesce(a.{column}, 0) = 0 AND b.{column} != 0 AND a.x IS NOT NULL AND b.x IS NOT NULL)
    WHERE rn <= 5 GROUP BY id, area)
  GROUP BY id) AS n ON n.id = m.id
"""


# DuckDB statement that compares every incident without an area with all that have one.
FILL_MISSING_AREAS_SQL = f"""
WITH r AS (SELECT id, ward, communityarea, CASE WHEN ok THEN x_coordinate END AS x, CASE WHEN ok THEN y_coordinate END AS y
  FROM (SELECT *, latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -88.0 AND -87.5 AND x_coordinate IS NOT NULL
    AND y_coordinate IS NOT NULL AS ok FROM ({DEDUPLICATE_SQL}) AS d) AS p)
{_level_sql("ward")} UNION ALL {_level_sql("communityarea")}
"""
