"""Hotspots of any shape and number: clusters of densely lying incidents."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.cleaning import DEDUPLICATE_SQL
from blotter.operators.components import connected_components
from blotter.schema import MAJOR_TYPES
from blotter.session import store_rows

_CELL = ["year", "cell_x", "cell_y"]


def _entering(others: DataFrame) -> DataFrame:
    """One row for each cell that a row in (other_cell_x, other_cell_y) can reach."""
    reach = [(a, b) for a in range(-2, 3) for b in range(-2, 3) if abs(a * b) < 4]
    step = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in reach]))
    return others.withColumn("step", step).withColumns({
        "cell_x": F.col("other_cell_x") + F.col("step.a"), "cell_y": F.col("other_cell_y") + F.col("step.b")}).drop("step")


def _near(spots: DataFrame, others: DataFrame, distance: float) -> DataFrame:
    """Pairs of a spot and another within ``distance``, with both sides' columns; the others' are named other_*.

    Cells are so small that all of one lie within the distance of each other.
    Each of the others enters the cells that it can reach.
    """
    others = _entering(others.select("year", *[F.col(c).alias(f"other_{c}") for c in others.columns if c != "year"]))
    dx, dy = F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
    return spots.join(others, _CELL).withColumn("apart", dx * dx + dy * dy).where(F.col("apart") <= distance * distance)


def density_clusters(incidents: DataFrame, distance: float = 1000, min_incidents: int | None = None,
                     types: Sequence[str] = MAJOR_TYPES) -> DataFrame:
    """Each year's hotspots: (id, year, cluster, core), one row per incident.

    ``incidents`` has ``id``, ``year``, ``crimetype``, ``x`` and ``y``; only
    ``types`` count.  A core has at least ``min_incidents`` incidents within
    ``distance`` feet, itself included (by default a five-hundredth of the
    year's, but five or more).  Cores within that distance of each other,
    directly or through others, form a cluster, named by its lowest core id.
    Other incidents join the cluster of their nearest core, ties to the lower
    id; those without one near have none.

    The incidents are stored once, since the last step reads them again to give
    each its cluster.  Those at one spot are counted first and then travel as
    one row.  A cell that holds enough incidents by itself has only cores, whose
    neighbours needn't be counted; one with too few in all cells within reach
    has none.  Only for the others are spots compared.  The cores of one cell
    are one node when clusters are put together, so links are few.
    """
    rows = store_rows(incidents.where(F.col("crimetype").isin(list(types))).select("id", "year", "x", "y"))
    size = distance / math.sqrt(2) * (1 - 1e-9)
    cells = {c: F.floor(F.col(c[-1]) / size) for c in _CELL[1:]}
    spots = store_rows(rows.groupBy("year", "x", "y").agg(F.count("*").alias("n"), F.min("id").alias("id")).withColumns(cells))
    least: Column = F.lit(min_incidents) if min_incidents else F.greatest(F.ceil(F.sum("n") / 500), F.lit(5))
    limits = spots.groupBy("year").agg(least.alias("least"))
    full = store_rows(spots.groupBy(*_CELL).agg(F.sum("n").alias("in_cell")))
    in_reach = _entering(full.withColumnsRenamed({"cell_x": "other_cell_x", "cell_y": "other_cell_y"})).groupBy(*_CELL).agg(
        F.sum("in_cell").alias("in_reach"))
    spots = store_rows(spots.join(full.join(in_reach, _CELL).join(limits, "year"), _CELL))

    sparse = spots.where("in_cell < least AND in_reach >= least")
    counted = _near(sparse, spots.select("year", "x", "y", "n", "cell_x", "cell_y"), distance).groupBy("year", "x", "y").agg(
        F.sum("other_n").alias("around"))
    core = F.coalesce(F.col("around"), F.col("in_cell")) >= F.col("least")
    spots = store_rows(spots.join(counted, ["year", "x", "y"], "left").select("year", "x", "y", "id", "cell_x", "cell_y", core.alias("core")))

    cores = spots.where("core").drop("core")
    nodes = cores.groupBy(*_CELL).agg(F.min("id").alias("node"))
    cores = store_rows(cores.join(nodes, _CELL))
    touching = _near(cores, cores, distance).where("node < other_node").select("node", "other_node").distinct()
    together = connected_components(touching)
    cores = cores.join(together, "node", "left").withColumn("cluster", F.coalesce("component", "node")).drop("node", "component")
    cores = store_rows(cores)

    border = _near(spots.where("NOT core"), cores, distance).groupBy("year", "x", "y").agg(
        F.min(F.struct("apart", "other_id", "other_cluster"))["other_cluster"].alias("cluster"))
    named = cores.select("year", "x", "y", "cluster", F.lit(True).alias("core")).unionByName(
        border.withColumn("core", F.lit(False)))
    return rows.join(named, ["year", "x", "y"], "left").select("id", "year", "cluster", F.coalesce("core", F.lit(False)).alias("core"))


_MAJOR = ", ".join(f"'{t}'" for t in MAJOR_TYPES)

# DuckDB statement that compares all pairs of a year and follows chains of cores one by one.
DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE r AS MATERIALIZED (SELECT id, year, x_coordinate AS x, y_coordinate AS y FROM ({DEDUPLICATE_SQL}) AS d
  WHERE latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -88.0 AND -87.5 AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL
    AND regexp_full_match(date1, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
    AND try_strptime(date1, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL AND replace(lower(trim(crimetype, ' ')), ' ', '_') IN ({_MAJOR})),
p AS MATERIALIZED (SELECT a.id, a.year, b.id AS other, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS apart
  FROM r AS a JOIN r AS b ON a.year = b.year AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000),
c AS MATERIALIZED (SELECT id FROM p JOIN (SELECT year, greatest(ceil(count(*) / 500.0), 5) AS least FROM r GROUP BY year) USING (year)
  GROUP BY id, least HAVING count(*) >= least),
links AS MATERIALIZED (SELECT id, other FROM p WHERE id IN (FROM c) AND other IN (FROM c)),
reach AS (SELECT id, id AS other FROM c UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other),
named AS (SELECT id, min(other) AS cluster FROM reach GROUP BY id)
SELECT r.id, r.year, coalesce(n.cluster, b.cluster) AS cluster, n.id IS NOT NULL AS core
FROM r LEFT JOIN named AS n ON n.id = r.id
LEFT JOIN (SELECT p.id, first(named.cluster ORDER BY apart, other) AS cluster FROM p JOIN named ON named.id = p.other GROUP BY p.id) AS b ON b.id = r.id
"""
