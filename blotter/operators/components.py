"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import store_rows


def _star(links: DataFrame, smaller: bool) -> DataFrame:
    """Hang neighbours of each node under the least of them and itself.

    ``smaller`` moves the neighbours below the node and the node itself;
    otherwise the neighbours above it move.  Minima combine before the
    shuffle and the join is a plain equi-join, so a node with very many
    neighbours needs no group in memory.
    """
    both = links if smaller else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    moved = both.join(least, "a")
    if smaller:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    else:
        out = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node that has a link to the least node it can reach.

    ``links`` has two columns of one type, in any order; links with a null
    end and links of a node to itself are ignored.  Returns ``node`` and
    ``component``.  Rounds grow with the logarithm of the node count.
    """
    x, y = links.columns
    links = store_rows(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                  .filter(F.col("a") != F.col("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        seen = state
        links = store_rows(_star(_star(links, smaller=False), smaller=True))
