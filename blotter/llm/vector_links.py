"""Link near-duplicate embedding vectors through an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  Each
vector is stored in the cell of its nearest codewords and visits the cells
nearest to it, in order of how far its halves would have to move to fall into
them.  It stops where a neighbour just similar enough to count would already
have been met with the wanted recall.  Of two vectors, only the one with the
later cell visits the other, so each pair is compared once, exactly.

Vectors of different lengths never link, so each length has a grid of its own.
Equal vectors are compared as one.  Cells with many vectors are cut into
blocks, and each pair of blocks is compared on its own.  Comparisons return
numbers of links and a spanning set of them, never all pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.session import store_rows
from blotter.sources.tables import read_input

#: Most vectors that the codebooks are fitted to; all vectors are indexed.
MAX_SAMPLE = 20_000
#: Vectors for each cell that the size of the codebooks aims at.
PER_CELL = 200
#: Vectors of one block.
BLOCK = 1000


class Codebook(NamedTuple):
    words: np.ndarray
    gaps: np.ndarray

    def reach(self, x: np.ndarray) -> np.ndarray:
        """Squared distance that each row of x must move, at least, to have each codeword as its nearest."""
        far = (x**2).sum(axis=1)[:, None] - 2 * x @ self.words.T + (self.words**2).sum(axis=1)
        near = far.argmin(axis=1)
        gap = self.gaps[near]
        return np.where(gap > 0, (far - far.min(axis=1)[:, None]) / np.where(gap > 0, 2 * gap, 1), 0) ** 2


class Grid(NamedTuple):
    """Codebooks of both halves, and how far a vector's visits reach (squared)."""

    halves: tuple[Codebook, Codebook]
    limit: float

    def costs(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = x.shape[1] // 2
        return self.halves[0].reach(x[:, :cut]), self.halves[1].reach(x[:, cut:])

    def home(self, x: np.ndarray) -> np.ndarray:
        a, b = self.costs(x)
        return a.argmin(axis=1) * b.shape[1] + b.argmin(axis=1)

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of every visit: both cost sequences are ascended together up to the limit."""
        a, b = self.costs(x)
        orders = np.argsort(a, axis=1), np.argsort(b, axis=1)
        a, b = np.take_along_axis(a, orders[0], 1), np.take_along_axis(b, orders[1], 1)
        rows, cells = [], []
        for k in range(a.shape[1]):
            left = self.limit - a[:, k]
            live = np.flatnonzero(left >= 0)
            if not len(live):
                break
            for m in range(b.shape[1]):
                live = live[b[live, m] <= left[live]]
                if not len(live):
                    break
                rows.append(live)
                cells.append(orders[0][live, k] * b.shape[1] + orders[1][live, m])
        return np.concatenate(rows), np.concatenate(cells)


def _codebook(x: np.ndarray, size: int, random: np.random.Generator, rounds: int = 12) -> Codebook:
    """K-means codewords of the rows of x."""
    words = x[random.choice(len(x), min(size, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = ((words**2).sum(axis=1) - 2 * x @ words.T).argmin(axis=1)
        for k in range(len(words)):
            if (near == k).any():
                words[k] = x[near == k].mean(axis=0)
    return Codebook(words, np.sqrt(((words[:, None] - words[None]) ** 2).sum(axis=2)))


def fit_grid(sample: np.ndarray, vectors: int, minimum: float, recall: float) -> Grid:
    """Fit codebooks for ``vectors`` vectors to unit vectors, and set the visits' reach.

    The reach is what finds the share ``recall`` of random neighbours whose
    cosine is just ``minimum``; closer ones are found more often.
    """
    random = np.random.default_rng(7)
    size, cut = int(np.clip(np.sqrt(vectors / PER_CELL), 1, 512)), sample.shape[1] // 2
    grid = Grid((_codebook(sample[:, :cut], size, random), _codebook(sample[:, cut:], size, random)), 0.0)
    some = sample[:4000]
    aside = random.normal(size=some.shape)
    aside -= (aside * some).sum(axis=1)[:, None] * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    a, b = grid.costs(some)
    home = grid.home(minimum * some + np.sqrt(1 - minimum**2) * aside)
    row = np.arange(len(some))
    return grid._replace(limit=float(np.quantile(a[row, home // b.shape[1]] + b[row, home % b.shape[1]], recall)) + 1e-12)


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def _places(grids):
    """Each vector in its own cell, and in the earlier cells that it visits; lengths without a grid have one cell."""
    def run(batches):
        for whole in batches:
            sizes = whole.column("size").to_numpy()
            for size in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == size))
                rows, cells = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
                if grid := grids.value.get(int(size)):
                    x = _unit(batch.column("embedding"))
                    home = grid.home(x)
                    visiting, visited = grid.visits(x)
                    earlier = visited < home[visiting]
                    rows, cells = np.concatenate((rows, visiting[earlier])), np.concatenate((home, visited[earlier]))
                out = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cells, pa.int64()), pa.array(np.arange(len(rows)) < batch.num_rows)],
                                                 names=[*out.schema.names, "cell", "stored"])

    return run


def _compare(minimum: float):
    """Links within one pair of blocks: their number for each vector, and the least vector it is connected to."""
    def run(group: pa.Table) -> pa.Table:
        x, ids = _unit(group.column("embedding").combine_chunks()), group.column("node").to_numpy()
        stored, block = group.column("stored").to_numpy(), group.column("block").to_numpy()
        linked = x @ x.T >= minimum
        linked &= stored[:, None] | stored[None]
        if group.column("low")[0] != group.column("high")[0]:
            linked &= block[:, None] != block[None]
        np.fill_diagonal(linked, False)
        found = linked @ group.column("weight").to_numpy().astype(np.float64)
        root = np.full(len(ids), -1)
        for k in np.argsort(ids):
            if root[k] < 0 and found[k]:
                edge = np.array([k])
                while len(edge):
                    root[edge] = k
                    edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
        some = np.flatnonzero(found)
        return pa.table({"node": pa.array(ids[some], pa.int64()), "links": pa.array(found[some].astype(np.int64)), "root": pa.array(ids[root[some]], pa.int64())})

    return run


def link_vectors(vectors: DataFrame, minimum: float = 0.93, recall: float = 0.995) -> DataFrame:
    """Link vectors of one label and length whose cosine is at least ``minimum``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  Returns one row for each input row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the least vec_id
    reachable by links) and ``kept`` (whether that is its own).  A vector is
    linked with nothing if it or its label or id is null, if it is zero or
    empty, or has a null, infinite or undefined component.  ``recall`` is the
    expected share of links found among those just at ``minimum``.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
              & F.exists("embedding", lambda v: v != 0))
    usable = F.coalesce(usable, F.lit(False))
    sound = vectors.filter(usable)
    alone = vectors.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    counts = {r["size"]: r["count"] for r in sound.groupBy(F.size("embedding").alias("size")).count().collect()}
    if not counts:
        return alone.withColumn("kept", F.col("vec_id").isNotNull())
    classes = store_rows(sound.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("weight"))
                         .withColumn("size", F.size("embedding")))
    grids = {}
    for size, count in counts.items():
        if count >= 4 * PER_CELL:  # fewer fit into one cell
            sample = classes.filter(F.col("size") == size).orderBy(F.xxhash64("node")).limit(MAX_SAMPLE).select("embedding").toArrow()
            grids[size] = fit_grid(_unit(sample.column("embedding").combine_chunks()), count, minimum, recall)
    grids = spark.sparkContext.broadcast(grids)
    schema = classes.schema.simpleString()[7:-1].replace(":", " ")
    places = store_rows(classes.mapInArrow(_places(grids), f"{schema}, cell long, stored boolean"))
    blocks = places.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (places.join(blocks, ["label", "size", "cell"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = store_rows(placed.groupBy("label", "size", "cell", "low", "high").applyInArrow(_compare(minimum), "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("node", "root")).withColumnRenamed("component", "component_id")
    ends = (classes.join(links, "node", "left").join(parts, "node", "left")
            .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                    F.coalesce("component_id", "node").alias("component_id")))
    linked = sound.join(ends, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links among all embeddings of one label."""
    return link_vectors(read_input(spark, data_dir, "embeddings"))
