"""Whiten vectors along the principal components of their covariance.

Spark sums up the moments of all vectors; what is left is one small symmetric
matrix for each vector length.  Its largest eigenvalues are enclosed in
intervals by counting, and each interval's eigenvectors come from a contour
integral around it (FEAST): quadrature of complex shifted solves projects onto
the interval, and a Rayleigh-Ritz step extracts the components.  The counts,
which follow from the signs of a factorisation, tell that none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_input

#: Vectors are compared in whole steps of one 64th, counted from OFFSET.
STEPS, OFFSET = 64, 1_000_000
#: Eigenvalues that one interval should hold at most, and its quadrature nodes.
INTERVAL, NODES = 10, 8
_LONG = 2**63


@dataclass(frozen=True)
class Components:
    """Eigenvectors (columns) by falling eigenvalue, over the vectors of one length."""

    count: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: its inertia, by a pivoted factorisation."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        own = np.abs(np.diag(rest))
        others = np.abs(rest - np.diag(np.diag(rest)))
        pivot = [int(own.argmax())]
        pair = np.unravel_index(others.argmax(), others.shape)
        if not own.max() and not others.max():
            break
        if own.max() >= 0.64 * others[pair]:
            positive += int(rest[pivot[0], pivot[0]] > 0)
        else:  # a block of two that holds one eigenvalue of each sign
            pivot = [int(k) for k in pair]
            positive += 1
        left = np.setdiff1d(np.arange(len(rest)), pivot)
        side = rest[np.ix_(left, pivot)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return positive


def _between(matrix: np.ndarray, low: float, high: float, held: int) -> np.ndarray:
    """An orthonormal basis of the eigenvectors with eigenvalues from low to high, of which there are ``held``."""
    size = len(matrix)
    width = min(size, held + max(INTERVAL, held // 2))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    basis = np.random.default_rng(size).standard_normal((size, width))
    last = np.inf
    for _ in range(40):
        projected = np.zeros_like(basis)
        for node, weight in zip(nodes, weights):
            turn = np.exp(-0.5j * np.pi * (node - 1))
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += 0.5 * weight * (radius * turn * solved).real
        basis, _ = np.linalg.qr(projected)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        wrong = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        found = np.argsort(np.maximum(low - values, values - high) + wrong, kind="stable")[:held]
        worst = wrong[found].max()
        if worst < 1e-13 * size and worst >= last / 4:  # as exact as it gets
            return basis[:, found]
        last = worst
    raise ArithmeticError(f"no {held} eigenvectors found between {low} and {high}")


def _gap(matrix: np.ndarray, low: float, high: float) -> tuple[float, int]:
    """A shift near the middle of an interval that no eigenvalue is close to, and how many lie above it."""
    for part in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7):
        shift = low + part * (high - low)
        margin = 0.01 * (high - low)
        above = eigenvalues_above(matrix, shift)
        if eigenvalues_above(matrix, shift - margin) == above == eigenvalues_above(matrix, shift + margin):
            break
    return shift, above


def largest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Directions without variance have no component, so there may be fewer.
    """
    scale = np.abs(matrix).sum(axis=1).max() if len(matrix) else 0.0
    if not scale:
        return np.empty(0), np.empty((len(matrix), 0))
    matrix = matrix / scale
    low, high = 1e-13 * len(matrix), 1.01
    held = eigenvalues_above(matrix, low)
    wanted = min(wanted, held)
    intervals, parts = [(low, high, held, 0)], []
    while intervals:
        low, high, up_to, before = intervals.pop()
        if before >= wanted or up_to == before:
            continue
        if up_to - before <= INTERVAL or high - low < 1e-11:
            parts.append(_between(matrix, low, high, up_to - before))
            continue
        shift, above = _gap(matrix, low, high)
        intervals += [(low, shift, up_to, above), (shift, high, above, before)]
    basis, _ = np.linalg.qr(np.hstack(parts))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order] * scale, basis @ turned[:, order]


def _usable(batch: pa.RecordBatch):
    """Rows with usable vectors, by vector length, with their steps from OFFSET as whole doubles."""
    vectors = batch.column("embedding")
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten()
    steps = np.floor(flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) * STEPS)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = steps[starts[rows][:, None] + np.arange(size)]
        good = (np.abs(matrix) < _LONG // 2).all(axis=1)
        if good.any():
            yield int(size), rows[good], matrix[good]


def _whole(steps: np.ndarray, factor: int) -> np.ndarray:
    """Steps as integers: of 64 bits if sums and products with ``factor`` stay in them, else of any length."""
    if np.abs(steps).max(initial=0) * factor < 2**60:
        return steps.astype(np.int64)
    return np.array([[int(x) for x in row] for row in steps], dtype=object)


def _sums(batches):
    """Count and sums of the steps of a task's vectors, by vector length and place."""
    totals = {}
    for batch in batches:
        for size, rows, steps in _usable(batch):
            count, sums = totals.get(size, (0, [0] * size))
            own = _whole(steps, len(steps)).sum(axis=0)
            totals[size] = count + len(rows), [a + int(b) for a, b in zip(sums, own)]
    out = [(size, k, count, Decimal(x)) for size, (count, sums) in totals.items() for k, x in enumerate(sums)]
    columns = list(zip(*out)) or [()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.decimal128(38, 0)))],
                                     names=["size", "k", "n", "total"])


def _centred(steps: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``count`` times the steps' distance from their mean, in whole numbers."""
    whole = _whole(steps, count)
    return whole * count - np.array(sums, dtype=np.int64 if whole.dtype != object and max(map(abs, sums)) < 2**62 else object)


def _products(models: dict):
    """Sums of products of a task's centred vectors, projected if the model says so, by length, row and column."""

    def run(batches):
        totals = {}
        for batch in batches:
            for size, _, steps in _usable(batch):
                count, sums, project = models[size]
                centred = _centred(steps, count, sums).astype(np.float64) / count
                if project is not None:
                    centred = centred @ project
                totals[size] = totals.get(size, 0) + centred.T @ centred
        rows = [(size, i, row.tolist()) for size, total in totals.items() for i, row in enumerate(total)]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.list_(pa.float64())))],
                                         names=["size", "i", "products"])

    return run


def _covariances(vectors: DataFrame, models: dict) -> dict[int, np.ndarray]:
    """The covariance matrix for each vector length; Spark adds up what the tasks found."""
    partial = vectors.mapInArrow(_products(models), "size int, i int, products array<double>")
    entries = partial.select("size", "i", F.posexplode("products").alias("j", "x")).groupBy("size", "i", "j").agg(F.sum("x").alias("x"))
    out = {size: np.zeros((k, k)) for size, k in ((s, s if m[2] is None else m[2].shape[1]) for s, m in models.items())}
    for row in entries.collect():
        out[row.size][row.i, row.j] = row.x / models[row.size][0]
    return {size: (m + m.T) / 2 for size, m in out.items()}


def _whitened(models: dict):
    def run(batches):
        for batch in batches:
            for size, rows, steps in _usable(batch):
                model, error = models[size]
                wanted = len(model.values)
                centred = _centred(steps, model.count, model.sums)
                small = centred.dtype != object and float(np.abs(centred).max()) ** 2 * size < 2**62
                squares = ((centred if small else centred.astype(object)) ** 2).sum(axis=1)
                deviation = pa.array([int(x) if x < _LONG else None for x in squares], pa.int64())
                white = centred.astype(np.float64) / model.count @ (model.vectors / np.sqrt(model.values))
                each = pa.array(np.repeat(np.arange(len(rows)), wanted))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)).take(each),
                     pa.array(np.tile(np.arange(1, wanted + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(len(each), model.count)), deviation.take(each), pa.array(white.ravel()),
                     pa.array(np.tile(model.values / model.trace, len(rows))), pa.array(np.full(len(each), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Coordinates of every vector along the main components, each with variance 1 over all vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Entries count in whole steps x = floor(64 c) + 1,000,000.  Returns one row
    for each vector and component: ``component`` from 1 by falling variance,
    ``n`` vectors in all, ``deviation`` (the sum over entries of (n x - S)^2
    for the sums S, exact; null beyond 64 bits), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far
    the covariance of all whitened vectors is from the identity).

    Vectors that are null, empty, or hold null, non-finite or larger entries
    than 64-bit steps allow are left out.  Vectors of different lengths are
    whitened apart.  Directions in which nothing varies have no component.
    Equal rows count each.  The driver holds one square matrix per vector length.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    vectors = vectors.select("vec_id", "embedding")
    sums = vectors.mapInArrow(_sums, "size int, k int, n long, total decimal(38,0)").groupBy("size", "k").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("size", "k").collect()
    plain = {}
    for row in sums:
        plain.setdefault(row.size, (row.n, [], None))[1].append(int(row.total))
    found = {}
    for size, covariance in _covariances(vectors, plain).items():
        values, main = largest_components(covariance, components)
        found[size] = Components(*plain[size][:2], main, values, float(np.trace(covariance)))
    white = {size: (m.count, m.sums, m.vectors / np.sqrt(m.values)) for size, m in found.items()}
    errors = {size: float(np.abs(c - np.eye(len(c))).max(initial=0)) for size, c in _covariances(vectors, white).items()}
    return vectors.mapInArrow(
        _whitened({size: (m, errors[size]) for size, m in found.items()}),
        f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 32 main components."""
    return whiten(read_input(spark, data_dir, "embeddings"))
