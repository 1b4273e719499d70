"""Whitened vectors agree with a dense decomposition.  All vectors are made up for the tests."""

import numpy as np
import pytest

from blotter.llm.whitening import eigenvalues_above, largest_components, whiten

VECTORS = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-9, 50),
    np.r_[np.full(15, 3.0), np.full(20, 1.0), np.linspace(0.1, 0.2, 30)],
    np.r_[5.0, 5.0 - 1e-12, 1.0, np.zeros(7)],
    np.ones(3),
])
def test_components_equal_a_dense_decomposition(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = largest_components(matrix, 32)
    want = np.sort(values)[::-1][:32]
    want = want[want > 0]
    assert np.allclose(got, want, rtol=1e-6, atol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-12
    assert eigenvalues_above(matrix, 0.15) == (values > 0.15).sum()


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    c = random.standard_normal((900, 40)) @ random.standard_normal((40, 40)) * 0.3 + 2
    rows = [(k, v.tolist()) for k, v in enumerate(c)]
    odd = [(-1, None), (-2, [None] * 40), (-3, [float("nan")] * 40), (-4, [float("inf")] + [0.0] * 39), (-5, [])]
    table = spark.createDataFrame(rows + odd, VECTORS).selectExpr("*", "1 as size", "2 as n")
    got = whiten(table.repartition(5)).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 900 * 32 and (got.n == 900).all() and got.identity_error.max() < 1e-9

    x = np.floor(64 * c).astype(np.int64) + 1_000_000
    deviation = ((900 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert (got.deviation.to_numpy().reshape(900, 32) == deviation[:, None]).all()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 900)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    want = centred @ vectors / np.sqrt(values)
    white = got.whitened.to_numpy().reshape(900, 32)
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-7)
    assert np.allclose(got.explained.to_numpy()[:32], values / np.trace(centred.T @ centred / 900))


def test_odd_tables(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], VECTORS)).collect() == []
    mixed = [(1, [0.0]), (2, [1.0]), (3, [0.0, 1e15]), (3, [0.0, -1e15]), (None, [0.0, 0.0])]
    got = {(r.vec_id, r.component, r.n, r.deviation, round(abs(r.whitened), 9)) for r in whiten(spark.createDataFrame(mixed, VECTORS)).collect()}
    assert got == {(1, 1, 2, 4096, 1.0), (2, 1, 2, 4096, 1.0), (3, 1, 3, None, 1.224744871), (None, 1, 3, 0, 0.0)}
