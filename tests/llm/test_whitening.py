"""Whitening against a plain singular value decomposition; all vectors are made up for the tests."""

import numpy as np
import pytest

from ledgerloom.llm import whitening


@pytest.mark.parametrize("rows, size", [(500, 24), (3, 8), (60, 90), (40, 1)])
def test_directions_equal_those_of_a_plain_solver(rows, size):
    x = np.random.default_rng(rows).normal(size=(rows, size)) * np.logspace(0, -4, size)
    x -= x.mean(axis=0)
    triangle = np.linalg.qr(np.vstack((x, np.zeros((size, size)))), mode="r")
    squares, directions, total = whitening.principal_directions(triangle, 16)
    _, values, plain = np.linalg.svd(x, full_matrices=False)
    assert len(squares) == min(16, rows - 1, size)
    assert np.allclose(squares, values[: len(squares)] ** 2, rtol=1e-12) and np.isclose(total, (values ** 2).sum())
    assert np.allclose(np.abs((plain[: len(squares)] * directions.T).sum(axis=1)), 1, atol=1e-10)


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([3.0, 3, 3, 2, 2, 0]), np.kron(np.eye(3), [[1, 0.5], [0, 1]])])
def test_equal_variances_get_perpendicular_directions(matrix):
    turned = matrix @ np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    squares, directions, _ = whitening.principal_directions(turned, 16)
    values = turned @ directions / np.sqrt(squares)
    assert len(squares) == np.linalg.matrix_rank(matrix) and np.allclose(values.T @ values, np.eye(len(squares)), atol=1e-12)


def test_tables_of_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e6
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "own") for i, v in enumerate([*x.tolist(), *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>, whitened string").repartition(7)
    sound = whitening.sound_vectors(frame)
    model = whitening.fit_whitening(sound, 4)
    got = whitening.whiten(sound, model).collect()
    assert sorted(r.vec_id for r in got) == list(range(300)) and whitening.identity_error(sound, model) < 1e-9
    values = np.array([r.whitened for r in sorted(got)])
    assert np.allclose(np.cov(values.T, bias=True), np.eye(4), atol=1e-9)
    assert np.isclose(model.explained.sum(), np.sort(np.linalg.eigvalsh(np.cov(x.T)))[:1:-1].sum() / np.trace(np.cov(x.T)))


def test_tables_without_any_spread(spark):
    frame = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, vector array<double>")
    for rows in (frame, frame.filter("vec_id < 0")):
        model = whitening.fit_whitening(whitening.sound_vectors(rows))
        assert [r.whitened for r in whitening.whiten(rows, model).collect()] == [[]] * rows.count()
        assert whitening.identity_error(rows, model) == 0
