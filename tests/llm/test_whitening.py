"""Whitened embeddings against numpy's own eigen solver, on made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest

from dutyframe.llm.whitening import symmetric_eigen, whiten

SCHEMA = "vec_id long, n string, embedding array<float>"


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(1).standard_normal((50, 64)).T), np.cov(np.random.default_rng(2).standard_normal((9, 30)).T),
    np.eye(5), np.ones((6, 6)), np.zeros((3, 3)), np.kron(np.eye(3), [[2.0, 1.0], [1.0, 2.0]]), np.diag([0.0, 0.0, 5.0]) + 1e-9, np.array([[4.0]])])
def test_eigenvectors_come_from_polar_factors(matrix):
    values, vectors = symmetric_eigen(matrix)
    scale = max(1.0, np.abs(matrix).max()) * len(matrix)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale


def test_rows_equal_a_plain_computation(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    vectors[100:200] = vectors[0]  # a third of the rows is one vector
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] + [0.0] * 11), (905, [1.0] * 5), (906, [3e38] * 12)]
    rows = [(i, "x", v.tolist()) for i, v in enumerate(vectors)] + [(i, None, v) for i, v in odd] + [(7, "again", vectors[7].tolist())]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=8).collect()
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    x = np.vstack([x, x[7]])
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((x - total / n).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 8 * n and {r.vec_id for r in got} == set(range(300))
    white = (x - total / n) @ axes / np.sqrt(values)
    signs = {r.component: np.sign(r.whitened * white[5, r.component - 1]) for r in got if r.vec_id == 5}
    for r in got:
        k = r.component - 1
        assert (r.n, int(r.deviation)) == (n, sum((n * int(a) - int(t)) ** 2 for a, t in zip(x[r.vec_id], total)))
        assert abs(r.whitened * signs[r.component] - white[r.vec_id, k]) < 1e-9
        assert abs(r.explained - values[k] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_deviation_is_exact_beyond_machine_integers(spark):
    rows = [(1, "", [1e6, 2.0]), (2, "", [-1e8, 3.0]), (3, "", [5e8, 4.0])]
    x = [[int(c * 1024) + 100_000 for c in v] for _, _, v in rows]
    total = [sum(c) for c in zip(*x)]
    got = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, "vec_id long, n string, embedding array<double>")).collect()}
    assert got == {i + 1: int(sum((3 * Fraction(a) - t) ** 2 for a, t in zip(v, total))) for i, v in enumerate(x)}


def test_tables_without_variance_or_rows(spark):
    same = whiten(spark.createDataFrame([(1, "", [1.0, 2.0]), (2, "", [1.0, 2.0])], SCHEMA)).collect()
    assert len(same) == 4 and all((r.n, r.deviation, r.whitened, r.explained, r.identity_error) == (2, 0, None, None, None) for r in same)
    flat = whiten(spark.createDataFrame([(1, "", [1.0, 2.0]), (2, "", [2.0, 2.0])], SCHEMA)).collect()
    assert {(r.component, r.whitened is None) for r in flat} == {(1, False), (2, True)}
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == whiten(spark.createDataFrame([(1, "", None)], SCHEMA)).count() == 0
