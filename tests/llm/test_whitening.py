"""Whitened embeddings against numpy's own eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from flightmart.llm import whitening

SCHEMA = "vec_id long, embedding array<double>"


def test_equals_a_direct_computation(spark):
    random = np.random.default_rng(1)
    data = random.normal(size=(700, 12)) @ random.normal(size=(12, 12)) * 0.3
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [5.0] * 13), (905, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(3, data[3].tolist())] + odd
    got = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(4), 8).collect()
    x = np.floor(1024 * np.vstack([data, data[3]])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert all(r.deviation == deviation[r.vec_id] for r in got)
    for c in range(1, 9):
        own = sorted((r.vec_id, r.whitened) for r in got if r.component == c)
        want = sorted(zip([*range(700), 3], centred @ vectors[:, -c] / np.sqrt(values[-c])))
        sign = np.sign(own[0][1] * want[0][1])
        assert np.allclose([w for _, w in own], [sign * w for _, w in want], atol=1e-8)
        assert np.isclose(next(r.explained for r in got if r.component == c), values[-c] / values.sum(), rtol=1e-10)
    assert got[0].identity_error < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 0], [1e6, 1e-3, 1e-3, 0, 0], [3, 2.9999999999, 2, 1, 0.5], [0, 0, 0, 0, 0], [7]])
def test_close_equal_and_zero_eigenvalues(values):
    basis = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values), len(values))))[0]
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 8)
    assert np.allclose(found, [v for v in values if v > 0], rtol=1e-6, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(values, default=1) + 1e-300)


def test_counts_tell_eigenvalues_above_a_shift():
    matrix = np.random.default_rng(2).normal(size=(30, 30))
    matrix = matrix @ matrix.T
    parts = whitening.tridiagonal(matrix)
    values = np.linalg.eigvalsh(matrix)
    assert all(whitening.count_above(*parts, s) == (values > s).sum() for s in (values[1:] + values[:-1]) / 2)


def test_tables_without_variance(spark):
    assert whitening.whitened_components(spark.createDataFrame([], SCHEMA)).collect() == []
    same = [(i, [0.5, 0.25]) for i in range(3)]
    assert whitening.whitened_components(spark.createDataFrame(same, SCHEMA)).collect() == []
    # One direction only: one component.
    line = [(i, [float(i), 2.0 * i]) for i in range(4)]
    assert {r.component for r in whitening.whitened_components(spark.createDataFrame(line, SCHEMA)).collect()} == {1}


def test_huge_deviations_are_null(spark, monkeypatch):
    rows = spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 1.0]), (3, [0.0, 0.5])], SCHEMA)
    assert None in {r.deviation for r in whitening.whitened_components(rows).collect()}
