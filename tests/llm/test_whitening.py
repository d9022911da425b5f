"""Whitening against a dense decomposition of the same vectors."""

import numpy as np

from holdwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def rows_of(vectors):
    return [(k, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for k, v in enumerate(vectors)]


def check(spark, vectors, most):
    usable = {k: v for k, v in enumerate(vectors) if v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v)}
    whole = np.array([[int(np.floor(64 * float(np.float32(x)))) + 1_000_000 for x in v] for v in usable.values()])
    n, sums = len(whole), whole.sum(axis=0)
    centred = (n * whole - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    rank = int((values > 1e-9 * values.max()).sum())
    k = min(most, rank)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    found = whitening.whitened(spark.createDataFrame(rows_of(vectors), SCHEMA), components=most).collect()
    assert len(found) == n * k
    grid = np.zeros((n, k))
    place = {vec_id: row for row, vec_id in enumerate(usable)}
    deviations = ((n * whole - sums) ** 2).sum(axis=1)
    for r in found:
        grid[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == deviations[place[r.vec_id]] and r.identity_error < 1e-9
        assert abs(r.explained / (values[r.component - 1] / np.trace(centred.T @ centred / n)) - 1) < 1e-9
    return grid, centred @ axes / np.sqrt(values)


def test_whitened_equals_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    plain = rng.standard_normal((300, 12)) * np.linspace(0.3, 2, 12) + 5
    vectors = [*plain, None, [], [None] * 12, [1.0] * 11 + [float("nan")], [float("inf")] * 12, plain[0]]
    found, expected = check(spark, vectors, 5)
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-8


def test_vectors_without_full_rank(spark):
    rng = np.random.default_rng(4)
    flat = rng.integers(-3, 4, (200, 2)) @ np.array([[1, 0, 1, 0, 2], [0, 1, 0, 3, 0]])
    found, _ = check(spark, list(flat), 4)
    assert np.abs(found.T @ found / len(found) - np.eye(2)).max() < 1e-9


def test_equal_deviations_in_several_directions(spark):
    corners = [np.array([a, b, c, d]) for a in (0, 1) for b in (0, 1) for c in (0, 1) for d in (0, 1)]
    found, _ = check(spark, corners, 4)
    assert np.abs(found.T @ found / len(found) - np.eye(4)).max() < 1e-9


def test_nothing_to_whiten(spark):
    for vectors in ([], [None, []], [[1.0, 2.0]] * 3):
        assert whitening.whitened(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect() == []
