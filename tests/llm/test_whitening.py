"""Whitened components against numpy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from bytefam.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int, n string"
ODD = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [3e38] * 12, [1.0, 2.0]]


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 3, "c") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def fixed(vectors):
    return np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 100_000


def test_components_equal_those_of_numpy(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((400, 12)) * np.linspace(1, 3, 12) + 4).tolist()
    vectors += [vectors[0]] * 5
    found = whitening.whiten(table(spark, vectors + ODD)).toPandas().sort_values(["vec_id", "component"])
    x, n = fixed(vectors), len(vectors)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    expected = (x - x.sum(0) / n) @ axes[:, :3:-1] / np.sqrt(values[:3:-1])
    mine = found["whitened"].to_numpy().reshape(n, 8)
    assert np.allclose(mine * np.sign((mine * expected).sum(0)), expected, atol=1e-9)
    assert found["vec_id"].tolist() == np.repeat(np.arange(n), 8).tolist() and set(found["n"]) == {n}
    assert found["deviation"].tolist() == np.repeat(((n * x - x.sum(0)) ** 2).sum(1), 8).tolist()
    assert np.allclose(found["explained"][:8], values[:3:-1] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1, 1, 0], [1, 1, 1, 1], [3], [2, 1], [1e9, 1, 1e-9], [0, 0, 0]])
def test_close_and_equal_eigenvalues_get_orthogonal_vectors(values):
    axes = np.linalg.qr(np.random.default_rng(6).standard_normal((len(values), len(values))))[0]
    matrix = axes * values @ axes.T
    for given in (matrix, np.diag(np.array(values, float))):
        found, vectors = whitening.leading_components(given, len(values))
        scale = max(values) or 1
        assert np.allclose(found, values, atol=1e-13 * scale)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(given @ vectors.T, vectors.T * found, atol=1e-12 * scale)


@pytest.mark.parametrize("vectors, components", [([], 0), (ODD[:3], 0), ([[1.0, 2.0]] * 4, 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0], [3.0, 6.0], [2.0, 4.0]], 1)])
def test_only_components_with_variance_are_returned(spark, vectors, components):
    found = whitening.whiten(table(spark, vectors)).collect()
    assert len(found) == components * len(vectors)
    assert len({r.component for r in found}) == components


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[1 << 30, 0], [5, 5]])
    assert whitening.squared_deviation(x, 4, np.array([20, 20])).to_pylist() == [None, 0]
