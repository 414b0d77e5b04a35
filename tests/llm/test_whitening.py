"""Whitened vectors against a full eigendecomposition, and vectors that take no part."""

from __future__ import annotations

import numpy as np

from tabguard.llm import whitening

ROWS = "vec_id long, embedding array<float>, label int"


def plain(vectors: np.ndarray, wanted: int):
    """Eigenvalues and whitened coordinates from the whole covariance."""
    x = np.floor(64 * vectors.astype(np.float64)) + 1_000_000
    c = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(c.T @ c / len(c))
    values, axes = values[::-1][:wanted], axes[:, ::-1][:, :wanted]
    return values, c @ axes / np.sqrt(values), (c**2).sum() / len(c)


def check(found, ids, vectors, components):
    values, whitened, trace = plain(vectors, components)
    found = found.sort_values(["vec_id", "component"])
    got = found["whitened"].to_numpy().reshape(len(ids), components)
    got = got * np.sign((got * whitened).sum(axis=0))
    assert np.allclose(got, whitened, atol=1e-8)
    assert np.allclose(found["explained"].to_numpy()[:components], values / trace, rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_same_as_full_decomposition(spark):
    rng = np.random.default_rng(3)
    # More directions than are iterated, with variances that fall slowly.
    vectors = (rng.standard_normal((400, 70)) * np.linspace(3, 1, 70)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], ROWS)
    found = whitening.whiten(rows).toPandas()
    assert len(found) == 400 * 32
    check(found, range(400), vectors, 32)
    x = np.floor(64 * vectors.astype(np.float64)).astype(int) + 1_000_000
    exact = ((400 * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    assert found.groupby("vec_id")["deviation"].first().tolist() == exact.tolist()


def test_steep_spectrum(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 60)) * 4000.0 / 1.15 ** np.arange(60)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], ROWS)
    check(whitening.whiten(rows).toPandas(), range(300), vectors, 32)


def test_vectors_that_take_no_part(spark):
    good = [[1.0, 2.0, 0.5], [0.0, -1.0, 0.5], [3.0, 0.5, 0.5], [3.0, 0.5, 0.5]]
    odd = [None, [], [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, None) for i, v in enumerate(good + odd)], ROWS)
    found = whitening.whiten(rows).toPandas()
    # The third entry never changes, so there are two components. Equal vectors count each.
    assert sorted(found["vec_id"].unique()) == [0, 1, 2, 3] and found["component"].max() == 2
    assert (found["n"] == 4).all()
    check(found, range(4), np.array(good), 2)


def test_nothing_to_whiten(spark):
    assert whitening.whiten(spark.createDataFrame([], ROWS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], ROWS)).count() == 0


def test_deviation_beyond_a_long():
    assert whitening._deviation(np.array([[1 << 32, 1], [1, 2]])).to_pylist() == [None, 5]


def test_table(spark, sf01):
    found = whitening.whiten_embeddings(spark, sf01)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.agg({"identity_error": "max"}).first()[0] < 1e-4
