"""Codes against a comparison with every entry, ties and vectors that take no part."""

from __future__ import annotations

import hashlib

import numpy as np

from tabguard.llm import vector_codes as codes

ROWS = "vec_id long, embedding array<float>, label int"


def plain(vectors: np.ndarray, rounds: int = 4):
    """Codes, errors and digest for vectors in the order of their ids."""
    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64).reshape(len(vectors), 4, -1)
    books = x[:256].transpose(1, 0, 2).copy()
    nearest = lambda p: ((x[:, p, None] - books[p][None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(4):
            own = nearest(p).argmin(axis=1)
            for k in np.unique(own):
                books[p, k] = x[own == k, p].sum(axis=0) // (own == k).sum()
    distance = [nearest(p) for p in range(4)]
    code = ["".join(f"{d[i].argmin():02x}" for d in distance) for i in range(len(x))]
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    return code, sum(d.min(axis=1) for d in distance), digest


def test_same_as_comparing_with_all(spark):
    rng = np.random.default_rng(5)
    # Few distinct values, so many entries are equally near and some are equal.
    vectors = rng.integers(-3, 3, (700, 8)).astype(np.float32) / 1024
    labels = [None if i % 5 == 0 else i % 3 for i in range(700)]
    rows = spark.createDataFrame([(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels))], ROWS)
    found = codes.compress(rows.repartition(5)).toPandas().sort_values("vec_id")
    code, error, digest = plain(vectors)
    assert found["code"].tolist() == code and found["error"].tolist() == error.tolist()
    assert set(found["codebooks_sha256"]) == {digest}
    sums = {k: sum(int(e) for e, other in zip(error, labels) if other == k) for k in set(labels)}
    assert found["label_error"].tolist() == [sums[k] for k in labels]


def test_search_finds_the_nearest_entry():
    rng = np.random.default_rng(6)
    entries, parts = rng.integers(-500, 500, (256, 16)), rng.integers(-600, 600, (3000, 16))
    index, distance = codes.Codebook(entries).nearest(parts)
    every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_vectors_that_take_no_part(spark):
    good = [(7, [0.5, -0.25, 1.0, 2.0], None), (8, [0.5, -0.25, 1.0, 2.0], 1), (None, [0.0, 0.0, 0.0, 0.0], 1)]
    odd = [(1, None, 1), (2, [], 1), (3, [1.0, None, 2.0, 0.0], 1), (4, [float("nan"), 0.0, 0.0, 0.0], 1), (5, [1.0, 2.0], 1)]
    found = codes.compress(spark.createDataFrame(good + odd, ROWS)).toPandas().sort_values("vec_id")
    # Equal vectors have the lower of two equal entries.
    assert found["code"].tolist() == ["00000000", "00000000", "02020202"]
    assert found["error"].tolist() == [0, 0, 0]
    assert codes.compress(spark.createDataFrame([], ROWS)).count() == 0


def test_table(spark, sf01):
    found = codes.compress_embeddings(spark, sf01)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert found.select("vec_id").distinct().count() == found.count() > 400
