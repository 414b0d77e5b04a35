"""Recall against a comparison with all vectors, order, ties and odd vectors."""

from __future__ import annotations

import numpy as np

from tabguard.llm import vector_search as search
from tabguard.sources.tables import read_table


def plain(vectors, queries):
    """The nearest ids of each query, from ``vectors`` as a dict of arrays."""
    ids = np.array(sorted(vectors))
    points = np.stack([vectors[i] for i in ids])
    found = {}
    for q in queries:
        scores = (points * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][: search.NEAREST]
        found[q] = [(int(ids[i]), scores[i]) for i in order]
    return found


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in read_table(spark, root, "embeddings").collect() if r.embedding and None not in r.embedding}
    vectors = {i: v for i, v in vectors.items() if np.isfinite(v).all() and v.any()}
    expected = plain(vectors, [i for i in vectors if i % 20 == 0])
    found = by_query(search.search_embeddings(spark, root).collect())
    assert found.keys() == expected.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / len(expected[q]) for q in expected]
    assert np.mean(hits) >= 0.93
    for q, rows in found.items():
        assert len(rows) == len(expected[q])
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
        assert all(abs(s - float((vectors[i] * vectors[q]).sum())) < 1e-12 for i, s in rows)


def test_outliers_and_small_groups_among_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(search, "LIST_SIZE", 32)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(60, 16))
    points = centres[rng.integers(0, 60, 10_000)] + 0.7 * rng.normal(size=(10_000, 16))
    points[:200] = np.repeat(1.5 * rng.normal(size=(20, 16)), 10, axis=0) + 0.001 * rng.normal(size=(200, 16))
    points[200:300] = 2 * rng.normal(size=(100, 16))
    vectors = dict(enumerate(points))
    asked = [*range(0, 300, 5), *range(300, 10_000, 100)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, vector array<double>")
    found = by_query(search.nearest_vectors(df, df.where(df.vec_id.isin(asked))).collect())
    expected = plain(vectors, asked)
    assert {len(found.get(q, [])) for q in asked} == {search.NEAREST}
    hits = {q: len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / search.NEAREST for q in asked}
    assert np.mean([hits[q] for q in asked if q < 300]) >= 0.95
    assert np.mean([hits[q] for q in asked if q >= 300]) >= 0.95


def test_the_graph_finds_the_lists_among_thousands():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(80, 16))[rng.integers(0, 80, 20_000)] + 0.7 * rng.normal(size=(20_000, 16))
    # A tight group far from everything, large enough for lists that are all near each other.
    points[:600] = 9 + 0.01 * rng.normal(size=(600, 16))
    lists = search.Lists.fit(points, 2000, float(np.linalg.norm(points, axis=1).max()))
    assert len(lists) >= 2000
    row, found, nearest = lists.place(points)
    sizes = np.bincount(found[nearest], minlength=len(lists))
    held = np.zeros((len(points), len(lists)), dtype=bool)
    held[row, found] = True
    asked = np.concatenate([np.arange(0, 600, 60), np.arange(600, 20_000, 200)])
    row, found = lists.search(points[asked], sizes)
    hits = []
    for i, q in enumerate(asked):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits.append(held[np.argsort(-scores)[: search.NEAREST]][:, found[row == i]].any(axis=1).mean())
    assert np.mean(hits) >= 0.95 and np.mean(hits[:10]) >= 0.9
    assert len(found) < 150 * len(asked)
    everything, _ = lists.graph.nearest(lists.lift(points[:2], lists.longest), len(lists))
    assert [len(set(r)) for r in everything.tolist()] == [len(lists)] * 2


def test_ties_lengths_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    good = {i: [1.0, 2.0] if i % 3 == 0 else rng.normal(size=2).tolist() for i in range(0, 90)}
    odd = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [float("nan"), 1.0]), (104, [float("inf"), 1.0]), (105, [None, 1.0]), (106, [1.0]), (None, [1.0, 2.0]), (3, good[3])]
    df = spark.createDataFrame([(i, v, 1) for i, v in [*good.items(), *odd]], "vec_id long, embedding array<float>, rank int")
    exact = {i: np.array(v, dtype=np.float32).astype(float) for i, v in good.items()}
    vectors = search.usable_vectors(df)
    found = by_query(search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect())
    expected = plain(exact, range(0, 90, 20))
    assert {q: [i for i, _ in rows] for q, rows in found.items()} == {q: [i for i, _ in rows] for q, rows in expected.items()}


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [3.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    vectors = search.usable_vectors(df)
    assert [tuple(r) for r in search.nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 3.0), (0, 2, 2, -1.0)]
    none = search.usable_vectors(df.limit(0))
    assert search.nearest_vectors(none, none).count() == 0
