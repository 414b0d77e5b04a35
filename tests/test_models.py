"""Laws of the trained models on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabguard.plans import models as M
from tabguard.plans import prepare as PP


def _check_laws(df, margin):
    rows = df.collect()
    assert rows
    for r in rows:
        p = r["probability"]
        assert all(0.0 <= x <= 1.0 for x in p)
        assert abs(sum(p) - 1.0) < 1e-6
        assert r["confidence"] == max(p)
        assert r["prediction"] == p.index(max(p))
    acc = sum(r["prediction"] == r["target"] for r in rows) / len(rows)
    counts = {}
    for r in rows:
        counts[r["target"]] = counts.get(r["target"], 0) + 1
    assert acc >= max(counts.values()) / len(rows) + margin


@pytest.mark.parametrize("algorithm", ["random_forest", "svm"])
def test_classifier_laws(spark, sf01, algorithm):
    _check_laws(M._train_and_predict(spark, sf01, algorithm), 0.15)


def test_logistic_regression_gradient_is_small(spark, sf01):
    import numpy as np

    p = M._prepared(spark, sf01)
    train = p.scaled().where(F.col("split") == "train").collect()
    x = np.array([[r[f] for f in p.features] for r in train])
    y = np.array([r["label_index"] for r in train])
    coef = {(c, t): v for c, t, v in M.train_logistic_regression(spark, sf01).select("class_label", "term", "coefficient").collect()}
    k = 3
    w = np.array([[coef[(c, f)] for f in p.features] for c in range(k)])
    b = np.array([coef[(c, "intercept")] for c in range(k)])
    z = x @ w.T + b
    z -= z.max(axis=1, keepdims=True)
    prob = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    onehot = np.eye(k)[y]
    grad_w = w + 1.0 * (prob - onehot).T @ x
    assert np.abs(grad_w).max() < 1e-3 * max(1.0, np.abs(w).max()) * len(y) ** 0.5


def test_split_rows_cover_kept_rows(spark, sf01):
    p = PP.prepare(spark, PP.distinct_samples(spark, sf01))
    rows = p.rows.groupBy("split").count().collect()
    assert {r["split"] for r in rows} == {"train", "test"}
    assert sum(r["count"] for r in rows) == p.kept.count()
