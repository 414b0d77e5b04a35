"""Metrics are worked out from counts, so that rows are predicted once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabguard.operators import evaluate as EV
from tabguard.plans import serving


def test_every_row_is_predicted_once_for_a_report(spark):
    calls = spark.sparkContext.accumulator(0)

    def guess(x):
        calls.add(1)
        return x % 3

    scored = spark.range(60).select((F.col("id") % 2).alias("actual"), F.udf(guess, "long")("id").alias("predicted"))
    conf = EV.confusion(scored, [0, 1, 2])
    report = {r.row_label: r for r in EV.classification_report(conf).collect()}
    assert EV.headline_metrics(conf).first().n_evaluated == 60
    assert calls.value == 60
    assert {(r.actual, r.predicted): r.n_rows for r in conf.collect()} == {(a, p): 10 * (a < 2) for a in range(3) for p in range(3)}
    assert (report["0"].support, report["2"].support, report["macro avg"].support) == (30, 0, 60)


def test_ranking_models_does_not_score_requests_again(spark, tmp_path):
    now = dt.datetime(2026, 6, 1)
    tables = {
        "requests": ([(i, [float(i % 2)]) for i in range(8)] + [(7, [1.0])], "request_id long, features array<double>"),
        "outcomes": ([(i, i % 2, now, "made up") for i in range(8)], "request_id long, true_label long, labelled_at timestamp, label_source string"),
        "models": (
            [(m, f"v{m}", ["x"], [0, 1], [0.0], [1.0]) for m in (1, 2)],
            "model_id long, model_version string, feature_names array<string>, class_labels array<long>, scaler_mean array<double>, scaler_scale array<double>",
        ),
        # The second model knows the label, the first always says 0.
        "model_weights": (
            [(1, 0, 1.0, [0.0]), (1, 1, 0.0, [0.0]), (2, 0, 0.5, [0.0]), (2, 1, 0.0, [1.0])],
            "model_id long, class_label long, intercept double, weights array<double>",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    ranked = serving.compare_model_versions(spark, str(tmp_path))
    assert not [f for f in ranked.inputFiles() if "/requests.parquet" in f]
    assert [(r.model_id, r.n_evaluated, r.accuracy) for r in ranked.orderBy("rank").collect()] == [(2, 8, 1.0), (1, 8, 0.5)]
