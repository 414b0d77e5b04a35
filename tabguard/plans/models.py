"""Training, evaluation and batch scoring with the service's own models.

Training reads the train split of the preprocessing stage; evaluation and the
probability laws use its test split. Bundles are written below a folder the
caller names (the ``(spark, root)`` functions use a fresh folder below the
session's shared checkpoint folder).
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.operators import drift as D
from tabguard.operators import evaluate as EV
from tabguard.operators import prepare as PR
from tabguard.operators import profile as P
from tabguard.operators import train as TR
from tabguard.operators import validate as V
from tabguard.operators.ingest import table_exists
from tabguard.plans import prepare as PP
from tabguard.sources import bundles as B
from tabguard.sources import splits as SPL
from tabguard.sources.tables import read_table, run_dir


def _prepared(spark: SparkSession, root: str, scale_features: bool = True) -> PP.Prepared:
    return PP.prepare(spark, PP.distinct_samples(spark, root), scale_features=scale_features)


def _labels(p: PP.Prepared) -> list:
    return [r["label"] for r in p.labels.orderBy("label_index").collect()]


def train_bundle(spark: SparkSession, p: PP.Prepared, algorithm: str = "random_forest", params: dict | None = None) -> B.Bundle:
    model = TR.fit(p.scaled().where(F.col("split") == "train"), p.features, algorithm, params)
    return B.Bundle(model, p.params, _labels(p), p.features)


def test_predictions(bundle: B.Bundle, p: PP.Prepared) -> DataFrame:
    """One row per test row: target label, predicted label, probabilities, confidence."""
    return predictions(bundle, p.scaled().where(F.col("split") == "test"))


def predictions(bundle: B.Bundle, test: DataFrame) -> DataFrame:
    """As :func:`test_predictions`, for any scaled rows with a label index."""
    labels = F.array(*[F.lit(v) for v in bundle.labels])
    scored = TR.predict(bundle.classifier, test, bundle.labels)
    return scored.select(
        "row_id",
        F.get(labels, F.col("label_index").cast("int")).cast("long").alias("target"),
        "prediction",
        "probability",
        "confidence",
    )


def _train_and_predict(spark: SparkSession, root: str, algorithm: str) -> DataFrame:
    p = _prepared(spark, root)
    bundle = train_bundle(spark, p, algorithm)
    B.save_bundle(spark, bundle, f"{run_dir(spark, 'models')}/{algorithm}")
    return test_predictions(bundle, p)


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Forest of 100 trees, depth 10, leaves of at least 2 rows; test predictions."""
    return _train_and_predict(spark, root, "random_forest")


def train_svm_rbf(spark: SparkSession, root: str) -> DataFrame:
    """Approximate RBF-kernel SVM with calibrated probabilities; test predictions."""
    return _train_and_predict(spark, root, "svm")


def train_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """L2 multinomial logistic regression (C = 1) and its coefficients."""
    p = _prepared(spark, root)
    bundle = train_bundle(spark, p, "logistic_regression")
    B.save_bundle(spark, bundle, f"{run_dir(spark, 'models')}/logistic_regression")
    rows = TR.coefficients(bundle.classifier, [int(x) for x in bundle.labels])
    return spark.createDataFrame(rows, "class_label long, term string, coefficient double")


def train_classifier(spark: SparkSession, root: str, algorithm: str = "random_forest", out_dir: str | None = None) -> DataFrame:
    """Train the configured classifier, save the bundle and training metrics."""
    p = _prepared(spark, root)
    bundle = train_bundle(spark, p, algorithm)
    out = out_dir or run_dir(spark, "training")
    B.save_bundle(spark, bundle, f"{out}/bundle")
    preds = test_predictions(bundle, p)
    save_training_metrics(spark, bundle, p.scaled().where(F.col("split") == "train"), f"{out}/train_metrics")
    return preds


def save_training_metrics(spark: SparkSession, bundle: B.Bundle, train: DataFrame, path: str) -> None:
    """Algorithm, hyperparameters and accuracy on the training rows as one JSON document."""
    right = (F.col("prediction") == F.col("target")).cast("double")
    accuracy = predictions(bundle, train).agg(F.avg(right)).first()[0]
    metrics = {"algorithm": bundle.classifier.algorithm, "params": bundle.classifier.params, "train_accuracy": accuracy}
    spark.createDataFrame([(json.dumps(metrics, sort_keys=True, default=float),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def evaluate_bundle(spark: SparkSession, bundle: B.Bundle, p: PP.Prepared, out_dir: str) -> DataFrame:
    """Confusion matrix, per-class report and headline metrics of a bundle on the test split."""
    return save_evaluation(bundle, test_predictions(bundle, p), out_dir)


def save_evaluation(bundle: B.Bundle, preds: DataFrame, out_dir: str) -> DataFrame:
    conf = EV.confusion(preds.select(F.col("target").alias("actual"), F.col("prediction").alias("predicted")), bundle.labels)
    conf.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    rows = EV.evaluation_rows(conf)
    report = EV.classification_report(conf)
    report.coalesce(1).write.mode("overwrite").json(f"{out_dir}/classification_report")
    EV.headline_metrics(conf).coalesce(1).write.mode("overwrite").json(f"{out_dir}/metrics")
    return rows


def evaluate_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the saved default bundle (reloaded from storage) on the test split."""
    p = _prepared(spark, root)
    out = run_dir(spark, "evaluation")
    B.save_bundle(spark, train_bundle(spark, p), f"{out}/bundle")
    bundle = B.load_bundle(spark, f"{out}/bundle")
    return evaluate_bundle(spark, bundle, p, f"{out}/evaluation")


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Save the default bundle, reload it and report what it holds."""
    p = _prepared(spark, root)
    path = f"{run_dir(spark, 'models')}/bundle"
    B.save_bundle(spark, train_bundle(spark, p), path)
    return B.load_bundle(spark, path).info(spark)


def score_with_trained_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every distinct request with the saved default bundle."""
    p = _prepared(spark, root)
    path = f"{run_dir(spark, 'models')}/bundle"
    B.save_bundle(spark, train_bundle(spark, p), path)
    bundle = B.load_bundle(spark, path)
    req = read_table(spark, root, "requests").dropDuplicates(["request_id"])
    return B.score_vectors(bundle, req)


def measure_run(spark: SparkSession, samples: DataFrame, contract: V.Contract, out: str, baseline: str | None) -> DataFrame:
    """The findings on ``samples``; report and profile are written below ``out``.

    With the folder of an earlier profile as ``baseline``, so is the drift from it.
    """
    V.validation_report(spark, samples, contract).coalesce(1).write.mode("overwrite").json(f"{out}/report")
    P.describe_numeric(samples, P.profile_columns(samples)).coalesce(1).write.mode("overwrite").parquet(f"{out}/profile")
    if baseline:
        drift = D.profile_drift(spark.read.parquet(baseline), spark.read.parquet(f"{out}/profile"), contract.threshold("drift", 0.1))
        drift.coalesce(1).write.mode("overwrite").parquet(f"{out}/drift")
    return V.schema_findings(spark, samples, contract).unionByName(V.data_findings(samples, contract).drop("bound"))


def validate_run(spark: SparkSession, samples: DataFrame, contract: V.Contract, out: str) -> DataFrame:
    """As :func:`measure_run`, against the profile of the last call with the same ``out``, which is replaced last."""
    baseline = f"{out}/baseline"
    findings = measure_run(spark, samples, contract, out, baseline if table_exists(spark, baseline) else None)
    spark.read.parquet(f"{out}/profile").write.mode("overwrite").parquet(baseline)
    return findings


class RunReplaced(RuntimeError):
    """Raised by a run that ends after a newer one has started."""


@dataclass
class RunLog:
    """Runs that started and finished below a folder, as an append-only table.

    The newest run that started is the active one, so a run that was stopped
    needs no clean-up. The newest that finished is the current one.
    """

    spark: SparkSession
    path: str

    def note(self, run: str, event: str) -> None:
        row = [(run, event, time.time_ns())]
        self.spark.createDataFrame(row, "run string, event string, at long").coalesce(1).write.mode("append").parquet(self.path)

    def last(self, event: str) -> str | None:
        if not table_exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path).where(F.col("event") == event).agg(F.max_by("run", "at")).first()[0]


def run_training_job(
    spark: SparkSession,
    root: str,
    contract: str = "samples_v2",
    algorithm: str = "random_forest",
    out_dir: str | None = None,
    fail_on: str = "error",
) -> DataFrame:
    """Validate, gate, preprocess, train and evaluate as one application.

    All of samples is validated as one run. A gate that fails by ``fail_on``
    raises before anything but the validation is written. Every run writes to a
    folder of its own below ``out_dir`` and becomes the current one when all is
    there. So a run that stops halfway changes nothing: the next one starts over
    and again measures drift from the last that finished. Of two runs at a time
    the older one fails.
    """
    out, run = out_dir or run_dir(spark, "training_job"), uuid.uuid4().hex
    log, here = RunLog(spark, f"{out}/log"), f"{out}/runs/{run}"
    log.note(run, "started")
    before = log.last("finished")
    samples = read_table(spark, root, "samples")
    c = V.Contract.from_rules(read_table(spark, root, "schema_rules"), contract)
    findings = measure_run(spark, samples, c, f"{here}/validation", f"{out}/runs/{before}/validation/profile" if before else None)
    V.enforce_gate(V.gate(findings, fail_on))

    PP.preprocess_job(spark, PP.distinct_samples(spark, root), f"{here}/preprocess")
    split = lambda name: SPL.read_split(spark, f"{here}/preprocess/splits", name)
    features = SPL.read_feature_names(spark, f"{here}/preprocess/splits")
    scaler = PR.scaler_params(spark.read.parquet(f"{here}/preprocess/scaler"))
    labels = [r.label for r in spark.read.parquet(f"{here}/preprocess/labels").orderBy("label_index").collect()]
    B.save_bundle(spark, B.Bundle(TR.fit(split("train"), features, algorithm), scaler, labels, features), f"{here}/bundle")
    bundle = B.load_bundle(spark, f"{here}/bundle")
    save_training_metrics(spark, bundle, split("train"), f"{here}/train_metrics")
    rows = save_evaluation(bundle, predictions(bundle, split("test")), f"{here}/evaluation")
    if log.last("started") != run:
        raise RunReplaced("a newer run has started; this one's outputs are not made current")
    log.note(run, "finished")
    return rows
