"""Putting a new model into production only if it beats the one that is there."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.operators import evaluate as EV
from tabguard.plans import selection as SE
from tabguard.plans import serving as SV
from tabguard.plans.models import RunLog
from tabguard.plans.prepare import KEY, TARGET
from tabguard.sources import bundles as B
from tabguard.sources.tables import read_table, run_dir


def champion_id(models: DataFrame, weights: DataFrame) -> int | None:
    """The production model that was trained last, of those that have weights."""
    scorable = models.where(F.col("status") == "production").join(weights, "model_id", "left_semi")
    newest = scorable.orderBy(F.desc("trained_at"), F.desc("model_id")).first()
    return newest and newest.model_id


def decide(champion: float | None, challenger: float) -> tuple[str, str]:
    """New statuses of champion and challenger by their accuracies. A tie keeps the champion."""
    return ("archived", "production") if champion is None or challenger > champion else ("production", "staging")


def registry_row(spark: SparkSession, models: DataFrame, bundle: B.Bundle, model_id: int, status: str) -> DataFrame:
    """A trained model as a row of the registry."""
    mean, scale = zip(*[map(float, bundle.scaler[f]) for f in bundle.features])
    now = datetime.now(timezone.utc)
    row = {
        "model_id": model_id,
        "model_version": f"clf-{now:%Y.%m}.{model_id}",
        "algorithm": bundle.classifier.algorithm,
        "params": json.dumps(bundle.classifier.params, sort_keys=True, default=float),
        "trained_at": now,
        "status": status,
        "feature_names": bundle.features,
        "class_labels": [int(label) for label in bundle.labels],
        "scaler_mean": list(mean),
        "scaler_scale": list(scale),
    }
    return spark.createDataFrame([tuple(row[c] for c in models.columns)], models.schema)


def read_registry(spark: SparkSession, out_dir: str) -> DataFrame:
    """The registry that the last complete promotion left below ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/registry/{RunLog(spark, f'{out_dir}/promotions').last('finished')}")


def promote_challenger(spark: SparkSession, root: str, algorithm: str = "random_forest", out_dir: str | None = None) -> DataFrame:
    """Train on all samples, compare with the production model on the same labelled requests, and promote the better one.

    The model is saved below ``out_dir``. So is the registry, as a new version
    that :func:`read_registry` only finds once all of it is written.
    """
    out = out_dir or run_dir(spark, "promotion")
    models, requests, outcomes = (read_table(spark, root, t) for t in ("models", "requests", "outcomes"))
    champion = champion_id(models, read_table(spark, root, "model_weights"))
    new_id = (models.agg(F.max("model_id")).first()[0] or 0) + 1

    samples, features = SE.usable_samples(read_table(spark, root, "samples"))
    bundle = SE.fit_rows(samples, features, algorithm)
    B.save_bundle(spark, bundle, f"{out}/models/model_id={new_id}")
    predicted = SE.predict_rows(bundle, SE.feedback_rows(requests, outcomes, features), [KEY, TARGET])
    found = EV.headline_metrics(EV.confusion(predicted, bundle.labels, TARGET, "prediction")).first()
    now = EV.headline_metrics(SV.confusion_matrix(spark, root, champion)).first() if champion is not None else None

    old_status, new_status = decide(now and now.accuracy, found.accuracy)
    status = F.when(F.col("model_id") == champion, old_status).otherwise(F.col("status")) if champion is not None else F.col("status")
    run = uuid.uuid4().hex
    registry = models.withColumn("status", status).unionByName(registry_row(spark, models, bundle, new_id, new_status))
    registry.coalesce(1).write.parquet(f"{out}/registry/{run}")
    RunLog(spark, f"{out}/promotions").note(run, "finished")

    rows = [("challenger", new_id, found.n_evaluated, found.accuracy, found.macro_f1, new_status)]
    if now:
        rows.append(("champion", champion, now.n_evaluated, now.accuracy, now.macro_f1, old_status))
    return spark.createDataFrame(rows, "role string, model_id long, n_evaluated long, accuracy double, macro_f1 double, status string")
