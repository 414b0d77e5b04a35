"""Streaming jobs over the service tables, run until caught up.

Each function starts the stream over ``<root>/<table>.parquet`` with a
checkpoint in a fresh folder below the session's shared checkpoint folder,
processes everything available, and returns the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.operators import drift as D
from tabguard.operators import score as SC
from tabguard.operators import validate as V
from tabguard.plans.quality import feature_columns
from tabguard.sources.tables import read_table, run_dir
from tabguard.streaming import jobs as J

TRIGGER = "available_now"


def _source(spark: SparkSession, root: str, name: str) -> tuple[str, object]:
    path = f"{root.rstrip('/')}/{name}.parquet"
    return path, read_table(spark, root, name).schema


def stream_score_requests(spark: SparkSession, root: str, model_id: int = 103) -> DataFrame:
    path, schema = _source(spark, root, "requests")
    params = SC.scoring_params(read_table(spark, root, "models"), read_table(spark, root, "model_weights"))
    out = run_dir(spark, "stream_score")
    J.run(J.stream_score_requests(spark, path, schema, params, model_id, out, TRIGGER), TRIGGER)
    return spark.read.parquet(f"{out}/table").select("request_id", "prediction", "probability", "confidence", "error")


def stream_request_counts(spark: SparkSession, root: str) -> DataFrame:
    path, schema = _source(spark, root, "request_log")
    out = run_dir(spark, "stream_counts")
    J.run(J.stream_request_counts(spark, path, schema, out, "1 hour", TRIGGER), TRIGGER)
    return spark.read.parquet(f"{out}/table").select("window_start", "n_requests", "n_failed")


def stream_error_rate(spark: SparkSession, root: str, threshold: float = 0.05, min_calls: int = 20) -> DataFrame:
    path, schema = _source(spark, root, "request_log")
    out = run_dir(spark, "stream_errors")
    J.run(J.stream_request_counts(spark, path, schema, out, "5 minutes", TRIGGER, threshold, min_calls), TRIGGER)
    return spark.read.parquet(f"{out}/table").select(
        "window_start", F.col("n_requests").alias("n_calls"), "n_failed", "error_rate", "alert"
    )


def stream_latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    path, schema = _source(spark, root, "request_log")
    out = run_dir(spark, "stream_latency")
    J.run(J.stream_latency_histogram(spark, path, schema, out, TRIGGER), TRIGGER)
    return J.latest_histogram(spark, out)


def stream_serving_drift(spark: SparkSession, root: str) -> DataFrame:
    samples = read_table(spark, root, "samples")
    features = [c for c in feature_columns(samples) if c != "target"]
    baseline = D.column_means(samples, features).withColumnRenamed("mean", "baseline_mean")
    path, schema = _source(spark, root, "requests")
    out = run_dir(spark, "stream_drift")
    J.run(J.stream_serving_drift(spark, path, schema, baseline, len(features), out, TRIGGER), TRIGGER)
    return J.serving_drift_result(spark, out, baseline, features)


def stream_merge_outcomes(spark: SparkSession, root: str) -> DataFrame:
    path, schema = _source(spark, root, "outcomes")
    out = run_dir(spark, "stream_outcomes")
    J.run(J.stream_merge_outcomes(spark, path, schema, out, TRIGGER), TRIGGER)
    return spark.read.parquet(f"{out}/labels/latest").select(
        "request_id", "true_label", "labelled_at", "label_source", "n_versions"
    )


def stream_validate_batches(spark: SparkSession, root: str, contract: str = "samples_v1") -> DataFrame:
    path, schema = _source(spark, root, "samples")
    c = V.Contract.from_rules(read_table(spark, root, "schema_rules"), contract)
    out = run_dir(spark, "stream_validate")
    J.run(J.stream_validate_batches(spark, path, schema, c, out, TRIGGER), TRIGGER)
    # The stream has ended: its last batch is complete too.
    J.validate_completed(spark, spark.read.parquet(f"{out}/landing").drop("epoch"), c, out, final=True)
    t = spark.read.parquet(f"{out}/summaries")
    return t.select(
        F.col("batch_id").cast("long").alias("batch_id"),
        "n_rows", "schema_valid", "n_errors", "n_warnings", "has_baseline", "drift_detected", "drift_score",
    )
