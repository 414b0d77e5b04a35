"""Scoring and service-monitoring jobs over ``requests``, ``request_log``,
``outcomes`` and the model registry (``models``, ``model_weights``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.functions.columns import utc_date
from tabguard.operators import evaluate as EV
from tabguard.operators import score as SC
from tabguard.operators import serving as SV
from tabguard.sources.tables import read_table, run_dir, stored

PRODUCTION_MODEL = 103
WIDTH = 20


def _requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per request: re-sent copies collapse."""
    return read_table(spark, root, "requests").dropDuplicates(["request_id"])


def _params(spark: SparkSession, root: str) -> DataFrame:
    return SC.scoring_params(read_table(spark, root, "models"), read_table(spark, root, "model_weights"))


def _feature_names(spark: SparkSession, root: str, width: int = WIDTH) -> list[str]:
    return [f"feature_{i}" for i in range(width)]


# --- request checks and scoring --------------------------------------------


def check_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per request: expected and received vector length and the first error."""
    return SC.check_requests(read_table(spark, root, "requests"), WIDTH)


def widen_request_features(spark: SparkSession, root: str) -> DataFrame:
    """Request vectors spread into ``feature_0``... columns."""
    return SC.widen(_requests(spark, root), _feature_names(spark, root), carry=("request_id", "client_id", "received_at"))


def scale_requests(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Valid request vectors standardised with a registered model's scaler."""
    row = read_table(spark, root, "models").where(F.col("model_id") == model_id).collect()
    if not row:
        raise ValueError(f"model {model_id} is not registered")
    return SC.scale_vectors(_requests(spark, root), row[0], WIDTH)


def score_requests(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Every request scored with one registered linear model, or its error."""
    req = _requests(spark, root).withColumn("model_id", F.lit(model_id).cast("long"))
    scored = SC.score_with_params(req, _params(spark, root), check_registry=False)
    return scored.select("request_id", "prediction", "probability", "confidence", "error")


def score_by_requested_version(spark: SparkSession, root: str) -> DataFrame:
    """Every request scored with the model version it asked for."""
    params = _params(spark, root)
    versions = read_table(spark, root, "models").select(
        F.col("model_version").alias("_v"), F.col("model_id").alias("model_id")
    )
    req = _requests(spark, root).join(F.broadcast(versions), F.col("model_version") == F.col("_v"), "left").drop("_v")
    scored = SC.score_with_params(req, params)
    return scored.select("request_id", "model_id", "prediction", "probability", "confidence", "error")


def model_info(spark: SparkSession, root: str) -> DataFrame:
    """Registry entries: type, features, classes and whether their parts agree."""
    models = read_table(spark, root, "models")
    params = _params(spark, root).select("model_id", "scorable")
    return models.join(params, "model_id").select(
        "model_id",
        "model_version",
        F.col("algorithm").alias("model_type"),
        F.size("feature_names").alias("feature_count"),
        "feature_names",
        F.size("class_labels").alias("n_classes"),
        "scorable",
    )


# --- evaluation against ground truth ----------------------------------------


def _class_labels(spark: SparkSession, root: str, model_id: int) -> list:
    row = read_table(spark, root, "models").where(F.col("model_id") == model_id).select("class_labels").collect()
    if not row:
        raise ValueError(f"model {model_id} is not registered")
    return sorted(row[0][0])


def evaluated_requests(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Requests scored without error that have a usable latest label."""
    scored = score_requests(spark, root, model_id).where(F.col("error").isNull())
    labels = EV.latest_labels(read_table(spark, root, "outcomes")).where(F.col("true_label").isNotNull())
    return scored.join(labels.select("request_id", F.col("true_label").alias("actual")), "request_id").select(
        "request_id", "actual", F.col("prediction").alias("predicted")
    )


def confusion_matrix(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    return EV.confusion(evaluated_requests(spark, root, model_id), _class_labels(spark, root, model_id))


def classification_report(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    return EV.classification_report(confusion_matrix(spark, root, model_id))


def evaluate_metrics(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL, out_dir: str | None = None) -> DataFrame:
    """Headline metrics of a model, saved as a JSON report and read back from it."""
    head = EV.headline_metrics(confusion_matrix(spark, root, model_id)).select(F.lit(model_id).cast("long").alias("model_id"), "*")
    path = f"{out_dir or run_dir(spark, 'metrics')}/model_id={model_id}"
    head.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(head.schema).json(path)


def compare_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every linear model evaluated on the same labelled requests, ranked by accuracy."""
    params = _params(spark, root)
    linear = [r["model_id"] for r in read_table(spark, root, "model_weights").select("model_id").distinct().collect()]
    # Each request fans out once per linear model (a handful), then joins its
    # model's parameters by key.
    req = _requests(spark, root).withColumn(
        "model_id", F.explode(F.array(*[F.lit(m).cast("long") for m in sorted(linear)]))
    )
    scored = SC.score_with_params(req, params, check_registry=False).where(F.col("error").isNull())
    labels = EV.latest_labels(read_table(spark, root, "outcomes")).where(F.col("true_label").isNotNull())
    ev = scored.join(labels.select("request_id", F.col("true_label").alias("actual")), "request_id")
    per_model = ev.groupBy("model_id", "actual", F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # Three counts below are read from these few rows; without this, each would score all requests again.
    per_model = stored(per_model, "model_counts")
    support = per_model.groupBy("model_id", F.col("actual").alias("c")).agg(F.sum("n_rows").alias("sup"))
    predicted = per_model.groupBy("model_id", F.col("predicted").alias("c")).agg(F.sum("n_rows").alias("pred"))
    tp = per_model.where(F.col("actual") == F.col("predicted")).select("model_id", F.col("actual").alias("c"), F.col("n_rows").alias("tp"))
    classes = params.select("model_id", F.explode("class_labels").alias("c"))
    pc = (
        classes.join(support, ["model_id", "c"], "left")
        .join(predicted, ["model_id", "c"], "left")
        .join(tp, ["model_id", "c"], "left")
        .fillna(0, ["sup", "pred", "tp"])
    )
    prec = F.coalesce(F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")), F.lit(0.0))
    rec = F.coalesce(F.when(F.col("sup") > 0, F.col("tp") / F.col("sup")), F.lit(0.0))
    pc = pc.withColumn("p", prec).withColumn("r", rec).withColumn(
        "f1", F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    )
    agg = pc.groupBy("model_id").agg(
        F.sum("sup").cast("long").alias("n_evaluated"),
        F.coalesce(F.when(F.sum("sup") > 0, F.sum("tp") / F.sum("sup")), F.lit(0.0)).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
    )
    from pyspark.sql import Window

    ranked = agg.where(F.col("model_id").isin(linear)).join(params.select("model_id", "model_version"), "model_id")
    w = Window.orderBy(F.col("accuracy").desc(), F.col("model_id"))
    return ranked.select(
        "model_id", "model_version", "n_evaluated", "accuracy", "macro_f1", F.row_number().over(w).cast("int").alias("rank")
    )


def online_accuracy_daily(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Daily accuracy of the production model as labels arrive."""
    req = _requests(spark, root).select("request_id", "received_at")
    scored = score_requests(spark, root, model_id).where(F.col("error").isNull())
    labels = EV.latest_labels(read_table(spark, root, "outcomes")).where(F.col("true_label").isNotNull())
    valid = scored.join(req, "request_id").join(
        labels.select("request_id", F.col("true_label").alias("actual")), "request_id", "left"
    )
    per_day = valid.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count("actual").alias("n_evaluated"),
        F.count_if(F.col("actual") == F.col("prediction")).alias("n_correct"),
        F.count_if(F.col("actual").isNull()).alias("n_unlabelled"),
    )
    return per_day.where(F.col("n_evaluated") > 0).select(
        "day", "n_evaluated", "n_correct", (F.col("n_correct") / F.col("n_evaluated")).alias("accuracy"), "n_unlabelled"
    )


# --- service log -------------------------------------------------------------


def request_counts(spark: SparkSession, root: str, window: str | None = "1 hour") -> DataFrame:
    return SV.request_counts(read_table(spark, root, "request_log"), window)


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return SV.latency_histogram(read_table(spark, root, "request_log"))


def latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return SV.latency_quantiles_approx(read_table(spark, root, "request_log"))


def client_request_stats(spark: SparkSession, root: str) -> DataFrame:
    return SV.client_request_stats(read_table(spark, root, "requests"), read_table(spark, root, "request_log"))


def distinct_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    return SV.distinct_clients_approx(read_table(spark, root, "requests"))


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return SV.error_breakdown(read_table(spark, root, "request_log"))
