"""Scoring requests: vector checks, scaling and registered linear models.

Scoring parameters of every registered model (scaler arrays, one weight row
per class, intercepts and class labels) are folded into one row per model.
The registry is a handful of rows, so that table is broadcast and every
request is scored with native higher-order array functions: no Python UDF,
no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabguard.functions.columns import col

ERROR_ORDER = ("undecodable", "wrong_length", "null_value")


def vector_error(vec: Column, width: Column | int) -> Column:
    """'undecodable', 'wrong_length' or 'null_value', tested in that order; NULL when valid."""
    w = width if isinstance(width, Column) else F.lit(width)
    return (
        F.when(vec.isNull(), F.lit("undecodable"))
        .when(F.size(vec) != w, F.lit("wrong_length"))
        .when(F.exists(vec, lambda x: x.isNull() | F.isnan(x)), F.lit("null_value"))
    )


def received_length(vec: Column) -> Column:
    return F.when(vec.isNull(), F.lit(None).cast("int")).otherwise(F.size(vec))


def check_requests(requests: DataFrame, width: int, vector_col: str = "features", key: str = "request_id") -> DataFrame:
    """Per distinct request: expected and received lengths and the error, if any."""
    d = requests.dropDuplicates([key])
    v = col(vector_col)
    return d.select(
        col(key),
        F.lit(width).cast("int").alias("expected_length"),
        received_length(v).alias("received_length"),
        vector_error(v, width).alias("error"),
    )


def widen(requests: DataFrame, features: list[str], vector_col: str = "features", carry: tuple = ()) -> DataFrame:
    """Spread a vector into named columns; absent or NULL elements give NULL."""
    v = col(vector_col)
    return requests.select(
        *[col(c) for c in carry],
        *[F.get(v, i).cast("double").alias(f) for i, f in enumerate(features)],
    )


def scoring_params(models: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per registered model with everything needed to score it.

    Columns: ``model_id``, ``model_version``, ``feature_count``,
    ``class_labels``, ``scaler_mean``, ``scaler_scale``, ``intercepts`` and
    ``weights`` (one array per class, ascending ``class_label``), and
    ``scorable``: the model has one weight row per class label and every
    array holds exactly ``feature_count`` values.
    """
    per_model = weights.groupBy("model_id").agg(
        F.array_sort(F.collect_list(F.struct("class_label", "intercept", "weights"))).alias("_w")
    )
    joined = models.join(per_model, "model_id", "left")
    fc = F.size("feature_names")
    w = F.col("_w")
    labels_match = F.coalesce(
        F.transform(w, lambda r: r["class_label"]) == F.array_sort(F.col("class_labels")), F.lit(False)
    )
    sizes_ok = F.coalesce(F.forall(w, lambda r: F.size(r["weights"]) == fc), F.lit(False))
    scorable = (
        w.isNotNull()
        & labels_match
        & sizes_ok
        & (F.size("scaler_mean") == fc)
        & (F.size("scaler_scale") == fc)
    )
    return joined.select(
        "model_id",
        "model_version",
        fc.alias("feature_count"),
        F.array_sort("class_labels").alias("class_labels"),
        "scaler_mean",
        "scaler_scale",
        F.transform(w, lambda r: r["intercept"]).alias("intercepts"),
        F.transform(w, lambda r: r["weights"]).alias("weights"),
        scorable.alias("scorable"),
    )


def linear_scores(df: DataFrame, vec: Column, mean: Column, scale: Column, weights: Column, intercepts: Column,
                  labels: Column) -> DataFrame:
    """Add ``_prob`` (softmax, ascending label), ``_pred`` (label) and ``_conf``.

    Each intermediate array gets its own projection, so scaled values and
    logits are computed once per row instead of being inlined into every
    expression that reads them.
    """
    z = F.transform(vec, lambda x, i: (x - F.get(mean, i)) / F.get(scale, i))
    step = df.withColumn("_z", z)
    logits = F.transform(
        weights,
        lambda w, c: F.get(intercepts, c)
        + F.aggregate(F.zip_with(w, F.col("_z"), lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t),
    )
    step = step.withColumn("_logit", logits)
    step = step.withColumn("_e", F.transform("_logit", lambda l: F.exp(l - F.array_max("_logit"))))
    step = step.withColumn("_prob", F.transform("_e", lambda t: t / F.aggregate("_e", F.lit(0.0), lambda acc, u: acc + u)))
    step = step.withColumn("_conf", F.array_max("_prob"))
    # The first position holding the maximum: ties go to the lowest label.
    step = step.withColumn("_pred", F.get(labels, (F.array_position("_prob", F.col("_conf")) - 1).cast("int")))
    return step.drop("_z", "_logit", "_e")


def score_with_params(
    requests: DataFrame, params: DataFrame, vector_col: str = "features", check_registry: bool = True
) -> DataFrame:
    """Score requests that carry a ``model_id`` (NULL for none) against ``params``.

    With ``check_registry`` a request for an unknown version or for a model
    whose registration is inconsistent gets an error; without it the model's
    own arrays decide, and vectors must match its scaler length. The
    parameter table holds one row per registered model, so it is broadcast.
    """
    p = params.select(
        F.col("model_id").alias("_mid"),
        "feature_count",
        "class_labels",
        "scaler_mean",
        "scaler_scale",
        "intercepts",
        "weights",
        "scorable",
    )
    joined = requests.join(F.broadcast(p), F.col("model_id") == F.col("_mid"), "left")
    v = col(vector_col)
    if check_registry:
        err = (
            F.when(F.col("_mid").isNull(), F.lit("unknown_version"))
            .when(~F.col("scorable"), F.lit("model_unavailable"))
            .otherwise(vector_error(v, F.col("feature_count")))
        )
    else:
        err = vector_error(v, F.size("scaler_mean"))
    checked = joined.withColumn("error", err)
    # Only valid vectors reach the arithmetic; bad rows keep their error.
    valid_vec = F.when(F.col("error").isNull(), v)
    scored = linear_scores(
        checked, valid_vec, F.col("scaler_mean"), F.col("scaler_scale"), F.col("weights"), F.col("intercepts"),
        F.col("class_labels"),
    )
    return scored.select(
        *[c for c in requests.columns],
        F.when(F.col("error").isNull(), F.col("_pred")).alias("prediction"),
        F.when(F.col("error").isNull(), F.col("_prob")).alias("probability"),
        F.when(F.col("error").isNull(), F.col("_conf")).alias("confidence"),
        "error",
    )


def scale_vectors(requests: DataFrame, params_row, width: int, vector_col: str = "features") -> DataFrame:
    """Valid vectors standardised by position with one model's scaler arrays."""
    mean = F.array(*[F.lit(float(x)) for x in params_row["scaler_mean"]])
    scale = F.array(*[F.lit(float(x)) for x in params_row["scaler_scale"]])
    v = col(vector_col)
    valid = requests.where(vector_error(v, width).isNull())
    return valid.select(
        "request_id",
        F.transform(v, lambda x, i: (x - F.get(mean, i)) / F.get(scale, i)).alias("scaled"),
    )
