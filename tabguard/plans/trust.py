"""Can the scoring service be trusted? Lost requests, confidence, features that matter and models that age."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabguard.functions.columns import cleaned, drift_score, drifted, to_long_form
from tabguard.operators import evaluate as EV
from tabguard.operators import score as SC
from tabguard.operators.quantiles import QUARTILES, exact_quantiles
from tabguard.plans.serving import PRODUCTION_MODEL, WIDTH, score_requests
from tabguard.sources.tables import read_table, stored

LEVELS = 10
MICROS_PER_DAY = 86_400_000_000


def reconcile(requests: DataFrame, log: DataFrame, outcomes: DataFrame, width: int = WIDTH) -> DataFrame:
    """Ids that one of the three tables lost, or that the service judged wrongly; one issue each.

    The tables are put below each other and aggregated once by id, so each is
    read once and no pair of them is joined. Copies change nothing.
    """
    absent = lambda kind: F.lit(None).cast(kind)
    asked = requests.select(
        "request_id", F.lit(True).alias("stored"), SC.vector_error(F.col("features"), width).isNotNull().alias("invalid"),
        absent("long").alias("log_id"), absent("int").alias("status"), F.lit(False).alias("labelled"),
    )
    calls = log.where((F.col("endpoint") == "/predict") & F.col("request_id").isNotNull()).select(
        "request_id", F.lit(False).alias("stored"), absent("boolean").alias("invalid"), "log_id", F.col("status_code").alias("status"), F.lit(False).alias("labelled")
    )
    judged = outcomes.select(
        "request_id", F.lit(False).alias("stored"), absent("boolean").alias("invalid"), absent("long").alias("log_id"), absent("int").alias("status"), F.lit(True).alias("labelled")
    )
    found = asked.unionByName(calls).unionByName(judged).groupBy("request_id").agg(
        F.bool_or("stored").alias("stored"),
        F.bool_or("invalid").alias("invalid"),
        F.count_distinct("log_id").alias("n_calls"),
        F.bool_or(F.col("status") == 200).alias("served"),
        F.bool_or(F.col("status").isin(400, 422)).alias("rejected"),
        F.bool_or("labelled").alias("labelled"),
    )
    issue = (
        F.when(~F.col("stored"), "not_stored")
        .when(F.col("n_calls") == 0, "not_logged")
        .when(F.col("invalid") & F.col("served"), "served_invalid")
        .when(~F.col("invalid") & F.col("rejected"), "rejected_valid")
    )
    return found.select("request_id", issue.alias("issue"), "n_calls", "labelled").where(F.col("issue").isNotNull())


def reconcile_requests(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(*[read_table(spark, root, t) for t in ("requests", "request_log", "outcomes")])


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest label of every request whose reviewer could decide."""
    labels = EV.latest_labels(read_table(spark, root, "outcomes")).where(F.col("true_label").isNotNull())
    return labels.select("request_id", F.col("true_label").alias("actual"))


def calibration(scored: DataFrame) -> DataFrame:
    """How often predictions of each tenth of confidence are right; from ``confidence`` and ``right``."""
    # Tenths are compared one by one, as ten times a confidence may round up to the next.
    level = reduce(lambda a, b: a + b, [(F.col("confidence") >= k / LEVELS).cast("int") for k in range(1, LEVELS)])
    rows = scored.groupBy(level.alias("level")).agg(
        F.count("*").alias("n_rows"), F.avg("confidence").alias("mean_confidence"), F.avg(F.col("right").cast("double")).alias("accuracy")
    )
    rows = rows.withColumn("gap", F.col("mean_confidence") - F.col("accuracy"))
    every = Window.partitionBy()
    error = F.sum(F.abs("gap") * F.col("n_rows")).over(every) / F.sum("n_rows").over(every)
    return rows.withColumn("calibration_error", error)


def confidence_calibration(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Whether a model is as often right as its confidence says."""
    scored = score_requests(spark, root, model_id).where(F.col("error").isNull()).join(_latest(spark, root), "request_id")
    return calibration(scored.select("confidence", (F.col("prediction") == F.col("actual")).alias("right")))


def feature_importance(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Correct predictions that a linear model loses when a feature is always at its training mean.

    At its mean a feature adds nothing to any class score. So each request is
    scored once, and every feature's own part is then taken off the class scores.
    """
    model = SC.scoring_params(read_table(spark, root, "models"), read_table(spark, root, "model_weights")).where(F.col("model_id") == model_id).first()
    if model is None or model.weights is None:
        raise ValueError(f"model {model_id} is not registered or has no weights")
    width, classes = len(model.scaler_mean), range(len(model.class_labels))
    requests = read_table(spark, root, "requests").dropDuplicates(["request_id"])
    valid = requests.where(SC.vector_error(F.col("features"), width).isNull()).join(_latest(spark, root), "request_id")
    scaled = [(F.get("features", F.lit(i)) - model.scaler_mean[i]) / model.scaler_scale[i] for i in range(width)]
    rows = valid.select("actual", *[z.alias(f"z{i}") for i, z in enumerate(scaled)])
    score = lambda c: reduce(lambda a, i: a + model.weights[c][i] * F.col(f"z{i}"), range(width), F.lit(float(model.intercepts[c])))
    rows = rows.select("*", *[score(c).alias(f"s{c}") for c in classes])

    def right(without: int | None) -> F.Column:
        scores = [F.col(f"s{c}") if without is None else F.col(f"s{c}") - model.weights[c][without] * F.col(f"z{without}") for c in classes]
        # The smallest of (-score, label) is the best class, and the lower label of equal ones.
        best = F.array_min(F.array(*[F.struct((-s).alias("s"), F.lit(label).alias("label")) for s, label in zip(scores, model.class_labels)]))
        return F.count_if(best["label"] == F.col("actual"))

    counted = rows.agg(F.count("*").alias("n"), right(None).alias("n_correct"), *[right(i).alias(f"without{i}") for i in range(width)])
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"without{i}").alias("left")) for i in range(width)]))
    listed = counted.select("n", "n_correct", each.alias("f"))
    importance = F.when(F.col("n") > 0, (F.col("n_correct") - F.col("f.left")) / F.col("n"))
    # One row per feature.
    rank = F.row_number().over(Window.orderBy(importance.desc_nulls_last(), "f.i")).cast("int")
    return listed.select(
        F.concat(F.lit("feature_"), F.col("f.i")).alias("feature"), "n_correct", F.col("f.left").alias("n_correct_without"), importance.alias("importance"), rank.alias("rank")
    )


def weak_slices(rows: DataFrame, features: list[str]) -> DataFrame:
    """Error rates of all combinations of two features' quarters; from the ``features`` and ``wrong``.

    A slice is weak if it is wrong more often than all rows by over four
    standard errors. Each row counts in one slice of every pair of features. A
    slice is a number until it is counted, so that partial counts stay small.
    """
    bounds = {r.column_name: (r.p25, r.p50, r.p75) for r in exact_quantiles(to_long_form(rows, features), [], QUARTILES).collect()}
    if not bounds:
        bounds = {f: (0.0, 0.0, 0.0) for f in features}
    n, bins = len(features), len(QUARTILES) + 1
    quarter = lambda f: reduce(lambda a, b: a + b, [(F.col(f) > q).cast("int") for q in bounds[f]]).alias(f)
    cut = rows.select("wrong", *[quarter(f) for f in features])
    slices = [((i * n + j) * bins + F.col(features[i])) * bins + F.col(features[j]) for i in range(n) for j in range(i + 1, n)]
    counted = cut.select("wrong", F.explode(F.array(*slices)).alias("slice")).groupBy("slice").agg(F.count("*").alias("n_rows"), F.count_if("wrong").alias("n_wrong"))
    part = lambda below, size: F.floor(F.col("slice") / below).cast("int") % size
    # The slices of a pair hold all rows, so their sum is the whole input's.
    pair = Window.partitionBy(part(bins * bins, n * n))
    overall = F.sum("n_wrong").over(pair) / F.sum("n_rows").over(pair)
    names = F.array(*[F.lit(f) for f in features])
    rated = counted.withColumns({"error_rate": F.col("n_wrong") / F.col("n_rows"), "overall": overall})
    return rated.select(
        F.get(names, part(bins * bins * n, n)).alias("feature_a"),
        (part(bins, bins) + 1).alias("bin_a"),
        F.get(names, part(bins * bins, n)).alias("feature_b"),
        (part(1, bins) + 1).alias("bin_b"),
        "n_rows",
        "n_wrong",
        "error_rate",
        (F.col("error_rate") - F.col("overall") > 4 * F.sqrt(F.col("overall") * (1 - F.col("overall")) / F.col("n_rows"))).alias("weak"),
    )


def find_weak_slices(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Where in the space of features a model is wrong far more often than elsewhere."""
    params = SC.scoring_params(read_table(spark, root, "models"), read_table(spark, root, "model_weights"))
    requests = read_table(spark, root, "requests").dropDuplicates(["request_id"]).withColumn("model_id", F.lit(model_id).cast("long"))
    scored = SC.score_with_params(requests, params, check_registry=False).where(F.col("error").isNull()).join(_latest(spark, root), "request_id")
    features = [f"feature_{i}" for i in range(WIDTH)]
    wide = scored.select((F.col("prediction") != F.col("actual")).alias("wrong"), *[F.get("features", F.lit(i)).alias(f) for i, f in enumerate(features)])
    # Read once for the quartiles' brackets, once for their ranks and once for the counts.
    return weak_slices(stored(wide, "scored_requests"), features)


def staleness(samples: DataFrame, models: DataFrame, as_of=None, threshold: float = 0.1) -> DataFrame:
    """For each model, its age in days and the drift of the samples that arrived since its training.

    Samples are summed between one training and the next, and the sums added up
    from the newest backwards. So one pass over the samples serves all models.
    """
    spark = samples.sparkSession
    micros = F.unix_micros("loaded_at")
    until = samples.agg(F.max(micros)).first()[0] if as_of is None else spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0]
    registry = models.select("model_id", "model_version", "status", F.unix_micros("trained_at").alias("trained"), "feature_names", "scaler_mean")
    # The registry has one row per model that was ever in use.
    trained = sorted({r.trained for r in registry.select("trained").collect()})
    features = sorted({f for r in registry.select("feature_names").collect() for f in r.feature_names} & set(samples.columns))
    since = reduce(lambda a, b: a + b, [(micros > t).cast("int") for t in trained], F.lit(0))
    sums = samples.where(micros <= until).groupBy(since.alias("since")).agg(
        F.count("*").alias("n"),
        *[F.sum(cleaned(samples, f)).alias(f"sum {f}") for f in features],
        *[F.count(cleaned(samples, f)).alias(f"count {f}") for f in features],
    )
    steps = spark.createDataFrame([(i + 1, t) for i, t in enumerate(trained)], "step int, trained long")
    later = steps.join(sums, F.col("since") >= F.col("step"), "left").groupBy("trained").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_samples"),
        F.map_from_arrays(
            F.array(*[F.lit(f) for f in features]), F.array(*[F.sum(f"sum {f}") / F.nullif(F.sum(f"count {f}"), F.lit(0)) for f in features])
        ).alias("means") if features else F.create_map().cast("map<string,double>").alias("means"),
    )
    pairs = F.filter(F.arrays_zip("feature_names", "scaler_mean"), lambda p: F.array_contains(F.array(*[F.lit(f) for f in features]), p["feature_names"]))
    scores = registry.join(later, "trained").withColumn("pairs", F.slice(pairs, 1, F.least(F.size("feature_names"), F.size("scaler_mean"))))
    scores = scores.withColumn("scores", F.transform("pairs", lambda p: drift_score(F.element_at("means", p["feature_names"]), p["scaler_mean"])))
    known = F.filter("scores", lambda s: s.isNotNull())
    return scores.select(
        "model_id",
        "model_version",
        "status",
        ((F.lit(until) - F.col("trained")) / MICROS_PER_DAY).alias("days_since_trained"),
        "n_samples",
        F.size(F.filter("scores", lambda s: drifted(s, threshold))).cast("long").alias("n_drifted"),
        F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, s: a + s) / F.size(known)).otherwise(0.0).alias("drift_score"),
    )


def model_staleness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return staleness(read_table(spark, root, "samples"), read_table(spark, root, "models"), as_of)
