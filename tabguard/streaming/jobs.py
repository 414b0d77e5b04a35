"""Streaming jobs over the service feeds.

Every job reads a table as a file stream in stored order, keeps its progress
in a checkpoint folder, and writes through ``foreachBatch`` into sinks that
are idempotent per micro-batch: rows are merged by key (or partitions
replaced), so a micro-batch replayed after a failure changes nothing and a
restarted query resumes from its last committed offset.

``trigger`` is ``"available_now"`` (process what is there, then stop) or a
processing-time interval such as ``"1 minute"``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabguard.functions.columns import utc_date
from tabguard.operators import drift as D
from tabguard.operators import ingest as IN
from tabguard.operators import score as SC
from tabguard.operators import serving as SV
from tabguard.operators import validate as V
from tabguard.operators.batch_reports import batch_reports
from tabguard.sources import reports as R


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema (streams never infer).

    ``path`` is a folder, or a file whose folder is watched for that name.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile():
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(df: DataFrame, fn, checkpoint: str, trigger: str, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return w.start()


def run(query: StreamingQuery, trigger: str) -> None:
    """Wait for a run-until-caught-up query; a periodic one keeps running."""
    if trigger == "available_now":
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


# --- scoring ------------------------------------------------------------------


def stream_score_requests(
    spark: SparkSession, requests_path: str, schema, params: DataFrame, model_id: int, out: str, trigger: str = "available_now"
) -> StreamingQuery:
    """Score arriving requests with one linear model; each request once."""

    def sink(batch: DataFrame, epoch: int) -> None:
        req = batch.dropDuplicates(["request_id"]).withColumn("model_id", F.lit(model_id).cast("long"))
        scored = SC.score_with_params(req, params, check_registry=False).select(
            "request_id", "prediction", "probability", "confidence", "error"
        )
        IN.append_new(spark, scored.withColumn("part", F.pmod(F.col("request_id"), F.lit(16))), f"{out}/table", "request_id", "part")

    return _start(read_stream(spark, requests_path, schema), sink, f"{out}/checkpoint", trigger)


# --- service log ----------------------------------------------------------------


def _touched(stored: Callable[[], DataFrame], new: DataFrame) -> DataFrame | None:
    """The stored rows of all days that ``new`` has rows of; none without rows."""
    days = [r[0] for r in new.select("day").distinct().collect()]
    return stored().where(F.col("day").isin(days)) if days else None


def _keep_calls(spark: SparkSession, batch: DataFrame, out: str) -> DataFrame | None:
    """Store the prediction calls of a micro-batch once per line; all calls of the days they fall on.

    However late a line comes, its day is counted again from the stored calls,
    and a line that comes twice finds itself stored.
    """
    calls = batch.where(F.col("endpoint") == "/predict").dropDuplicates(["log_id"])
    calls = calls.select("log_id", "started_at", "status_code", "latency_s", utc_date(F.col("started_at")).alias("day"))
    IN.append_new(spark, calls, f"{out}/calls", "log_id", "day")
    return _touched(lambda: spark.read.parquet(f"{out}/calls"), calls)


def stream_request_counts(spark: SparkSession, log_path: str, schema, out: str, window: str = "1 hour",
                          trigger: str = "available_now", alert_rate: float | None = None,
                          alert_min_calls: int = 20) -> StreamingQuery:
    """Per-window call and failure counts, updated as windows change.

    Windows must divide a day. With ``alert_rate``, rows also carry
    ``error_rate`` and ``alert``, and the windows with enough calls for an alert
    are mirrored to an alert table with their present state.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        calls = _keep_calls(spark, batch, out)
        if calls is None:
            return
        rows = calls.groupBy("day", F.window("started_at", window).start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status_code") != 200).alias("n_failed")
        )
        if alert_rate is not None:
            rows = rows.withColumn("error_rate", F.col("n_failed") / F.col("n_requests")).withColumn(
                "alert", (F.col("error_rate") > alert_rate) & (F.col("n_requests") >= alert_min_calls)
            )
            IN.overwrite_partitions(rows.where(F.col("n_requests") >= alert_min_calls), f"{out}/alerts", "day")
        IN.overwrite_partitions(rows, f"{out}/table", "day")

    return _start(read_stream(spark, log_path, schema), sink, f"{out}/checkpoint", trigger)


def stream_latency_histogram(spark: SparkSession, log_path: str, schema, out: str,
                             trigger: str = "available_now") -> StreamingQuery:
    """Cumulative latency buckets of successful calls, kept current for each day."""
    lat = F.when(F.col("status_code") == 200, F.col("latency_s"))

    def sink(batch: DataFrame, epoch: int) -> None:
        calls = _keep_calls(spark, batch, out)
        if calls is None:
            return
        days = calls.groupBy("day").agg(
            *[F.count_if(lat <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(SV.DEFAULT_BUCKETS)],
            F.count_if(F.col("status_code") == 200).alias("latency_count"),
            F.coalesce(F.sum(lat), F.lit(0.0)).alias("latency_sum"),
        )
        IN.overwrite_partitions(days, f"{out}/table", "day")

    return _start(read_stream(spark, log_path, schema), sink, f"{out}/checkpoint", trigger)


def latest_histogram(spark: SparkSession, out: str) -> DataFrame:
    """The histogram of all days together."""
    sums = [F.sum(c).alias(c) for c in (*(f"b{i}" for i in range(len(SV.DEFAULT_BUCKETS))), "latency_count", "latency_sum")]
    buckets = [F.struct(F.lit(float(b)).alias("le"), F.col(f"b{i}").alias("cumulative_count")) for i, b in enumerate(SV.DEFAULT_BUCKETS)]
    total = spark.read.parquet(f"{out}/table").agg(*sums)
    return total.select(F.explode(F.array(*buckets)).alias("r"), "latency_count", "latency_sum").select("r.*", "latency_count", "latency_sum")


# --- drift of served features ---------------------------------------------------


def stream_serving_drift(spark: SparkSession, requests_path: str, schema, baseline: DataFrame, width: int, out: str,
                         trigger: str = "available_now") -> StreamingQuery:
    """Daily sums of valid request vectors, kept per day; drift is read from them."""
    vec = F.col("features")

    def sink(batch: DataFrame, epoch: int) -> None:
        valid = batch.where((F.size(vec) == width) & ~F.exists(vec, lambda x: x.isNull() | F.isnan(x))).dropDuplicates(["request_id"])
        valid = valid.select("request_id", "features", utc_date(F.col("received_at")).alias("day"))
        IN.append_new(spark, valid, f"{out}/vectors", "request_id", "day")
        vectors = _touched(lambda: spark.read.parquet(f"{out}/vectors"), valid)
        if vectors is not None:
            sums = vectors.groupBy("day").agg(F.count(F.lit(1)).alias("n_requests"), *[F.sum(vec[i]).alias(f"s{i}") for i in range(width)])
            IN.overwrite_partitions(sums, f"{out}/table", "day")

    return _start(read_stream(spark, requests_path, schema), sink, f"{out}/checkpoint", trigger)


def serving_drift_result(spark: SparkSession, out: str, baseline: DataFrame, features: Sequence[str], threshold: float = 0.1) -> DataFrame:
    sums = spark.read.parquet(f"{out}/table")
    long_df = sums.select(
        "day", "n_requests",
        F.explode(F.array(*[F.struct(F.lit(f).alias("column_name"), (F.col(f"s{i}") / F.col("n_requests")).alias("current_mean"))
                            for i, f in enumerate(features)])).alias("r"),
    ).select("day", "n_requests", "r.*")
    joined = long_df.join(baseline, "column_name")
    score = D.drift_score(F.col("current_mean"), F.col("baseline_mean"))
    return joined.select(
        F.col("day").cast("date").alias("day"), "column_name", "n_requests", "current_mean", "baseline_mean",
        score.alias("drift_score"), D.drifted(score, threshold).alias("drifted"),
    )


# --- ground truth ---------------------------------------------------------------


def stream_merge_outcomes(spark: SparkSession, outcomes_path: str, schema, out: str, trigger: str = "available_now") -> StreamingQuery:
    """Upsert arriving labels into the latest-label table by request id."""
    from tabguard.plans.ingest import merge_outcomes

    def sink(batch: DataFrame, epoch: int) -> None:
        merge_outcomes(spark, batch, f"{out}/labels")

    return _start(read_stream(spark, outcomes_path, schema), sink, f"{out}/checkpoint", trigger)


# --- batch validation -------------------------------------------------------------


def stream_validate_batches(spark: SparkSession, samples_path: str, schema, contract: V.Contract, out: str,
                            trigger: str = "available_now") -> StreamingQuery:
    """Validate each load batch once it is complete (a later batch has arrived).

    Arriving rows land per micro-batch (overwritten on replay); completed
    batches are validated against the nearest earlier batch and their
    reports, profiles and summaries stored by batch id, replacing any earlier result.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/landing/epoch={epoch}")
        landed = spark.read.parquet(f"{out}/landing").drop("epoch")
        validate_completed(spark, landed, contract, out, final=False)

    return _start(read_stream(spark, samples_path, schema), sink, f"{out}/checkpoint", trigger)


def validate_completed(spark: SparkSession, landed: DataFrame, contract: V.Contract, out: str, final: bool) -> None:
    """Validate landed batches that are complete and not yet validated."""
    newest = landed.agg(F.max("batch_id")).collect()[0][0]
    if newest is None:
        return
    done = set()
    if IN.table_exists(spark, f"{out}/summaries"):
        done = {r[0] for r in spark.read.parquet(f"{out}/summaries").select("batch_id").distinct().collect()}
    ids = sorted(r[0] for r in landed.select("batch_id").distinct().collect())
    todo = [b for b in ids if b not in done and (final or b < newest)]
    if not todo:
        return
    # Each batch needs its predecessor for drift: validate the pending batches
    # together with the batch just before the first of them.
    first = ids.index(todo[0])
    window = ids[max(0, first - 1):]
    rows = landed.where(F.col("batch_id").isin(window))
    summary, reports, profiles = batch_reports(rows, contract)
    pending = F.col("batch_id").isin(todo)
    R.save_batch_reports(reports.where(pending), contract.name, f"{out}/reports")
    R.store_profiles(profiles.where(pending), f"{out}/baselines")
    # Written last: a batch counts as done once its report and profile are there.
    IN.overwrite_partitions(summary.where(pending), f"{out}/summaries", "batch_id")
