"""Statistics of the scoring service from its request and call logs.

Log lines are shipped at least once, so every statistic keeps one line per
``log_id``. Copies are identical, so lines are filtered and cut to the columns
in use first, and only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabguard.functions.columns import safe_ratio, to_long_form, utc_date
from tabguard.operators.quantiles import describe_long

# Default latency buckets (seconds) of the service's histogram, as the
# client library defines them; +Infinity closes the histogram.
DEFAULT_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf"))


def distinct_lines(log: DataFrame, key: str = "log_id") -> DataFrame:
    return log.dropDuplicates([key])


def prediction_calls(log: DataFrame, *columns: str, endpoint: str = "/predict") -> DataFrame:
    """``columns`` of every distinct call of ``endpoint``."""
    return distinct_lines(log.where(F.col("endpoint") == endpoint).select("log_id", *columns))


def request_counts(log: DataFrame, window: str | None = "1 hour", time_col: str = "started_at") -> DataFrame:
    """Calls and failed calls per window of ``time_col`` (aligned to UTC midnight)."""
    calls = prediction_calls(log, "status_code", time_col)
    failed = F.count_if(F.col("status_code") != 200)
    if window is None:
        return calls.agg(
            F.lit(None).cast("timestamp").alias("window_start"),
            F.count(F.lit(1)).alias("n_requests"),
            failed.alias("n_failed"),
        )
    return calls.groupBy(F.window(time_col, window).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_requests"), failed.alias("n_failed")
    )


def latency_histogram(log: DataFrame, buckets: Sequence[float] = DEFAULT_BUCKETS) -> DataFrame:
    """Cumulative bucket counts, total count and sum of successful call latencies."""
    ok = prediction_calls(log.where(F.col("status_code") == 200), "latency_s")
    lat = F.col("latency_s")
    agg = ok.agg(
        *[F.count_if(lat <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(buckets)],
        F.count(F.lit(1)).alias("latency_count"),
        F.coalesce(F.sum(lat), F.lit(0.0)).alias("latency_sum"),
    )
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"b{i}").alias("cumulative_count")) for i, b in enumerate(buckets)])
        ).alias("r"),
        "latency_count",
        "latency_sum",
    ).select("r.le", "r.cumulative_count", "latency_count", "latency_sum")


def latency_quantiles_approx(log: DataFrame, probs: Sequence[float] = (0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Daily sketched latency quantiles of successful calls per endpoint."""
    ok = distinct_lines(log.where(F.col("status_code") == 200).select("log_id", "endpoint", "started_at", "latency_s"))
    return ok.groupBy(utc_date(F.col("started_at")).alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.percentile_approx("latency_s", list(probs), accuracy).alias("_q"),
    ).select("day", "endpoint", "n_calls", *[F.col("_q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(probs)])


def client_request_stats(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Per client: requests, matched calls, failures, failure rate, exact p95
    latency of successful calls, and first and last request time."""
    req = requests.dropDuplicates(["request_id"]).select("request_id", "client_id", "received_at")
    per_client = req.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    calls = prediction_calls(log.where(F.col("request_id").isNotNull()), "request_id", "status_code", "latency_s")
    matched = calls.join(req.select("request_id", "client_id"), "request_id")
    call_stats = matched.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("status_code") != 200).alias("n_failed")
    )
    ok_long = matched.where(F.col("status_code") == 200).select(
        "client_id", F.lit("latency_s").alias("column_name"), F.col("latency_s").alias("value")
    )
    # Exact interpolated p95 without gathering a client's calls in one task,
    # which matters for the client that sends a large share of all traffic.
    p95 = describe_long(ok_long, ["client_id"], probs=(0.95,), exact=True, few_groups=False).select("client_id", F.col("p95").alias("p95_latency"))
    out = per_client.join(call_stats, "client_id", "left").join(p95, "client_id", "left")
    n_calls = F.coalesce(F.col("n_calls"), F.lit(0)).cast("long")
    n_failed = F.coalesce(F.col("n_failed"), F.lit(0)).cast("long")
    return out.select(
        "client_id",
        "n_requests",
        n_calls.alias("n_calls"),
        n_failed.alias("n_failed"),
        safe_ratio(n_failed, n_calls).alias("failure_rate"),
        "p95_latency",
        "first_seen",
        "last_seen",
    )


def distinct_clients_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct requests and a HyperLogLog++ client estimate."""
    req = requests.dropDuplicates(["request_id"])
    return req.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("client_id", rsd).alias("approx_clients"),
    )


def error_breakdown(log: DataFrame) -> DataFrame:
    """Failed calls per day, endpoint, status and first line of the error."""
    lines = distinct_lines(log).withColumn("day", utc_date(F.col("started_at")))
    head = F.trim(F.split(F.col("error"), "\n", 2).getItem(0), F.lit(" \t\r"))
    totals = lines.groupBy("day", "endpoint").agg(F.count(F.lit(1)).alias("_all"))
    failed = (
        lines.where(F.col("status_code") != 200)
        .withColumn("error_head", F.when(F.col("error").isNotNull(), head))
        .groupBy("day", "endpoint", "status_code", "error_head")
        .agg(F.count(F.lit(1)).alias("n_failed"))
    )
    return failed.join(totals, ["day", "endpoint"]).select(
        "day", "endpoint", "status_code", "error_head", "n_failed", (F.col("n_failed") / F.col("_all")).alias("share")
    )
