"""Ingestion jobs: clean partitioned tables built from the raw feeds.

Each ``load_*`` function writes to a table path given by the caller and can be
re-run with the same or overlapping input without changing the result. The
``(spark, root)`` functions run one load into a fresh folder below the
session's shared checkpoint folder and read the table back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabguard.functions.columns import col, utc_date
from tabguard.operators import evaluate as EV
from tabguard.operators import ingest as IN
from tabguard.sources.tables import read_table, run_dir

VALID_LABELS = (0, 1, 2)
OUTCOME_VERSION = ("true_label", "labelled_at", "label_source")


def load_requests(spark: SparkSession, requests: DataFrame, path: str) -> DataFrame:
    """One row per request (earliest ``received_at`` wins), partitioned by UTC day."""
    cols = requests.columns
    first = IN.latest_per_key(requests, "request_id", [-F.unix_micros("received_at")])
    staged = first.select(*cols).withColumn("day", utc_date(F.col("received_at")))
    return IN.append_new(spark, staged, path, "request_id", "day")


def load_request_log(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """One row per log line, in the UTC day of ``started_at`` (late lines included)."""
    lines = log.dropDuplicates(["log_id"]).withColumn("day", utc_date(F.col("started_at")))
    return IN.append_new(spark, lines, path, "log_id", "day")


def load_samples(
    spark: SparkSession,
    samples: DataFrame,
    path: str,
    valid_labels: Sequence = VALID_LABELS,
) -> dict:
    """Clean sample batches: NaN as NULL, copies collapsed, bad labels quarantined.

    Quarantined rows carry a ``reason`` and lie in the partition of their batch
    with the clean ones, so a reloaded batch replaces both. Returns counts of rows
    read, written, collapsed and quarantined.
    """
    cols = samples.columns
    distinct = IN.latest_per_key(samples, "row_id", [F.col("loaded_at"), F.col("batch_id")]).select(*cols)
    clean = IN.nan_to_null(distinct).withColumn("reason", IN.quarantine_reason(F.col("target"), valid_labels))
    clean = clean.persist()
    IN.overwrite_partitions(clean, path, "batch_id")
    counts = clean.agg(
        F.count(F.lit(1)).alias("distinct"), F.count_if(F.col("reason").isNotNull()).alias("quarantined")
    ).collect()[0]
    n_read = samples.count()
    clean.unpersist()
    return {
        "rows_read": int(n_read),
        "rows_written": int(counts["distinct"] - counts["quarantined"]),
        "rows_collapsed": int(n_read - counts["distinct"]),
        "rows_quarantined": int(counts["quarantined"]),
    }


def merge_outcomes(spark: SparkSession, outcomes: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Upsert label rows into ``<path>/latest`` (one row per request) by request id.

    Distinct label versions accumulate in ``<path>/versions``; only the hash
    buckets touched by this load are recomputed, so a replayed or reordered
    load yields the same table.
    """
    history, touched = IN.merge_versions(spark, outcomes, f"{path}/versions", "request_id", OUTCOME_VERSION, buckets)
    if touched:
        affected = history.where(F.col("bucket").isin(touched))
        latest = EV.latest_labels(affected).withColumn("bucket", F.pmod(F.xxhash64("request_id"), F.lit(buckets)))
        IN.rewrite_buckets(spark, latest, f"{path}/latest", f"{path}/_staging")
    return spark.read.parquet(f"{path}/latest").drop("bucket")


# --- jobs over the service tables --------------------------------------------


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_dir(spark, 'requests')}/table"
    load_requests(spark, read_table(spark, root, "requests"), path)
    return spark.read.parquet(path).drop("day")


def ingest_request_log(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_dir(spark, 'request_log')}/table"
    load_request_log(spark, read_table(spark, root, "request_log"), path)
    t = spark.read.parquet(path)
    return t.select(*[c for c in t.columns if c != "day"], "day")


def ingest_samples(spark: SparkSession, root: str) -> DataFrame:
    path = run_dir(spark, "samples")
    s = read_table(spark, root, "samples")
    load_samples(spark, s, path)
    return clean_samples(spark, path, s.schema)


def clean_samples(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The loaded rows that are not quarantined, with the columns and types of ``schema``."""
    stored = spark.read.parquet(path).where(F.col("reason").isNull())
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def merge_outcomes_latest(spark: SparkSession, root: str) -> DataFrame:
    path = run_dir(spark, "outcomes")
    return merge_outcomes(spark, read_table(spark, root, "outcomes"), path).select(
        "request_id", "true_label", "labelled_at", "label_source", "n_versions"
    )
