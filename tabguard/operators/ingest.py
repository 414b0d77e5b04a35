"""Loading raw feeds into clean, partitioned tables, idempotently.

Deduplication keeps one row per key with a map-side partial aggregate
(``max_by`` over a struct), so a key that repeats millions of times collapses
before the shuffle. Reloads never duplicate: new rows are anti-joined against
the keys already stored in the partitions they would land in, and whole-batch
reloads replace only their own partitions (dynamic partition overwrite).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.functions.columns import cleaned, col, is_float


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(col(key)).agg(
        F.max_by(F.struct(*[col(c) for c in others]), F.struct(*order)).alias("_r")
    )
    return picked.select(col(key), *[F.col("_r").getField(c).alias(c) for c in others])


def append_new(
    spark: SparkSession, incoming: DataFrame, path: str, key: str, partition_col: str
) -> DataFrame:
    """Append rows whose key is not stored yet; returns the rows appended.

    The anti-join matches on the partition column too, so only the partitions
    the incoming rows belong to are compared.
    """
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(partition_col, key)
        incoming = incoming.join(stored, [partition_col, key], "left_anti")
    incoming.write.mode("append").partitionBy(partition_col).parquet(path)
    return incoming


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[cleaned(df, c).alias(c) if is_float(df.schema[c].dataType) else col(c) for c in df.columns])


def quarantine_reason(target: Column, valid_labels: Sequence) -> Column:
    return F.when(target.isNull(), F.lit("null_target")).when(~target.isin(*valid_labels), F.lit("bad_target"))


def merge_versions(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    key: str,
    version_cols: Sequence[str],
    buckets: int = 64,
) -> tuple[DataFrame, list[int]]:
    """Add unseen distinct versions to a history table bucketed by key hash.

    Returns the stored history and the buckets of all incoming rows. Those of
    rows seen before count too: a load may have stopped after it stored them
    and before anything was derived from them.
    """
    cols = [key, *version_cols]
    versions = incoming.select(*cols).distinct().withColumn("bucket", F.pmod(F.xxhash64(col(key)), F.lit(buckets)))
    touched = sorted(r["bucket"] for r in versions.select("bucket").distinct().collect())
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        cond = [versions[c].eqNullSafe(stored[c]) for c in cols] + [versions["bucket"] == stored["bucket"]]
        versions = versions.join(stored, cond, "left_anti")
    versions.write.mode("append").partitionBy("bucket").parquet(path)
    return spark.read.parquet(path), touched


def rewrite_buckets(spark: SparkSession, derived: DataFrame, path: str, staging_root: str) -> None:
    """Replace the bucket partitions of ``path`` with ``derived`` via a staging copy.

    The table cannot be overwritten while it is being read, so the new
    partitions are written to a staging folder first.
    """
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    derived.write.mode("overwrite").partitionBy("bucket").parquet(staging)
    overwrite_partitions(spark.read.parquet(staging), path, "bucket")
