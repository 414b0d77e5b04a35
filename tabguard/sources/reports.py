"""Validation reports and profile baselines on storage.

A report is one nested JSON document per run: ``schema_valid``, the ordered
``issues``, the profile (``n_rows``, ``n_cols``, ``missing_values``,
``data_types``, ``numeric_stats``) and ``drift_analysis`` (NULL when there was
no baseline). NULL values are written as JSON null rather than dropped, and
NaN never reaches the writer because every statistic treats NaN as missing.

Baselines are per-batch profiles in Parquet partitioned by ``batch_id``;
storing a batch again replaces only its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAT_KEYS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")

ISSUE = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("n_violations", T.LongType()),
    ]
)
DRIFT = T.StructType(
    [
        T.StructField("drift_detected", T.BooleanType()),
        T.StructField("drift_score", T.DoubleType()),
        T.StructField("column_drifts", T.MapType(T.StringType(), T.DoubleType())),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("schema_valid", T.BooleanType()),
        T.StructField("issues", T.ArrayType(ISSUE)),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_cols", T.IntegerType()),
        T.StructField("missing_values", T.MapType(T.StringType(), T.LongType())),
        T.StructField("data_types", T.MapType(T.StringType(), T.StringType())),
        T.StructField("numeric_stats", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
        T.StructField("drift_analysis", DRIFT),
    ]
)
PROFILE_COLUMNS = ("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def write_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as a single JSON document, replacing earlier output."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read reports back with the declared schema (never inferred)."""
    return spark.read.schema(REPORT_SCHEMA).json(path)


def save_batch_reports(reports: DataFrame, contract: str, path: str) -> None:
    """One JSON report for each ``batch_id``; those of other batches and contracts stay."""
    writer = reports.withColumn("contract", F.lit(contract)).repartition("batch_id").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", False).partitionBy("contract", "batch_id").json(path)


def read_batch_reports(spark: SparkSession, path: str) -> DataFrame:
    """All saved reports with their ``contract`` and ``batch_id``."""
    return spark.read.schema(T.StructType([*REPORT_SCHEMA.fields, T.StructField("contract", T.StringType()), T.StructField("batch_id", T.LongType())])).json(path)


def stats_of_row() -> F.Column:
    """A profile row as {count, mean, std, min, 25%, 50%, 75%, max}."""
    columns = zip(STAT_KEYS, ("count", "mean", "std", "min", "p25", "p50", "p75", "max"))
    return F.create_map(*[x for k, c in columns for x in (F.lit(k), F.col(c).cast("double"))])


def stats_map(profile: DataFrame) -> DataFrame:
    """One row holding ``numeric_stats``: column -> {count, mean, std, min, 25%, 50%, 75%, max}."""
    return profile.agg(F.map_from_entries(F.collect_list(F.struct("column_name", stats_of_row()))).alias("numeric_stats"))


def profile_from_stats(report: DataFrame) -> DataFrame:
    """Import ``numeric_stats`` of a report back into one row per column."""
    e = report.select(F.explode("numeric_stats").alias("column_name", "s"))
    return e.select(
        "column_name",
        F.col("s")["count"].cast("long").alias("count"),
        F.col("s")["mean"].alias("mean"),
        F.col("s")["std"].alias("std"),
        F.col("s")["min"].alias("min"),
        F.col("s")["25%"].alias("p25"),
        F.col("s")["50%"].alias("p50"),
        F.col("s")["75%"].alias("p75"),
        F.col("s")["max"].alias("max"),
    )


def store_profiles(profiles: DataFrame, path: str, batch_col: str = "batch_id") -> None:
    """Store per-batch profiles; a batch stored again replaces its own partition."""
    (
        profiles.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(path)
    )


def load_baseline(spark: SparkSession, path: str, before, batch_col: str = "batch_id") -> DataFrame:
    """The stored profile of the nearest batch strictly before ``before``.

    No row when no earlier batch is stored, which means drift is skipped.
    """
    stored = spark.read.parquet(path)
    earlier = stored.where(F.col(batch_col) < F.lit(before))
    latest = earlier.agg(F.max(batch_col).alias("_b"))
    return earlier.join(latest, F.col(batch_col) == F.col("_b")).select(
        F.col(batch_col).cast("long").alias(f"baseline_{batch_col}"), *PROFILE_COLUMNS
    )
