"""Batch validation jobs: validate, gate, revalidate, report and baseline.

A load batch is validated against a contract stored in ``schema_rules``,
profiled, and compared with the profile of the nearest earlier batch. Reports
and baselines are written below a folder the caller names; the
``(spark, root)`` functions use a fresh folder below the session's shared
checkpoint folder and default to the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.functions.columns import col, missing
from tabguard.operators import drift as D
from tabguard.operators import profile as P
from tabguard.operators import validate as V
from tabguard.operators.batch_reports import batch_reports
from tabguard.sources import reports as R
from tabguard.sources.tables import read_table, run_dir

DEFAULT_CONTRACT = "samples_v1"


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "samples")


def _contract(spark: SparkSession, root: str, contract: str) -> V.Contract:
    return V.Contract.from_rules(read_table(spark, root, "schema_rules"), contract)


def newest_batch(samples: DataFrame) -> int:
    return samples.agg(F.max("batch_id")).collect()[0][0]


def previous_batch(samples: DataFrame, batch_id: int):
    return samples.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).collect()[0][0]


def _pair(samples: DataFrame, batch_id: int) -> tuple[DataFrame, object]:
    """Rows of the batch and of its predecessor only (pushed down to the scan)."""
    prev = previous_batch(samples, batch_id)
    keep = [batch_id] if prev is None else [prev, batch_id]
    return samples.where(F.col("batch_id").isin(keep)), prev


def validate_batches(spark: SparkSession, samples: DataFrame, contract: V.Contract) -> tuple[DataFrame, DataFrame]:
    return V.batch_validation(spark, samples, contract, P.profile_columns(samples), "batch_id")


def build_report(spark: SparkSession, samples: DataFrame, contract: V.Contract, batch_id: int, pair=None) -> DataFrame:
    """The nested one-row report of ``batch_id`` (see ``sources.reports``)."""
    rows, prev = pair if pair is not None else _pair(samples, batch_id)
    columns = P.profile_columns(samples)
    _, findings = validate_batches(spark, rows, contract)
    mine = findings.where(F.col("batch_id") == batch_id)
    issues = mine.agg(
        F.array_sort(F.collect_list(F.struct("group", "order", "side", "check", "column_name", "severity", "n_violations"))).alias("_i"),
        F.count_if(F.col("severity") == "error").alias("_e"),
    ).select(
        (F.col("_e") == 0).alias("schema_valid"),
        F.transform("_i", lambda r: F.struct(r["check"].alias("check"), r["column_name"].alias("column_name"),
                                             r["severity"].alias("severity"), r["n_violations"].alias("n_violations"))).alias("issues"),
    )
    current = rows.where(F.col("batch_id") == batch_id)
    shape = current.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.create_map(*[x for c in samples.columns for x in (F.lit(c), F.count_if(missing(samples, c)))]).alias("missing_values"),
    ).select(
        "n_rows",
        F.lit(len(samples.columns)).cast("int").alias("n_cols"),
        "missing_values",
        F.create_map(*[x for f in samples.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))]).alias("data_types"),
    )
    stats = R.stats_map(P.describe_numeric(current, columns, exact=True))
    if prev is None:
        drift = spark.range(1).select(F.lit(None).cast(R.DRIFT).alias("drift_analysis"))
    else:
        cd = D.column_drift(rows.where(F.col("batch_id") == prev), current, columns, contract.threshold("drift", 0.1))
        drift = cd.agg(
            F.struct(
                F.coalesce(F.bool_or("drifted"), F.lit(False)).alias("drift_detected"),
                F.coalesce(F.avg("drift_score"), F.lit(0.0)).alias("drift_score"),
                F.map_from_entries(F.collect_list(F.struct("column_name", "drift_score"))).alias("column_drifts"),
            ).alias("drift_analysis")
        )
    # Each part is a single row whose size follows the column count, so the
    # document is assembled on the driver from the four small results.
    doc = {}
    for part in (issues, shape, stats, drift):
        doc.update(part.collect()[0].asDict(recursive=False))
    return spark.createDataFrame([tuple(doc[f.name] for f in R.REPORT_SCHEMA.fields)], R.REPORT_SCHEMA)


def validate_batch_job(
    spark: SparkSession, samples: DataFrame, rules: DataFrame, batch_id: int, out_dir: str, contract: str = DEFAULT_CONTRACT
) -> DataFrame:
    """Validate one batch, write its report and store its profile as the next baseline."""
    c = V.Contract.from_rules(rules, contract)
    rows, prev = _pair(samples, batch_id)
    # Two batches' rows feed the summary, the report and the profile.
    rows = rows.persist()
    summary, _ = validate_batches(spark, rows, c)
    report = build_report(spark, samples, c, batch_id, (rows, prev))
    R.write_report(report, f"{out_dir}/reports/contract={contract}/batch_id={batch_id}")
    profile = P.batch_profiles(rows.where(F.col("batch_id") == batch_id), "batch_id", P.profile_columns(samples))
    R.store_profiles(profile, f"{out_dir}/baselines")
    return summary.where(F.col("batch_id") == batch_id)


def validate_batch(spark: SparkSession, root: str, batch_id: int | None = None, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    s = _samples(spark, root)
    b = newest_batch(s) if batch_id is None else batch_id
    out = run_dir(spark, "validate_batch")
    summary = validate_batch_job(spark, s, read_table(spark, root, "schema_rules"), b, out, contract)
    return summary.select("batch_id", "n_rows", "schema_valid", "n_errors", "n_warnings", "has_baseline", "drift_detected", "drift_score")


def validate_batch_at(
    spark: SparkSession, root: str, batch_id: int = 2026061500, contract: str = DEFAULT_CONTRACT, out_dir: str | None = None
) -> DataFrame:
    """Validate a named batch again, whatever has arrived since, and replace its report and profile."""
    s = _samples(spark, root)
    if s.where(F.col("batch_id") == batch_id).isEmpty():
        raise ValueError(f"there is no batch {batch_id}")
    out = out_dir or run_dir(spark, "validate_batch")
    summary = validate_batch_job(spark, s, read_table(spark, root, "schema_rules"), batch_id, out, contract)
    return summary.select("batch_id", "n_rows", "schema_valid", "n_errors", "n_warnings", "has_baseline", "drift_detected", "drift_score")


def gate_batch(
    spark: SparkSession, root: str, batch_id: int | None = None, contract: str = DEFAULT_CONTRACT, fail_on: str = "error"
) -> DataFrame:
    """Whether downstream work may use the batch, and the blocking columns."""
    s = _samples(spark, root)
    b = newest_batch(s) if batch_id is None else batch_id
    c = _contract(spark, root, contract)
    current = s.where(F.col("batch_id") == b)
    findings = V.schema_findings(spark, current, c).unionByName(V.data_findings(current, c).drop("bound"))
    gated = V.gate(findings.withColumn("batch_id", F.lit(b).cast("long")), fail_on, ["batch_id"])
    # A batch without findings has no row there, and passes.
    batch = spark.createDataFrame([(b,)], "batch_id long").join(gated, "batch_id", "left")
    return batch.select(
        "batch_id",
        F.coalesce("passed", F.lit(True)).alias("passed"),
        F.coalesce("n_blocking", F.lit(0)).cast("long").alias("n_blocking"),
        F.coalesce("blocking_columns", F.array().cast("array<string>")).alias("blocking_columns"),
    )


def revalidate_all_batches(spark: SparkSession, root: str, contract: str = "samples_v2", out_dir: str | None = None) -> DataFrame:
    """Validate every stored batch again, replacing this contract's reports and the baselines."""
    s = _samples(spark, root)
    c = _contract(spark, root, contract)
    summary, reports, profiles = batch_reports(s, c)
    out = out_dir or run_dir(spark, "revalidate")
    R.save_batch_reports(reports, contract, f"{out}/reports")
    R.store_profiles(profiles, f"{out}/baselines")
    return summary.select("batch_id", "n_rows", "schema_valid", "n_errors", "n_warnings", "has_baseline", "drift_detected", "drift_score")


def write_validation_report(spark: SparkSession, root: str, batch_id: int | None = None, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    """Write the report of a batch as JSON and read it back with its schema."""
    s = _samples(spark, root)
    b = newest_batch(s) if batch_id is None else batch_id
    path = f"{run_dir(spark, 'report')}/report"
    R.write_report(build_report(spark, s, _contract(spark, root, contract), b), path)
    return R.read_report(spark, path)


def save_profile_baseline(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Store every batch's profile, then load the baseline that ``batch_id`` would use."""
    s = _samples(spark, root)
    b = newest_batch(s) if batch_id is None else batch_id
    path = f"{run_dir(spark, 'baselines')}/profiles"
    R.store_profiles(P.batch_profiles(s, "batch_id", P.profile_columns(s)), path)
    return R.load_baseline(spark, path, b)
