"""Jobs that hold all load batches against a contract or against the batch before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.operators import batch_checks as BC
from tabguard.operators import contract_rules as CR
from tabguard.operators import profile as P
from tabguard.operators.validate import Contract
from tabguard.sources.tables import read_table, run_dir

CHECKS = "array<struct<rule_id:bigint,check_name:string,n_findings:bigint,passed:boolean>>"
REPORT = f"contract string, batch_id long, schema_valid boolean, checks {CHECKS}, data_digest string, contract_digest string"


def save_contract_reports(spark: SparkSession, samples: DataFrame, rules: DataFrame, contract: str, out_dir: str) -> None:
    """One JSON report per batch below ``out_dir``; those of other contracts and batches stay."""
    reports = BC.contract_reports(samples, rules, contract, P.profile_columns(samples)).join(BC.fingerprints(samples), "batch_id")
    reports = reports.withColumns({"contract": F.lit(contract), "contract_digest": F.lit(BC.contract_digest(rules, contract))})
    writer = reports.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("ignoreNullFields", False).partitionBy("contract", "batch_id").json(out_dir)


def read_contract_reports(spark: SparkSession, path: str, contract: str) -> DataFrame:
    return spark.read.schema(REPORT).json(path).where(F.col("contract") == contract)


def gate_contract_reports(spark: SparkSession, samples: DataFrame, rules: DataFrame, contract: str, path: str) -> DataFrame:
    """Whether each batch of ``samples`` may be used, by the reports below ``path``."""
    now = BC.fingerprints(samples).withColumn("contract_digest", F.lit(BC.contract_digest(rules, contract)))
    return BC.gate_reports(read_contract_reports(spark, path, contract), now)


def run_contract_checks(spark: SparkSession, root: str, contract: str = "samples_v1", out_dir: str | None = None) -> DataFrame:
    """The result of every enabled rule of a contract on every load batch.

    Saves a report per batch below ``reports`` and the gate's verdicts on the
    saved reports below ``gates``, then returns what the reports hold.
    """
    samples, rules = read_table(spark, root, "samples"), read_table(spark, root, "schema_rules")
    out = out_dir or run_dir(spark, "contract_checks")
    save_contract_reports(spark, samples, rules, contract, f"{out}/reports")
    gate = gate_contract_reports(spark, samples, rules, contract, f"{out}/reports")
    gate.write.mode("overwrite").parquet(f"{out}/gates/{contract}")
    reports = read_contract_reports(spark, f"{out}/reports", contract)
    return reports.select("batch_id", "schema_valid", F.explode("checks").alias("c")).select("batch_id", "c.*", "schema_valid")


def psi_by_batch(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """How far each batch's values moved from those of the batch before, per column."""
    samples = read_table(spark, root, "samples")
    return BC.psi_by_batch(samples, P.profile_columns(samples), threshold)


def split_by_contract(samples: DataFrame, contract: Contract, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean and quarantined rows, each once, written below ``out_dir`` in place of an earlier run's.

    Copies are equal, so the rules come first and only rows of one kind are
    compared with each other. Quarantined rows get ``violations``.
    """
    judged = samples.withColumn("violations", CR.violations(samples, contract))
    clean = judged.where(F.size("violations") == 0).drop("violations")
    parts = {"clean": clean, "quarantined": judged.where(F.size("violations") > 0)}
    for name, rows in parts.items():
        rows.dropDuplicates(["row_id"]).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    read = lambda name: samples.sparkSession.read.schema(parts[name].schema).parquet(f"{out_dir}/{name}")
    return read("clean"), read("quarantined")


def quarantine_samples(spark: SparkSession, root: str, contract: str = "samples_v2", out_dir: str | None = None) -> DataFrame:
    """Samples that break a contract, with the rules that each one breaks."""
    rules = Contract.from_rules(read_table(spark, root, "schema_rules"), contract)
    _, quarantined = split_by_contract(read_table(spark, root, "samples"), rules, out_dir or run_dir(spark, "quarantine"))
    return quarantined.select("row_id", "batch_id", "violations")


def infer_contract(
    spark: SparkSession, root: str, before: int = 2026061500, k: float = 3.0, name: str = "inferred", out_dir: str | None = None
) -> DataFrame:
    """Derive contract ``name`` from the batches before ``before`` and save it as rules that validation can load."""
    history = read_table(spark, root, "samples").where(F.col("batch_id") < before)
    features = [c for c in P.profile_columns(history) if c != "target"]
    path = f"{out_dir or run_dir(spark, 'contracts')}/{name}"
    CR.inferred_rules(history, name, features, ["target"], k).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(CR.RULES).parquet(path).select("column_name", "expected_dtype", "required", "min_value", "max_value")
