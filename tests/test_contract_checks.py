"""Contract checks on three small batches with answers worked out by hand, and the gate on saved reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabguard.operators import batch_checks
from tabguard.plans import contracts

ROWS = "batch_id long, row_id long, x double, y double"
RULES = "rule_id long, contract string, check_name string, column_name string, expected_dtype string, required boolean, min_value double, max_value double, threshold double, enabled boolean"
NAN = float("nan")


def rule(rule_id, check, column=None, least=None, most=None, threshold=None, enabled=True, contract="c"):
    return (rule_id, contract, check, column, None, False, least, most, threshold, enabled)


@pytest.fixture
def samples(spark):
    first = [(1, i, float(i), 1.0) for i in range(1, 9)]
    # Mean of x from 4.5 to 40; all values lie over three standard deviations away, and in the last bin.
    second = [(2, i, 40.0, None) for i in (1, 2, 2, 3)]
    third = [(3, 1, NAN, 2.0), (3, 2, None, 2.0)]
    return spark.createDataFrame(first + second + third, ROWS)


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(
        [
            rule(1, "column", "x", 2.0, 30.0), rule(2, "column", "y"), rule(3, "column", "gone", enabled=False), rule(4, "column"),
            rule(10, "completeness"), rule(11, "range"), rule(12, "missing_rate", threshold=0.5), rule(13, "row_count", least=3.0),
            rule(14, "uniqueness"), rule(15, "drift"), rule(16, "anomaly"), rule(17, "distribution"), rule(18, "row_count", most=8.0),
            rule(19, "drift", threshold=100.0), rule(20, "range", enabled=False), rule(21, "completeness", contract="other"), rule(22, "column", "gone", contract="other"),
        ],
        RULES,
    )


def test_findings_of_every_rule(samples, rules):
    reports = batch_checks.contract_reports(samples, rules, "c", ["x", "y"]).collect()
    found = {r.batch_id: {c.rule_id: c.n_findings for c in r.checks} for r in reports}
    assert found == {
        1: {10: 0, 11: 1, 12: 0, 13: 0, 14: 0, 15: 0, 16: 0, 17: 0, 18: 0, 19: 0},
        2: {10: 0, 11: 1, 12: 1, 13: 0, 14: 1, 15: 1, 16: 1, 17: 1, 18: 0, 19: 0},
        3: {10: 0, 11: 0, 12: 1, 13: 1, 14: 0, 15: 0, 16: 0, 17: 0, 18: 0, 19: 0},
    }
    assert all(r.schema_valid and all(c.passed == (c.n_findings == 0) for c in r.checks) for r in reports)


def test_unknown_check(samples, spark):
    with pytest.raises(ValueError, match="unknown"):
        batch_checks.contract_reports(samples, spark.createDataFrame([rule(1, "colour")], RULES), "c", ["x"])


def test_gate_needs_a_current_report(samples, rules, tmp_path):
    spark, path = samples.sparkSession, str(tmp_path / "reports")
    reasons = lambda rows, rules, contract="c": {r.batch_id: r.reason for r in contracts.gate_contract_reports(spark, rows, rules, contract, path).collect()}
    contracts.save_contract_reports(spark, samples.where("batch_id < 3"), rules, "c", path)
    assert reasons(samples, rules) == {1: None, 2: None, 3: "missing"}
    contracts.save_contract_reports(spark, samples, rules, "other", path)
    # The other contract expects a column that is not there; reports of the first one stay.
    assert reasons(samples, rules, "other") == {1: "invalid", 2: "invalid", 3: "invalid"}
    assert reasons(samples, rules) == {1: None, 2: None, 3: "missing"}
    changed = samples.withColumn("x", F.when(F.col("batch_id") == 2, 41.0).otherwise(F.col("x")))
    assert reasons(changed, rules) == {1: None, 2: "stale", 3: "missing"}
    assert set(reasons(samples, rules.where("rule_id <> 19")).values()) == {"stale", "missing"}


def test_job_returns_what_it_saved(spark, sf01, tmp_path):
    found = contracts.run_contract_checks(spark, sf01, out_dir=str(tmp_path))
    assert found.columns == ["batch_id", "rule_id", "check_name", "n_findings", "passed", "schema_valid"]
    batches = found.select("batch_id").distinct().count()
    assert found.count() == 7 * batches == 7 * spark.read.parquet(f"{tmp_path}/gates/samples_v1").count()
