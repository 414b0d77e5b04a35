"""Quarantine, derived contracts and validation of a past batch, on small tables and by their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabguard.operators import contract_rules, validate
from tabguard.plans import batches, contracts
from tabguard.sources.tables import read_table

NAN = float("nan")
ROWS = "row_id long, batch_id long, x double, y double"


def test_every_way_to_break_a_rule(spark, tmp_path):
    contract = validate.Contract("c", [validate.ColumnRule("x", required=True, min_value=0.0, max_value=5.0), validate.ColumnRule("y", max_value=1.0), validate.ColumnRule("gone", required=True)])
    rows = [(1, 1, 0.0, 1.0), (2, 1, 5.0, NAN), (3, 1, NAN, 2.0), (3, 1, NAN, 2.0), (4, 2, None, None), (5, 2, -1.0, 1.5), (6, 2, 6.0, 0.0), (1, 1, 0.0, 1.0)]
    for _ in range(2):  # a repeated run replaces both tables
        clean, quarantined = contracts.split_by_contract(spark.createDataFrame(rows, ROWS), contract, str(tmp_path))
    assert sorted(r.row_id for r in clean.collect()) == [1, 2] and clean.columns == ["row_id", "batch_id", "x", "y"]
    assert {r.row_id: r.violations for r in quarantined.collect()} == {
        3: ["above_max:y", "missing:x"], 4: ["missing:x"], 5: ["above_max:y", "below_min:x"], 6: ["above_max:x"],
    }
    clean, quarantined = contracts.split_by_contract(spark.createDataFrame(rows, ROWS), validate.Contract("none"), str(tmp_path))
    assert (clean.count(), quarantined.count()) == (6, 0)


def test_clean_samples_keep_the_contract(spark, sf01, tmp_path):
    contracts.quarantine_samples(spark, sf01, out_dir=str(tmp_path))
    clean = spark.read.parquet(f"{tmp_path}/clean")
    rules = validate.Contract.from_rules(read_table(spark, sf01, "schema_rules"), "samples_v2")
    assert validate.data_findings(clean, rules).isEmpty()
    both = clean.count() + spark.read.parquet(f"{tmp_path}/quarantined").count()
    assert both == read_table(spark, sf01, "samples").select("row_id").distinct().count()


def test_fences_and_ranges(spark):
    history = spark.createDataFrame([(i, 1, float(i), 2.0 if i else None) for i in range(5)], ROWS)
    found = {r.column_name: r for r in contract_rules.inferred_rules(history, "c", ["x"], ["y"], k=2.0).collect()}
    # The quartiles of 0 to 4 are 1 and 3.
    assert (found["x"].min_value, found["x"].max_value, found["x"].required) == (-3.0, 7.0, True)
    assert (found["y"].min_value, found["y"].max_value, found["y"].required) == (2.0, 2.0, False)
    assert (found["row_id"].min_value, found["row_id"].expected_dtype) == (None, "int64")
    empty = contract_rules.inferred_rules(history.limit(0), "c", ["x"], ["y"]).collect()
    assert not any(r.required or r.min_value is not None for r in empty)


def test_history_keeps_its_own_contract(spark, sf01, tmp_path):
    contracts.infer_contract(spark, sf01, name="past", out_dir=str(tmp_path))
    history = read_table(spark, sf01, "samples").where("batch_id < 2026061500")
    rules = validate.Contract.from_rules(spark.read.parquet(f"{tmp_path}/past"), "past")
    assert validate.schema_findings(spark, history, rules).isEmpty()
    assert validate.check_required(history, rules).isEmpty()


def test_later_batches_change_no_earlier_report(spark, sf01, tmp_path):
    samples, rules = read_table(spark, sf01, "samples"), read_table(spark, sf01, "schema_rules")
    found = batches.validate_batch_at(spark, sf01, out_dir=str(tmp_path)).collect()
    past = samples.where(F.col("batch_id") <= 2026061500)
    assert batches.validate_batch_job(spark, past, rules, 2026061500, f"{tmp_path}/past").select(*found[0].__fields__).collect() == found
    assert found[0].n_rows == past.where("batch_id = 2026061500").count()
    report = spark.read.json(f"{tmp_path}/reports").first()
    assert (report.n_rows, report.batch_id, report.schema_valid) == (found[0].n_rows, 2026061500, found[0].schema_valid)
    with pytest.raises(ValueError, match="no batch"):
        batches.validate_batch_at(spark, sf01, 7)
