"""Reports of all batches at once."""

from __future__ import annotations

from tabguard.operators.batch_reports import batch_reports
from tabguard.operators.validate import Contract


def test_profiles_are_worked_out_once_for_reports_and_baselines(spark, tmp_path):
    spark.createDataFrame([(i, i % 2, float(i)) for i in range(10)], "row_id long, batch_id long, x double").write.parquet(f"{tmp_path}/rows")
    _, reports, profiles = batch_reports(spark.read.parquet(f"{tmp_path}/rows"), Contract.from_config({}))
    assert not [f for f in profiles.inputFiles() if str(tmp_path) in f]
    assert {(r.batch_id, r.column_name, r.n_rows, r.p50) for r in profiles.collect()} == {(0, "x", 5, 4.0), (1, "x", 5, 5.0)}
    assert {r.batch_id: r.numeric_stats["x"]["mean"] for r in reports.collect()} == {0: 4.0, 1: 5.0}
