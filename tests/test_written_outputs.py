"""What jobs save is complete and read back as it was."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tabguard.plans import batches, models, prepare, quality, serving, streams
from tabguard.sources import reports
from tabguard.sources.csv import read_csv
from tabguard.sources.tables import read_table


@pytest.fixture(scope="module")
def small(spark, data_dir, tmp_path_factory):
    """The service's tables with three load batches of samples only."""
    root, source = str(tmp_path_factory.mktemp("service")), os.path.join(data_dir, "sf0.01")
    samples = read_table(spark, source, "samples")
    some = [r[0] for r in samples.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").limit(3).collect()]
    samples.where(F.col("batch_id").isin(some)).coalesce(1).write.parquet(f"{root}/samples.parquet")
    read_table(spark, source, "schema_rules").write.parquet(f"{root}/schema_rules.parquet")
    return root


def is_complete(report, columns: int):
    assert report.n_rows > 0 and report.n_cols == columns == len(report.missing_values) == len(report.data_types)
    assert set(report.numeric_stats["feature_3"]) == set(reports.STAT_KEYS) and report.issues is not None


def test_every_revalidated_batch_has_a_whole_report(spark, small, tmp_path):
    rows = {r.batch_id: r for r in batches.revalidate_all_batches(spark, small, out_dir=str(tmp_path)).collect()}
    saved = {r.batch_id: r for r in reports.read_batch_reports(spark, f"{tmp_path}/reports").collect()}
    assert saved.keys() == rows.keys() and len(saved) == 3
    for batch, report in saved.items():
        is_complete(report, 25)
        assert (report.drift_analysis is not None) == rows[batch].has_baseline
        assert len(report.issues) == rows[batch].n_errors + rows[batch].n_warnings
        if report.drift_analysis:
            scores = [s for s in report.drift_analysis.column_drifts.values() if s is not None]
            assert sum(scores) / len(scores) == pytest.approx(rows[batch].drift_score)
    batches.revalidate_all_batches(spark, small, "samples_v1", str(tmp_path))
    assert reports.read_batch_reports(spark, f"{tmp_path}/reports").groupBy("contract").count().count() == 2


def test_stream_writes_a_report_for_each_batch(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "run_dir", lambda *_: str(tmp_path))
    rows = streams.stream_validate_batches(spark, small).collect()
    saved = reports.read_batch_reports(spark, f"{tmp_path}/reports").collect()
    assert {r.batch_id for r in saved} == {r.batch_id for r in rows} and len(saved) == 3
    for report in saved:
        is_complete(report, 25)


def test_preprocessing_saves_what_it_returns(spark, small, tmp_path):
    rows = prepare.preprocess_samples(spark, small, str(tmp_path))
    summary = json.loads(spark.read.text(f"{tmp_path}/summary.json").first()[0])
    assert summary["n_train"] + summary["n_test"] == rows.count() == sum(summary["class_counts"].values())
    assert spark.read.parquet(f"{tmp_path}/scaler").count() == 20 and spark.read.parquet(f"{tmp_path}/labels").count() == 3


def test_profiles_metrics_and_nested_report(spark, small, sf01, tmp_path):
    assert quality.batch_profile_history(spark, small, str(tmp_path)).count() == spark.read.parquet(f"{tmp_path}/profiles").count() == 63
    metrics = serving.evaluate_metrics(spark, sf01, out_dir=str(tmp_path)).first()
    assert spark.read.json(f"{tmp_path}/model_id=103").first()["accuracy"] == metrics.accuracy
    quality.validation_report(spark, small, out_dir=str(tmp_path)).collect()
    saved = spark.read.text(f"{tmp_path}/samples_v1").first()[0]
    assert "drift_analysis" not in json.loads(saved) and json.loads(saved)["schema_valid"] is False


def test_a_stopped_run_changes_nothing(spark, small, tmp_path, monkeypatch):
    out = str(tmp_path)
    log = models.RunLog(spark, f"{out}/log")
    models.run_training_job(spark, small, out_dir=out)
    first = log.last("finished")
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(models.TR, "fit", lambda *_, **__: (_ for _ in ()).throw(KeyboardInterrupt()))
        models.run_training_job(spark, small, out_dir=out)
    assert log.last("finished") == first != log.last("started")
    changed = str(tmp_path / "changed")
    samples = read_table(spark, small, "samples")
    samples.withColumn("feature_3", F.col("feature_3") * 3).write.parquet(f"{changed}/samples.parquet")
    read_table(spark, small, "schema_rules").write.parquet(f"{changed}/schema_rules.parquet")
    rows = models.run_training_job(spark, changed, out_dir=out).collect()
    here = f"{out}/runs/{log.last('finished')}"
    drift = {r.column_name: r.drift_score for r in spark.read.parquet(f"{here}/validation/drift").collect()}
    assert abs(drift["feature_3"]) == pytest.approx(2) and drift["feature_4"] == 0
    assert json.loads(spark.read.text(f"{here}/train_metrics").first()[0])["train_accuracy"] > 0.5
    assert sum(r.support for r in rows) == spark.read.parquet(f"{here}/preprocess/splits/data").where("split = 'test'").count()


def test_the_older_of_two_runs_fails(spark, small, tmp_path, monkeypatch):
    log, save = models.RunLog(spark, f"{tmp_path}/log"), models.save_evaluation
    monkeypatch.setattr(models, "save_evaluation", lambda *a: (log.note("newer", "started"), save(*a))[1])
    with pytest.raises(models.RunReplaced):
        models.run_training_job(spark, small, out_dir=str(tmp_path))
    assert log.last("finished") is None


def test_csv_files_with_columns_in_different_orders(spark, tmp_path):
    for name, text in {"a b.csv": "a,b\n1,x\n2,y\n", "c.csv": "b,a\nz,3\n", "d.csv": "a,b\n4,\n"}.items():
        (tmp_path / name).write_text(text)
    rows = read_csv(spark, str(tmp_path))
    assert rows.dtypes == [("a", "bigint"), ("b", "string")] and sorted(tuple(r) for r in rows.collect()) == [(1, "x"), (2, "y"), (3, "z"), (4, None)]
