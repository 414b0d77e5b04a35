"""Late, repeated and corrected rows over several loads, and files that come back as written."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabguard.operators import validate as V
from tabguard.operators.prepare import class_quotas
from tabguard.plans import batches, ingest, models
from tabguard.sources.csv import read_csv, write_csv
from tabguard.sources.tables import read_table
from tabguard.streaming import jobs

LOG = "log_id long, endpoint string, started_at timestamp, status_code int, latency_s double"


def test_streams_count_late_and_repeated_lines(spark, tmp_path):
    day = dt.datetime(2026, 6, 3, 12, 5)
    loads = [
        [(1, "/predict", day, 200, 0.01), (2, "/predict", day, 500, 0.2), (3, "/health", day, 200, 0.1)],
        [(4, "/predict", day + dt.timedelta(days=4), 200, 0.3), (1, "/predict", day, 200, 0.01)],
        [(5, "/predict", day - dt.timedelta(hours=40), 200, 0.2), (6, "/predict", day, 200, 9.0)],
    ]
    for n, rows in enumerate(loads):
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        for name, start in (("counts", jobs.stream_request_counts), ("histogram", jobs.stream_latency_histogram)):
            jobs.run(start(spark, f"{tmp_path}/log", spark.createDataFrame([], LOG).schema, f"{tmp_path}/{name}"), "available_now")
    counts = spark.read.parquet(f"{tmp_path}/counts/table").select("n_requests", "n_failed").collect()
    assert sorted(map(tuple, counts)) == [(1, 0), (1, 0), (3, 1)]
    total = jobs.latest_histogram(spark, f"{tmp_path}/histogram").orderBy("le").collect()[-1]
    assert total.latency_count == 4 and total.latency_sum == pytest.approx(9.51)


def test_a_label_merge_that_stopped_halfway_is_completed_by_a_replay(spark, tmp_path, monkeypatch):
    schema = "request_id long, true_label long, labelled_at timestamp, label_source string, note string"
    first = spark.createDataFrame([(1, 0, dt.datetime(2026, 6, 1), "manual", None)], schema)
    later = spark.createDataFrame([(1, 2, dt.datetime(2026, 6, 9), "audit", None)], schema)
    ingest.merge_outcomes(spark, first, str(tmp_path))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(ingest.IN, "rewrite_buckets", stop)
        with pytest.raises(InterruptedError):
            ingest.merge_outcomes(spark, later, str(tmp_path))
    assert [r.true_label for r in ingest.merge_outcomes(spark, later, str(tmp_path)).collect()] == [2]


def test_a_corrected_batch_leaves_quarantine(spark, tmp_path):
    schema = "row_id long, batch_id long, loaded_at timestamp, x double, target long"
    row = (1, 2026060100, dt.datetime(2026, 6, 1), float("nan"))
    other = spark.createDataFrame([(2, 2026060106, dt.datetime(2026, 6, 1, 6), 1.0, 1)], schema)
    ingest.load_samples(spark, other, f"{tmp_path}/s")
    for target, clean in ((9, [2]), (1, [1, 2]), (None, [2])):
        ingest.load_samples(spark, spark.createDataFrame([(*row, target)], schema), f"{tmp_path}/s")
        found = ingest.clean_samples(spark, f"{tmp_path}/s", other.schema)
        assert found.schema == other.schema
        assert sorted(r.row_id for r in found.collect()) == clean
        assert spark.read.parquet(f"{tmp_path}/s").count() == 2


def test_equal_remainders_go_to_the_smaller_label():
    assert [q.quota for q in class_quotas({0: 2, 1: 5, 2: 11}, 4)] == [1, 1, 2]


def test_text_numbers_and_missing_values_survive_csv(spark, tmp_path):
    rows = [('say "hi", twice\nplease', float("nan"), "12345678901234567890", 7), ("back\\slash", 0.1, "1", None)]
    write_csv(spark.createDataFrame(rows, "t string, d double, big string, n long"), f"{tmp_path}/c")
    back = read_csv(spark, f"{tmp_path}/c")
    assert back.dtypes == [("t", "string"), ("d", "double"), ("big", "string"), ("n", "bigint")]
    assert {tuple(r) for r in back.collect()} == {(rows[0][0], None, rows[0][2], 7), rows[1]}


def test_the_gate_gives_a_row_for_a_batch_without_findings(spark, sf01, monkeypatch):
    b = read_table(spark, sf01, "samples").agg(F.max("batch_id")).first()[0]
    for name in ("schema_findings", "data_findings"):
        found = getattr(batches.V, name)
        monkeypatch.setattr(batches.V, name, lambda *a, f=found: f(*a).limit(0))
    assert [tuple(r) for r in batches.gate_batch(spark, sf01, b).collect()] == [(b, True, 0, [])]


def test_a_second_run_measures_drift_from_the_first(spark, sf01, tmp_path):
    contract = V.Contract.from_rules(read_table(spark, sf01, "schema_rules"), "samples_v2")
    samples = read_table(spark, sf01, "samples").where("batch_id = 2026061500")
    models.validate_run(spark, samples, contract, str(tmp_path))
    assert not (tmp_path / "drift").exists()
    means = {r.column_name: r.mean for r in spark.read.parquet(f"{tmp_path}/baseline").where("column_name LIKE 'feature%'").collect()}
    name = max(means, key=means.get)
    models.validate_run(spark, samples.withColumn(name, F.col(name) * 2), contract, str(tmp_path))
    drift = {r.column_name: r for r in spark.read.parquet(f"{tmp_path}/drift").collect()}
    assert [c for c, r in drift.items() if r.drifted] == [name]
    assert drift[name].baseline_mean == means[name]
    assert drift[name].current_mean == pytest.approx(2 * means[name])
