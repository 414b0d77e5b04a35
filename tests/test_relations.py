"""Filled values and joint drift, on features that depend on each other by rules made up for these tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from tabguard.plans import relations

SAMPLES = "row_id long, batch_id long, event_time timestamp, loaded_at timestamp, feature_0 double, feature_1 double, feature_2 double, feature_3 double, target long"
START = dt.datetime(2026, 6, 1, 5)


def related(n: int, seed: int = 1) -> np.ndarray:
    """Two free columns, and two that follow from them but for a little noise."""
    rng = np.random.default_rng(seed)
    free = rng.normal(size=(n, 2)) * [1, 30] + [0, -100]
    return np.column_stack([free, free @ [2, 0.1] + 5, free @ [-1, 0.2]]) + 0.01 * rng.normal(size=(n, 4))


def rows_of(values: np.ndarray, day=lambda i: 0) -> list[tuple]:
    at = lambda i: START + dt.timedelta(days=day(i))
    return [(i, 1, at(i), at(i), *map(float, v), i % 3) for i, v in enumerate(values)]


def test_missing_values_follow_from_the_others(spark, tmp_path):
    values = related(1500)
    rows = rows_of(values)
    blank = {(int(i), int(j)) for i, j in np.random.default_rng(2).integers(0, [1500, 4], (60, 2))}
    odd = [None, math.nan, relations.LEGACY_CODE]
    rows = [(*r[:4], *(odd[i % 3] if (i, j) in blank else r[4 + j] for j in range(4)), r[8]) for i, r in enumerate(rows)]
    rows += [rows[0], (5000, 2, START, START, None, None, math.nan, None, None)]
    found = relations.fill_missing(spark.createDataFrame(rows, SAMPLES), f"{tmp_path}/a")
    filled = {(r.row_id, int(r.column_name[-1])): r.filled_value for r in found.collect()}
    assert filled.keys() == blank | {(5000, j) for j in range(4)} and all(map(math.isfinite, filled.values()))
    error = np.median([abs(filled[c] - values[c]) for c in blank])
    assert error <= np.median([abs(np.median(values[:, j]) - values[i, j]) for i, j in blank]) / 4
    written = {r.row_id: r for r in spark.read.parquet(f"{tmp_path}/a").collect()}
    assert len(written) == 1501 and list(written[0].asDict()) == [c.split()[0] for c in SAMPLES.split(", ")]
    for r in rows:
        assert (*written[r[0]][:4], written[r[0]][8]) == (*r[:4], r[8])
        for j in range(4):
            assert written[r[0]][4 + j] == filled.get((r[0], j), r[4 + j])


def test_a_column_without_values_stays_null(spark, tmp_path):
    rows = [(i, 1, START, START, None, float(i), 2.0 * i if i else None, 1.0, 0) for i in range(5)]
    found = relations.fill_missing(spark.createDataFrame(rows, SAMPLES), f"{tmp_path}/a").collect()
    assert {(r.row_id, r.column_name) for r in found if r.filled_value is None} == {(i, "feature_0") for i in range(5)}
    assert [r.row_id for r in found if r.column_name == "feature_2"] == [0] and len(found) == 6


def test_only_changed_relations_are_drift(spark):
    values = related(4000)
    day = lambda i: 7 * (i % 4)
    # In the third week, a column keeps its values but loses its relation to the others.
    third = np.arange(2, 4000, 4)
    values[third, 2] = np.random.default_rng(3).permutation(values[third, 2])
    late = [(9000 + i, 1, START, START + dt.timedelta(days=28), *map(float, v), 0) for i, v in enumerate(related(5))]
    rows = rows_of(values, day) + late
    odd = [rows[0], (9999, 1, START, START, None, 1.0, 1.0, 1.0, 1)]
    found = relations.joint_drift(spark.createDataFrame(rows + odd, SAMPLES)).orderBy("period_start").collect()
    assert [r.period_start for r in found] == [dt.datetime(2026, 6, 1) + dt.timedelta(days=7 * w) for w in (1, 2, 3, 4)]
    assert [(r.n_rows, r.n_previous) for r in found] == [(1000, 1000)] * 3 + [(5, 1000)]
    assert found[0].drift_score <= 0.1 and min(found[1].drift_score, found[2].drift_score) > 0.2 and found[3].drift_score is None
    assert [r.drifted for r in found] == [False, True, True, False]


def test_jobs_on_the_samples(spark, sf01):
    drift = relations.detect_joint_drift(spark, sf01).collect()
    assert len(drift) == 4 and all(0 <= r.drift_score <= 1 for r in drift)
    filled = relations.fill_missing_features(spark, sf01)
    assert filled.count() == filled.dropDuplicates(["row_id", "column_name"]).count() > 0
    assert filled.where("filled_value IS NULL OR isnan(filled_value)").isEmpty()
