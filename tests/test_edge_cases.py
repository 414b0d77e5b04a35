"""Edge cases of the operators on small tables built here, with odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabguard.functions.columns import drift_score, drifted, to_long_form
from tabguard.operators import evaluate as EV
from tabguard.operators import prepare as PR
from tabguard.operators import profile as P
from tabguard.operators import validate as V
from tabguard.operators.quantiles import describe_long


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = P.describe_numeric(df, ["x"]).collect()[0]
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)


def test_nan_and_null_are_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "x double")
    r = P.describe_numeric(df, ["x"]).collect()[0]
    assert r["count"] == 2 and r["mean"] == 2.0
    contract = V.Contract(columns=[V.ColumnRule("x", max_value=2.0)])
    ranges = V.check_ranges(df, contract).collect()
    assert [(x["check"], x["n_violations"]) for x in ranges] == [("above_max", 1)]
    nulls = P.null_counts(df, "t").collect()[0]
    assert nulls["n_missing"] == 2


def test_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(0.0,), (5.0,)], "x double")
    contract = V.Contract(columns=[V.ColumnRule("x", min_value=0.0, max_value=5.0)])
    assert V.check_ranges(df, contract).count() == 0


def test_duplicates_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a"), (2, None)], "k int, v string")
    assert P.duplicate_rows(df, "t").collect()[0]["n_duplicates"] == 2


def test_std_of_one_row_and_empty_table(spark):
    one = spark.createDataFrame([(4.0,)], "x double")
    r = P.describe_numeric(one, ["x"]).collect()[0]
    assert r["count"] == 1 and r["std"] is None and r["p50"] == 4.0
    empty = spark.createDataFrame([], "x double")
    r = P.describe_numeric(empty, ["x"]).collect()[0]
    assert r["count"] == 0 and r["mean"] is None
    assert P.describe_numeric(spark.createDataFrame([("a",)], "s string")).count() == 0


def test_exact_quartiles_on_large_group_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = rng.normal(size=50_000).round(3)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    r = P.describe_numeric(df, ["x"]).collect()[0]
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert math.isclose(r[name], float(np.quantile(values, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_drift_laws(spark):
    df = spark.createDataFrame([(10.0, 11.0), (10.0, 12.0), (-1.0, -5.0), (0.0, 5.0)], "b double, c double")
    rows = df.select(
        drift_score(F.col("c"), F.col("b")).alias("s"),
        drifted(drift_score(F.col("c"), F.col("b")), 0.1).alias("d"),
        drift_score(F.col("c"), F.col("b"), "abs").alias("a"),
    ).collect()
    assert [round(r["s"], 9) for r in rows] == [0.1, 0.2, -4.0, 0.0]
    assert [r["d"] for r in rows] == [False, True, False, False]
    assert round(rows[2]["a"], 9) == 4.0


def test_class_balance_thresholds(spark):
    def status(counts):
        rows = [(lab,) for lab, n in counts.items() for _ in range(n)]
        return P.class_balance(spark.createDataFrame(rows, "target long")).collect()[0]["status"]

    assert status({0: 1, 1: 10}) == "moderately_imbalanced"
    assert status({0: 5, 1: 10}) == "balanced"
    assert status({0: 1, 1: 11}) == "highly_imbalanced"


def test_label_order(spark):
    strings = spark.createDataFrame([("b",), ("a",), ("B",), ("é",), (None,)], "target string")
    assert [r["label"] for r in PR.label_map(strings).orderBy("label_index").collect()] == ["B", "a", "b", "é"]
    nums = spark.createDataFrame([(10,), (-1,), (2,)], "target long")
    assert [r["label"] for r in PR.label_map(nums).orderBy("label_index").collect()] == [-1, 2, 10]


def test_split_is_exact_and_ignores_layout(spark):
    rows = [(i, i % 3 if i % 7 else 2) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "row_id long, target long")
    a = PR.stratified_split(df, "target", "row_id").select("row_id", "split").collect()
    b = PR.stratified_split(df.repartition(5).orderBy(F.rand(3)), "target", "row_id", prefix_digits=1).collect()
    assert {(r["row_id"], r["split"]) for r in a} == {(r["row_id"], r["split"]) for r in b}
    counts = {}
    for r in b:
        counts.setdefault(r["target"], [0, 0])[r["split"] == "test"] += 1
    quotas = {q.label: q.quota for q in PR.class_quotas({k: sum(v) for k, v in counts.items()}, 0.2)}
    assert {k: v[1] for k, v in counts.items()} == quotas
    assert sum(quotas.values()) == math.ceil(0.2 * 1000)


def test_split_raises_on_single_row_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "row_id long, target long")
    with pytest.raises(ValueError):
        PR.stratified_split(df, "target", "row_id")


def test_scaler_constant_and_population_std(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    sc = {r["feature"]: r for r in PR.fit_scaler(train, ["a", "b"]).collect()}
    assert math.isclose(sc["a"]["scale"], 0.816496580927726)
    assert sc["b"]["scale"] == 1.0
    later = spark.createDataFrame([(2.0, 7.0)], "a double, b double")
    out = PR.apply_scaler(later, PR.scaler_params(PR.fit_scaler(train, ["a", "b"]))).collect()[0]
    assert out["b"] == 2.0 and out["a"] == 0.0


def test_metrics_reference_example(spark):
    pairs = list(zip([0, 0, 0, 1, 2, 0], [0, 0, 1, 1, 1, 0]))
    scored = spark.createDataFrame(pairs, "actual long, predicted long")
    head = EV.headline_metrics(EV.confusion(scored, [0, 1, 2])).collect()[0]
    assert round(head["accuracy"], 6) == 0.666667
    assert round(head["weighted_f1"], 6) == 0.654762
    assert round(head["macro_f1"], 6) == 0.452381


def test_gate_passes_on_warnings_only(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    contract = V.Contract(columns=[V.ColumnRule("a", "int64", max_value=0.0), V.ColumnRule("b", required=True)])
    findings = V.schema_findings(spark, df, contract).unionByName(V.data_findings(df, contract).drop("bound"))
    assert V.gate(findings, "error").collect()[0]["passed"]
    assert not V.gate(findings, "warning").collect()[0]["passed"]


def test_flat_and_nested_contract_agree(spark):
    flat = {"expected_columns": ["a", "c"], "required_columns": ["a"], "value_ranges": {"a": {"min": 0}}}
    nested = {"schema": {"expected_columns": ["a", "c"], "required_columns": ["a"]}, "validation": {"value_ranges": {"a": {"min": 0}}}}
    df = spark.createDataFrame([(-1.0, 2.0)], "a double, b double")
    a = V.validation_report(spark, df, V.Contract.from_config(flat)).collect()
    b = V.validation_report(spark, df, V.Contract.from_config(nested)).collect()
    assert a == b and not a[0]["schema_valid"]


def test_long_form_keeps_all_missing_columns(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "g long, x double")
    out = describe_long(to_long_form(df, ["x"], ["g"]), ["g"]).collect()[0]
    assert out["count"] == 0 and out["p50"] is None
