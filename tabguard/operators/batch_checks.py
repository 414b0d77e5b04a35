"""Every check of a data contract on every load batch at once.

Two grouped aggregates serve all batches and rules: the first gives what a batch
shows by itself (rows, missing values, bounds, means), the second compares its
values with the batch before it (outliers and quartile bins). So the number of
jobs does not grow with batches or rules, and a batch that holds a tenth of all
rows is aggregated in parts like the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabguard.functions.columns import cleaned, col, drift_score, missing, to_long_form
from tabguard.operators.quantiles import QUARTILES, exact_quantiles
from tabguard.operators.validate import Contract, _num, _rule_aggregates

#: Thresholds of rules that give none.
DEFAULT_THRESHOLDS = {"anomaly": 0.05}
DEFAULT_THRESHOLD = 0.1
OUTLIER_STDS = 3.0
LEAST_SHARE = 1e-6


def with_previous(batches: DataFrame, batch_col: str) -> DataFrame:
    """Add ``previous``: the nearest smaller batch. There is one row per batch, so one task orders them."""
    return batches.withColumn("previous", F.lag(col(batch_col)).over(Window.orderBy(col(batch_col))))


def quartile_bins(df: DataFrame, columns: Sequence[str], batch_col: str) -> DataFrame:
    """Exact quartiles of each batch: ``batch_col`` and one array ``[q1, q2, q3]`` per column, ``q_0``, ``q_1``, ..."""
    quartiles = exact_quantiles(to_long_form(df, columns, [batch_col]), [batch_col], QUARTILES)
    found = F.array("p25", "p50", "p75")
    return quartiles.groupBy(col(batch_col)).agg(
        *[F.max(F.when(F.col("column_name") == c, found)).alias(f"q_{i}") for i, c in enumerate(columns)]
    )


def _compared(df: DataFrame, baselines: DataFrame, batch_col: str) -> DataFrame:
    """Rows with their batch's row of ``baselines``; Spark broadcasts that table while it is small."""
    return df.join(baselines.withColumnRenamed(batch_col, "_batch"), col(batch_col) == F.col("_batch"))


def _bin_counts(value: Column, q: Column, i: int) -> list[Column]:
    """Values of a column up to each quartile, and all of them."""
    return [*[F.count_if(value <= F.get(q, k)).alias(f"le_{i}_{k}") for k in range(3)], F.count(value).alias(f"n_{i}")]


def _psi(q: Column, i: int) -> Column:
    """Population stability index from the counts of :func:`_bin_counts`; NULL without values or with tied quartiles."""
    up_to = [F.lit(0), *[F.col(f"le_{i}_{k}") for k in range(3)], F.col(f"n_{i}")]
    shares = [F.greatest((b - a) / F.col(f"n_{i}"), F.lit(LEAST_SHARE)) for a, b in zip(up_to, up_to[1:])]
    total = reduce(lambda x, y: x + y, [(p - 0.25) * F.log(p / 0.25) for p in shares])
    apart = (F.get(q, 0) != F.get(q, 1)) & (F.get(q, 1) != F.get(q, 2))
    return F.when(apart & (F.col(f"n_{i}") > 0), total)


def psi_by_batch(df: DataFrame, columns: Sequence[str], threshold: float = DEFAULT_THRESHOLD, batch_col: str = "batch_id") -> DataFrame:
    """One row per batch and column: how far its values moved over the quartile bins of the batch before.

    ``psi`` is NULL for the first batch, where either batch has no value, and
    where quartiles of the batch before are equal.
    """
    batches = with_previous(df.select(col(batch_col)).distinct(), batch_col)
    bins = quartile_bins(df, columns, batch_col).withColumnRenamed(batch_col, "previous")
    baselines = batches.join(bins, "previous", "left")
    quartiles = [f"q_{i}" for i in range(len(columns))]
    counted = _compared(df, baselines, batch_col).groupBy(col(batch_col)).agg(
        F.first("previous").alias("previous"),
        *[F.first(q).alias(q) for q in quartiles],
        *[c for i, name in enumerate(columns) for c in _bin_counts(cleaned(df, name), F.col(f"q_{i}"), i)],
    )
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _psi(F.col(f"q_{i}"), i).alias("psi")) for i, c in enumerate(columns)]))
    return counted.select(col(batch_col), F.col("previous").alias(f"previous_{batch_col}"), rows.alias("r")).select(
        batch_col, "r.column_name", f"previous_{batch_col}", "r.psi", F.coalesce(F.col("r.psi") > threshold, F.lit(False)).alias("flagged")
    )


def fingerprints(df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """``batch_col`` and a ``data_digest`` that changes when a batch gains, loses or changes rows."""
    row = F.pmod(F.xxhash64(*[col(c) for c in df.columns]), F.lit(1 << 31))
    return df.groupBy(col(batch_col)).agg(F.concat_ws("-", F.count("*"), F.sum(row)).alias("data_digest"))


def contract_digest(rules: DataFrame, contract: str) -> str:
    """A digest of the enabled rules of a contract."""
    rows = rules.where((F.col("contract") == contract) & F.col("enabled")).orderBy("rule_id").collect()
    return hashlib.sha256(repr([tuple(r) for r in rows]).encode()).hexdigest()


def contract_reports(df: DataFrame, rules: DataFrame, contract: str, columns: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """One report per batch: ``schema_valid`` and ``checks``, one for each enabled rule that is not a column rule.

    A check has ``rule_id``, ``check_name``, ``n_findings`` and ``passed``.
    ``columns`` are those compared with the batch before: by mean (``drift``), by
    outliers (``anomaly``) and by quartile bins (``distribution``). The first
    batch has none before it, and so no such findings.
    """
    expected = Contract.from_rules(rules, contract)
    checks = rules.where((F.col("contract") == contract) & F.col("enabled") & (F.col("check_name") != "column")).orderBy("rule_id").collect()
    names = {r.check_name for r in checks}
    known = {"completeness", "range", "missing_rate", "row_count", "uniqueness", "drift", "anomaly", "distribution"}
    if names - known:
        raise ValueError(f"contract {contract!r} has unknown checks: {sorted(names - known)}")
    absent = sum(r.name not in df.columns for r in expected.columns)

    bounds, described = _rule_aggregates(df, expected)
    sides = [(e, d[-1]) for e, d in zip(bounds, described) if d[3] in ("below_min", "above_max")]
    own = df.groupBy(col(batch_col)).agg(
        F.count("*").alias("n_rows"),
        *[e for e, _ in sides],
        *[F.count_if(missing(df, c)).alias(f"missing_{i}") for i, c in enumerate(df.columns)],
        *[F.avg(cleaned(df, c)).alias(f"mean_{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(cleaned(df, c)).alias(f"std_{i}") for i, c in enumerate(columns)],
    )
    order = Window.orderBy(col(batch_col))
    before = [F.lag(f"{k}_{i}").over(order).alias(f"{k}_before_{i}") for k in ("mean", "std") for i in range(len(columns))]
    # One row per batch: what follows reads it several times.
    table = own.select("*", *before, F.lag(col(batch_col)).over(order).alias("previous")).persist()

    if names & {"anomaly", "distribution"}:
        baselines = table.select(col(batch_col), "previous", *[f"{k}_before_{i}" for k in ("mean", "std") for i in range(len(columns))])
        counts = [
            F.count_if(F.abs(cleaned(df, c) - F.col(f"mean_before_{i}")) > OUTLIER_STDS * F.col(f"std_before_{i}")).alias(f"outliers_{i}")
            for i, c in enumerate(columns)
        ]
        if "distribution" in names:
            baselines = baselines.join(quartile_bins(df, columns, batch_col).withColumnRenamed(batch_col, "previous"), "previous", "left")
            counts += [F.first(f"q_{i}").alias(f"q_{i}") for i in range(len(columns))]
            counts += [n for i, c in enumerate(columns) for n in _bin_counts(cleaned(df, c), F.col(f"q_{i}"), i)]
        else:
            counts += [F.count(cleaned(df, c)).alias(f"n_{i}") for i, c in enumerate(columns)]
        table = table.join(_compared(df, baselines.drop("previous"), batch_col).groupBy(col(batch_col)).agg(*counts), batch_col, "left")
    for key in sorted({r.column_name or "row_id" for r in checks if r.check_name == "uniqueness"}):
        repeated = df.groupBy(col(batch_col), col(key).alias("_key")).count().where("count > 1")
        table = table.join(repeated.groupBy(col(batch_col)).agg(F.count("*").alias(f"repeated {key}")), batch_col, "left")

    def count(flags: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, [F.coalesce(f, F.lit(False)).cast("long") for f in flags], F.lit(0).cast("long"))

    def findings(rule) -> Column:
        threshold = _num(rule.threshold)
        threshold = DEFAULT_THRESHOLDS.get(rule.check_name, DEFAULT_THRESHOLD) if threshold is None else threshold
        each = range(len(columns))
        if rule.check_name == "completeness":
            return F.lit(absent).cast("long")
        if rule.check_name == "range":
            return count([F.col(alias) > 0 for _, alias in sides])
        if rule.check_name == "missing_rate":
            return count([F.col(f"missing_{i}") / F.col("n_rows") > threshold for i in range(len(df.columns))])
        if rule.check_name == "row_count":
            least, most = _num(rule.min_value), _num(rule.max_value)
            return count([F.lit(False) if least is None else F.col("n_rows") < least, F.lit(False) if most is None else F.col("n_rows") > most])
        if rule.check_name == "uniqueness":
            return F.coalesce(F.col(f"`repeated {rule.column_name or 'row_id'}`"), F.lit(0)).cast("long")
        if rule.check_name == "drift":
            return count([drift_score(F.col(f"mean_{i}"), F.col(f"mean_before_{i}")) > threshold for i in each])
        if rule.check_name == "anomaly":
            return count([F.when(F.col(f"std_before_{i}").isNotNull() & (F.col(f"n_{i}") > 0), F.col(f"outliers_{i}") / F.col(f"n_{i}")) > threshold for i in each])
        return count([_psi(F.col(f"q_{i}"), i) > threshold for i in each])

    found = [
        F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.lit(r.check_name).alias("check_name"), findings(r).alias("n_findings")) for r in checks
    ]
    listed = F.array(*found) if found else F.array().cast("array<struct<rule_id:bigint,check_name:string,n_findings:bigint>>")
    judged = F.transform(listed, lambda r: F.struct(r["rule_id"].alias("rule_id"), r["check_name"].alias("check_name"), r["n_findings"].alias("n_findings"), (r["n_findings"] == 0).alias("passed")))
    return table.select(col(batch_col), F.lit(absent == 0).alias("schema_valid"), judged.alias("checks"))


def gate_reports(reports: DataFrame, expected: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """``batch_col``, ``passed`` and ``reason`` for every batch of ``expected``, judged by its saved report only.

    Both tables have ``data_digest`` and ``contract_digest``. A batch fails when
    it has no report ('missing'), when data or contract have changed since
    ('stale'), or when its report says that the schema is not valid ('invalid').
    """
    saved = reports.select(col(batch_col), F.struct("data_digest", "contract_digest").alias("of"), "schema_valid")
    now = expected.select(col(batch_col), F.struct("data_digest", "contract_digest").alias("now"))
    reason = (
        F.when(F.col("of").isNull(), "missing").when(F.col("of") != F.col("now"), "stale").when(~F.coalesce("schema_valid", F.lit(False)), "invalid")
    )
    return now.join(saved, batch_col, "left").select(batch_col, reason.isNull().alias("passed"), reason.alias("reason"))
