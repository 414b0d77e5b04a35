"""Validation of a table against a contract.

A contract names the expected columns with their type, whether they must be
filled and their inclusive bounds, plus table-level checks (missing rate, row
count, uniqueness, anomalies, drift, distribution) with thresholds and
``enabled`` flags. Schema findings need only ``df.schema``; every row-level
rule is fused into a single aggregate so the data is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabguard.functions.columns import cleaned, col, missing, to_long_form
from tabguard.operators.quantiles import exact_quantiles

# Type names a contract may use, as pandas spells them, and the Spark type
# each one stands for. Any other name must equal the Spark type name itself.
DTYPE_ALIASES = {
    "float64": "double",
    "float32": "float",
    "int64": "bigint",
    "int32": "int",
    "object": "string",
    "bool": "boolean",
}

FINDING_SCHEMA = T.StructType(
    [
        T.StructField("group", T.IntegerType()),
        T.StructField("order", T.IntegerType()),
        T.StructField("side", T.IntegerType()),
        T.StructField("check", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
        T.StructField("n_violations", T.LongType()),
        T.StructField("severity", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ColumnRule:
    name: str
    dtype: str | None = None
    required: bool = False
    min_value: float | None = None
    max_value: float | None = None


@dataclass(frozen=True)
class TableCheck:
    column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    threshold: float | None = None
    enabled: bool = True


@dataclass
class Contract:
    """Expected columns in contract order plus table-level checks by name."""

    name: str = "contract"
    columns: list[ColumnRule] = field(default_factory=list)
    checks: dict[str, TableCheck] = field(default_factory=dict)

    def check(self, name: str) -> TableCheck | None:
        found = self.checks.get(name)
        return found if found is not None and found.enabled else None

    def threshold(self, name: str, default: float) -> float:
        found = self.check(name)
        if found is None or found.threshold is None:
            return default
        return float(found.threshold)

    @staticmethod
    def from_rules(rules: DataFrame, contract: str) -> "Contract":
        """Load contract ``contract`` from a rule table (only enabled rules).

        Rule tables are configuration: a handful of rows per contract, so they
        are brought to the driver to become column expressions.
        """
        rows = (
            rules.where((F.col("contract") == contract) & F.col("enabled"))
            .orderBy("rule_id")
            .collect()
        )
        out = Contract(name=contract)
        for r in rows:
            d = r.asDict()
            mn = _num(d.get("min_value"))
            mx = _num(d.get("max_value"))
            if d["check_name"] == "column":
                if d.get("column_name") is None:
                    # A column rule that names no column expects nothing.
                    continue
                out.columns.append(
                    ColumnRule(d["column_name"], d.get("expected_dtype"), bool(d.get("required")), mn, mx)
                )
            else:
                out.checks[d["check_name"]] = TableCheck(
                    d.get("column_name"), mn, mx, _num(d.get("threshold")), True
                )
        return out

    @staticmethod
    def from_config(config: Mapping[str, Any], name: str = "config") -> "Contract":
        """Build a contract from a flat or a nested (``schema``/``validation``) config."""
        flat: dict[str, Any] = {}
        for section in ("schema", "validation"):
            if isinstance(config.get(section), Mapping):
                flat.update(config[section])
        flat.update({k: v for k, v in config.items() if k not in ("schema", "validation")})
        dtypes = dict(flat.get("expected_dtypes") or {})
        required = set(flat.get("required_columns") or [])
        ranges = dict(flat.get("value_ranges") or {})
        names = list(flat.get("expected_columns") or [])
        columns = [
            ColumnRule(
                c,
                dtypes.get(c),
                c in required,
                _num((ranges.get(c) or {}).get("min")),
                _num((ranges.get(c) or {}).get("max")),
            )
            for c in names
        ]
        known = set(names)
        for c in [*dtypes, *required, *ranges]:
            if c not in known:
                known.add(c)
                columns.append(
                    ColumnRule(c, dtypes.get(c), c in required, _num((ranges.get(c) or {}).get("min")),
                               _num((ranges.get(c) or {}).get("max")))
                )
        out = Contract(name=name, columns=columns)
        for key, check in (
            ("drift_threshold", "drift"),
            ("anomaly_threshold", "anomaly"),
            ("missing_value_threshold", "missing_rate"),
        ):
            if flat.get(key) is not None:
                out.checks[check] = TableCheck(threshold=float(flat[key]))
        bounds = flat.get("numeric_constraints") or {}
        if bounds:
            out.checks["row_count"] = TableCheck(
                min_value=_num(bounds.get("min_samples")), max_value=_num(bounds.get("max_samples"))
            )
        for item in flat.get("quality_checks") or []:
            key = str(item.get("name", "")).replace("_check", "")
            current = out.checks.get(key, TableCheck())
            out.checks[key] = TableCheck(
                current.column, current.min_value, current.max_value, current.threshold,
                bool(item.get("enabled", True)),
            )
        return out


def _num(v: Any) -> float | None:
    if v is None:
        return None
    v = float(v)
    return None if v != v else v


def dtype_matches(expected: str, actual: str) -> bool:
    return DTYPE_ALIASES.get(expected, expected) == actual


def schema_findings(spark: SparkSession, df: DataFrame, contract: Contract) -> DataFrame:
    """Missing (error), extra (warning) and dtype (warning) findings; no scan."""
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected = [r.name for r in contract.columns]
    expected_set = set(expected)
    rows = []
    for i, r in enumerate(contract.columns):
        if r.name not in present:
            rows.append((0, i, 0, "missing", r.name, None, None, None, "error"))
    for i, name in enumerate(df.columns):
        if name not in expected_set:
            rows.append((1, i, 0, "extra", name, None, None, None, "warning"))
    for i, r in enumerate(contract.columns):
        if r.dtype is not None and r.name in present and not dtype_matches(r.dtype, present[r.name]):
            rows.append((2, i, 0, "dtype", r.name, r.dtype, present[r.name], None, "warning"))
    return spark.createDataFrame(rows, FINDING_SCHEMA)


def _rule_aggregates(df: DataFrame, contract: Contract) -> tuple[list, list]:
    """Aggregate expressions for the null and range rules, and their descriptions."""
    exprs, specs = [], []
    present = set(df.columns)
    for i, r in enumerate(contract.columns):
        if r.required and r.name in present:
            alias = f"_req_{i}"
            exprs.append(F.count_if(missing(df, r.name)).alias(alias))
            specs.append((3, i, 0, "required", r.name, None, alias))
    for i, r in enumerate(contract.columns):
        if r.name not in present:
            continue
        v = cleaned(df, r.name)
        if r.min_value is not None:
            alias = f"_lo_{i}"
            exprs.append(F.count_if(v < F.lit(r.min_value)).alias(alias))
            specs.append((4, i, 0, "below_min", r.name, r.min_value, alias))
        if r.max_value is not None:
            alias = f"_hi_{i}"
            exprs.append(F.count_if(v > F.lit(r.max_value)).alias(alias))
            specs.append((4, i, 1, "above_max", r.name, r.max_value, alias))
    return exprs, specs


def _findings_from_aggregate(agg: DataFrame, specs: list, keep: Sequence[str] = ()) -> DataFrame:
    """One row per rule (with its count) from a row of rule aggregates."""
    entries = [
        F.struct(
            F.lit(g).alias("group"),
            F.lit(o).alias("order"),
            F.lit(s).alias("side"),
            F.lit(check).alias("check"),
            F.lit(name).alias("column_name"),
            F.lit(None if bound is None else repr(float(bound))).cast("string").alias("expected"),
            F.lit(None).cast("string").alias("actual"),
            F.col(alias).cast("long").alias("n_violations"),
            F.lit("warning").alias("severity"),
            F.lit(bound).cast("double").alias("bound"),
        )
        for (g, o, s, check, name, bound, alias) in specs
    ]
    if not entries:
        return agg.select(*[col(k) for k in keep], F.lit(None).alias("_x")).where(F.lit(False)).select(
            *[col(k) for k in keep],
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in FINDING_SCHEMA.fields],
            F.lit(None).cast("double").alias("bound"),
        )
    return (
        agg.select(*[col(k) for k in keep], F.explode(F.array(*entries)).alias("_f"))
        .select(*[col(k) for k in keep], "_f.*")
        .where(F.col("n_violations") > 0)
    )


def data_findings(df: DataFrame, contract: Contract) -> DataFrame:
    """Required-column and range findings, from one aggregate over ``df``."""
    exprs, specs = _rule_aggregates(df, contract)
    agg = df.agg(*exprs) if exprs else df.agg(F.count(F.lit(1)).alias("_n"))
    return _findings_from_aggregate(agg, specs)


def check_columns(spark: SparkSession, df: DataFrame, contract: Contract) -> DataFrame:
    return (
        schema_findings(spark, df, contract)
        .where(F.col("check").isin("missing", "extra"))
        .select("check", "column_name", "severity")
    )


def check_dtypes(spark: SparkSession, df: DataFrame, contract: Contract) -> DataFrame:
    return (
        schema_findings(spark, df, contract)
        .where(F.col("check") == "dtype")
        .select("column_name", "expected", "actual", "severity")
    )


def check_required(df: DataFrame, contract: Contract) -> DataFrame:
    return (
        data_findings(df, contract)
        .where(F.col("check") == "required")
        .select("column_name", "n_violations", "severity")
    )


def check_ranges(df: DataFrame, contract: Contract) -> DataFrame:
    return (
        data_findings(df, contract)
        .where(F.col("check").isin("below_min", "above_max"))
        .select("check", "column_name", "bound", "n_violations", "severity")
    )


def validation_report(spark: SparkSession, df: DataFrame, contract: Contract) -> DataFrame:
    """All findings in report order with a sequence number and schema validity."""
    schema_rows = schema_findings(spark, df, contract)
    data_rows = data_findings(df, contract).drop("bound")
    allf = schema_rows.unionByName(data_rows)
    # Findings are bounded by the number of contract and table columns, so a
    # single ordered window over them is cheap.
    w = Window.orderBy("group", "order", "side")
    valid = Window.partitionBy(F.lit(1))
    return allf.select(
        F.row_number().over(w).cast("int").alias("seq"),
        "check",
        "column_name",
        "expected",
        "actual",
        "n_violations",
        "severity",
        (F.count_if(F.col("severity") == "error").over(valid) == 0).alias("schema_valid"),
    )


def gate(findings: DataFrame, fail_on: str = "error", keep: Sequence[str] = ()) -> DataFrame:
    """Whether downstream work may proceed, and the findings that block it.

    ``findings`` holds ``severity`` and ``column_name`` (and ``keep`` columns,
    e.g. a batch id, that the gate is grouped by).
    """
    if fail_on not in ("error", "warning"):
        raise ValueError("fail_on must be 'error' or 'warning'")
    blocking = F.col("severity") == "error" if fail_on == "error" else F.lit(True)
    flagged = findings.withColumn("_block", blocking)
    grouped = flagged.groupBy(*[col(k) for k in keep]) if keep else flagged.groupBy()
    return grouped.agg(
        F.count_if("_block").alias("n_blocking"),
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("_block"), F.col("column_name"))))).alias(
            "blocking_columns"
        ),
    ).select(*[col(k) for k in keep], (F.col("n_blocking") == 0).alias("passed"), "n_blocking", "blocking_columns")


class GateFailed(RuntimeError):
    """Raised by the enforcing gate when blocking findings exist."""


def enforce_gate(gate_row: DataFrame) -> None:
    """Raise, quoting the blocking columns, when the gate did not pass."""
    for r in gate_row.collect():
        if not r["passed"]:
            raise GateFailed(
                f"validation failed: {r['n_blocking']} blocking finding(s) on columns {list(r['blocking_columns'])}"
            )


def row_count_check(df: DataFrame, contract: Contract, batch_col: str = "batch_id") -> DataFrame:
    """Rows per batch and whether they lie within the contract's inclusive bounds."""
    rule = contract.check("row_count") or TableCheck()
    n = F.col("n_rows")
    ok = F.lit(True)
    if rule.min_value is not None:
        ok = ok & (n >= F.lit(rule.min_value))
    if rule.max_value is not None:
        ok = ok & (n <= F.lit(rule.max_value))
    return df.groupBy(col(batch_col)).agg(F.count(F.lit(1)).alias("n_rows")).select(
        col(batch_col), "n_rows", ok.alias("within_bounds")
    )


def unique_key_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row; a NULL key is a value like any other."""
    return (
        df.groupBy(*[col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def anomaly_check(
    df: DataFrame, is_baseline, columns: Sequence[str], threshold: float = 0.05, n_std: float = 3.0
) -> DataFrame:
    """Columns where too many current values lie far from the baseline mean.

    Baseline mean and sample std come from the baseline rows; a current value
    is an outlier when ``|x - mean| > n_std * std``. The baseline statistics
    are one number pair per column, so they travel to the executors as
    literals of the second pass.
    """
    base = df.agg(
        *[F.avg(F.when(is_baseline, cleaned(df, c))).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(F.when(is_baseline, cleaned(df, c))).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).collect()[0]
    current = df.where(~is_baseline)
    exprs = []
    for i, c in enumerate(columns):
        v = cleaned(df, c)
        exprs.append(F.count(v).alias(f"n_{i}"))
        m, s = base[f"m_{i}"], base[f"s_{i}"]
        if s is None:
            exprs.append(F.lit(None).cast("long").alias(f"o_{i}"))
        else:
            exprs.append(F.count_if(F.abs(v - F.lit(m)) > F.lit(n_std * s)).alias(f"o_{i}"))
    agg = current.agg(*exprs)
    rows = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n_{i}").alias("n_values"),
                        F.col(f"o_{i}").cast("long").alias("n_outliers"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("r")
    ).select("r.*")
    share = F.when(F.col("n_values") > 0, F.col("n_outliers") / F.col("n_values"))
    return rows.select(
        "column_name",
        "n_values",
        "n_outliers",
        share.alias("outlier_share"),
        F.coalesce(share > F.lit(float(threshold)), F.lit(False)).alias("flagged"),
    )


def _explode_row(one_row: DataFrame, columns: Sequence[str], prefix: str, name: str) -> DataFrame:
    return one_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{prefix}{i}").alias(name))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("r")
    ).select("r.*")


def psi_check(df: DataFrame, is_baseline, columns: Sequence[str], threshold: float = 0.1) -> DataFrame:
    """Population stability index of current values over the baseline's quartile bins.

    Bins are ``x <= q1``, ``q1 < x <= q2``, ``q2 < x <= q3`` and ``x > q3``;
    each current share is floored at 1e-6. Columns with tied quartiles give
    no row.
    """
    base_long = to_long_form(df.where(is_baseline), columns)
    quarts = exact_quantiles(base_long, (), (0.25, 0.5, 0.75)).where(
        (F.col("p25") != F.col("p50")) & (F.col("p50") != F.col("p75"))
    )
    cur_long = to_long_form(df.where(~is_baseline), columns).where(F.col("value").isNotNull())
    # One row per profiled column: bounded by the table width, so broadcast.
    binned = cur_long.join(F.broadcast(quarts), "column_name").select(
        "column_name",
        F.when(F.col("value") <= F.col("p25"), 0)
        .when(F.col("value") <= F.col("p50"), 1)
        .when(F.col("value") <= F.col("p75"), 2)
        .otherwise(3)
        .alias("bin"),
    )
    counts = binned.groupBy("column_name").agg(
        *[F.count_if(F.col("bin") == b).alias(f"c{b}") for b in range(4)],
        F.count(F.lit(1)).alias("n"),
    )
    total = None
    for b in range(4):
        p = F.greatest(F.col(f"c{b}") / F.col("n"), F.lit(1e-6))
        term = (p - F.lit(0.25)) * F.log(p / F.lit(0.25))
        total = term if total is None else total + term
    scored = counts.select("column_name", total.alias("psi"))
    return quarts.select("column_name").join(scored, "column_name", "left").select(
        "column_name", "psi", F.coalesce(F.col("psi") > F.lit(float(threshold)), F.lit(False)).alias("flagged")
    )


def batch_validation(
    spark: SparkSession,
    df: DataFrame,
    contract: Contract,
    columns: Sequence[str],
    batch_col: str = "batch_id",
    threshold: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate every batch at once, each against the batch before it.

    One grouped aggregate computes per batch the row count, the null and
    range rule counts and the column means; schema findings come from the
    schema alone. Returns ``(summary, findings)``: one summary row per batch
    (n_rows, schema_valid, n_errors, n_warnings, has_baseline,
    drift_detected, drift_score) and the findings of every batch.
    """
    from tabguard.functions.columns import drift_score, drifted

    if threshold is None:
        threshold = contract.threshold("drift", 0.1)
    exprs, specs = _rule_aggregates(df, contract)
    agg = df.groupBy(col(batch_col)).agg(
        F.count(F.lit(1)).alias("_n"),
        *exprs,
        *[F.avg(cleaned(df, c)).alias(f"_mean_{i}") for i, c in enumerate(columns)],
    )
    agg = agg.persist()
    # Schema findings depend on the schema only: a few rows, known up front.
    schema_list = schema_findings(spark, df, contract).collect()
    n_schema_errors = sum(1 for r in schema_list if r["severity"] == "error")
    n_schema_warnings = len(schema_list) - n_schema_errors
    data_rows = _findings_from_aggregate(agg, specs, [batch_col]).drop("bound")
    per_batch_warn = data_rows.groupBy(col(batch_col)).agg(F.count(F.lit(1)).alias("_w"))
    means = agg.select(
        col(batch_col),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_mean_{i}").alias("m")) for i, c in enumerate(columns)])
        ).alias("_r"),
    ).select(col(batch_col), "_r.*")
    w = Window.partitionBy("column_name").orderBy(col(batch_col))
    scored = means.select(
        col(batch_col), "column_name", "m", F.lag(col(batch_col)).over(w).alias("_prev"), F.lag("m").over(w).alias("_pm")
    ).withColumn("score", drift_score(F.col("m"), F.col("_pm"), "signed"))
    drift = scored.groupBy(col(batch_col)).agg(
        F.max(F.col("_prev").isNotNull()).alias("has_baseline"),
        F.coalesce(F.bool_or(F.when(F.col("_prev").isNotNull(), drifted(F.col("score"), threshold))), F.lit(False)).alias("_dd"),
        F.avg(F.when(F.col("_prev").isNotNull(), F.col("score"))).alias("_ds"),
    )
    summary = (
        agg.select(col(batch_col), F.col("_n").alias("n_rows"))
        .join(per_batch_warn, batch_col, "left")
        .join(drift, batch_col, "left")
        .select(
            col(batch_col),
            "n_rows",
            F.lit(n_schema_errors == 0).alias("schema_valid"),
            F.lit(n_schema_errors).cast("long").alias("n_errors"),
            (F.lit(n_schema_warnings) + F.coalesce(F.col("_w"), F.lit(0))).cast("long").alias("n_warnings"),
            F.coalesce(F.col("has_baseline"), F.lit(False)).alias("has_baseline"),
            F.when(F.col("has_baseline"), F.col("_dd")).otherwise(F.lit(False)).alias("drift_detected"),
            F.when(F.col("has_baseline"), F.coalesce(F.col("_ds"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("drift_score"),
        )
    )
    findings = data_rows
    if schema_list:
        findings = agg.select(
            col(batch_col),
            F.explode(F.array(*[F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in FINDING_SCHEMA.fields]) for r in schema_list])).alias("_f"),
        ).select(col(batch_col), "_f.*").unionByName(data_rows)
    return summary, findings
