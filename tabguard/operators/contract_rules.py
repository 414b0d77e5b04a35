"""Rows that break a contract, and contracts derived from past rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabguard.functions.columns import cleaned, missing
from tabguard.operators import profile as P
from tabguard.operators.validate import DTYPE_ALIASES, Contract

RULES = (
    "rule_id long, contract string, check_name string, column_name string, expected_dtype string, "
    "required boolean, min_value double, max_value double, threshold double, enabled boolean"
)


def violations(df: DataFrame, contract: Contract) -> Column:
    """Every way in which a row breaks a column rule, as ``way:column`` in order; empty if it breaks none.

    Bounds are inclusive, and missing values pass them. Rules for columns that
    ``df`` lacks say nothing about a row.
    """
    broken = []
    for rule in contract.columns:
        if rule.name not in df.columns:
            continue
        value = cleaned(df, rule.name)
        if rule.required:
            broken.append(F.when(missing(df, rule.name), F.lit(f"missing:{rule.name}")))
        if rule.min_value is not None:
            broken.append(F.when(value < rule.min_value, F.lit(f"below_min:{rule.name}")))
        if rule.max_value is not None:
            broken.append(F.when(value > rule.max_value, F.lit(f"above_max:{rule.name}")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*broken).cast("array<string>"))))


def inferred_rules(history: DataFrame, name: str, fenced: Sequence[str], ranged: Sequence[str], k: float = 3.0) -> DataFrame:
    """Contract ``name`` as rule rows, one for each column, that ``history`` keeps.

    Values of ``fenced`` columns may lie ``k`` interquartile ranges outside the
    quartiles, those of ``ranged`` columns between the extremes seen. A column is
    required if no value was ever missing, and nothing is required without rows.
    """
    spark = history.sparkSession
    seen = history.agg(F.count("*").alias("n"), *[F.count_if(missing(history, c)).alias(f"missing {c}") for c in history.columns]).first()
    # One row per column of the table.
    stats = {r.column_name: r for r in P.describe_numeric(history, [*fenced, *ranged]).collect() if r["count"]}
    first_id = spark.range(1).select(F.crc32(F.lit(name).cast("binary"))).first()[0] * 1000
    names = {spark_type: known for known, spark_type in DTYPE_ALIASES.items()}
    rows = []
    for i, field in enumerate(history.schema.fields):
        least = most = None
        if field.name in stats:
            s = stats[field.name]
            spread = k * (s.p75 - s.p25)
            least, most = (s.p25 - spread, s.p75 + spread) if field.name in fenced else (float(s.min), float(s.max))
        kind = field.dataType.simpleString()
        required = seen["n"] > 0 and seen[f"missing {field.name}"] == 0
        rows.append((first_id + i, name, "column", field.name, names.get(kind, kind), required, least, most, None, True))
    return spark.createDataFrame(rows, RULES)
