"""Column expressions shared by every operator.

Everything here builds native Spark expressions, so callers stay inside
whole-stage code generation and nothing runs row by row in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric(dtype: T.DataType) -> bool:
    """Numeric in the profiling sense: booleans are not numbers."""
    return isinstance(dtype, T.NumericType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns of ``df`` in table order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def cleaned(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so NaN is treated as missing."""
    c = col(name)
    if is_float(df.schema[name].dataType):
        return F.when(F.isnan(c), F.lit(None).cast(df.schema[name].dataType)).otherwise(c)
    return c


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is NULL, or NaN in a floating-point column."""
    c = col(name)
    if is_float(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drift_score(current: Column, baseline: Column, denominator: str = "signed") -> Column:
    """Relative mean shift ``|current - baseline| / baseline``.

    ``denominator='signed'`` divides by the baseline mean as it is, so a
    negative baseline can never exceed the threshold; ``'abs'`` divides by its
    absolute value. A zero baseline scores 0 and a missing mean scores NULL.
    """
    if denominator not in ("signed", "abs"):
        raise ValueError(f"denominator must be 'signed' or 'abs', not {denominator!r}")
    denom = baseline if denominator == "signed" else F.abs(baseline)
    return (
        F.when(current.isNull() | baseline.isNull(), F.lit(None).cast("double"))
        .when(baseline == 0, F.lit(0.0))
        .otherwise(F.abs(current - baseline) / denom)
    )


def drifted(score: Column, threshold: float) -> Column:
    """Strictly above the threshold; a NULL score never drifts."""
    return F.coalesce(score > F.lit(float(threshold)), F.lit(False))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, 0 when undefined, as classification metrics define it."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def to_long_form(
    df: DataFrame,
    value_columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name_col: str = "column_name",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``value_columns`` into ``(ids..., column_name, value double)``.

    NaN becomes NULL first, so every downstream aggregate treats NaN and NULL
    alike as missing.
    """
    if not value_columns:
        schema = [f"{c}" for c in id_columns]
        return df.select(*[col(c) for c in schema]).where(F.lit(False)).select(
            *[col(c) for c in schema],
            F.lit(None).cast("string").alias(name_col),
            F.lit(None).cast("double").alias(value_col),
        )
    projected = df.select(
        *[col(c) for c in id_columns],
        *[cleaned(df, c).cast("double").alias(c) for c in value_columns],
    )
    return projected.unpivot(
        [col(c) for c in id_columns], [col(c) for c in value_columns], name_col, value_col
    )
