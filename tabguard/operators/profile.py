"""Profiling: shape, missing values, duplicates, numeric description, labels.

Every profile is one aggregate over the input (partial on each executor, one
small shuffle) whose result grows with the number of columns or classes, never
with the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabguard.functions.columns import col, is_float, missing, numeric_columns, to_long_form
from tabguard.operators.quantiles import describe_long

KEY_COLUMNS = ("row_id", "batch_id")


def profile_columns(df: DataFrame, exclude: Sequence[str] = KEY_COLUMNS) -> list[str]:
    """Numeric columns that get statistics: all but the identifiers."""
    return numeric_columns(df, exclude)


def table_shape(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, Spark type, row and column counts."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("n_cols", T.IntegerType()),
        ]
    )
    layout = spark.createDataFrame(
        [
            (name, f.name, i + 1, f.dataType.simpleString(), len(df.columns))
            for name, df in tables.items()
            for i, f in enumerate(df.schema.fields)
        ],
        schema,
    )
    counts = None
    for name, df in tables.items():
        one = df.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return layout.join(counts, "table_name").select(
        "table_name", "column_name", "ordinal", "data_type", "n_rows", "n_cols"
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per column (NULL, or NaN in floating columns) and in total.

    An array counts as missing only when it is NULL itself.
    """
    counts = df.agg(
        *[F.count_if(missing(df, c)).alias(c) for c in df.columns]
    )
    per_col = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("n_missing")) for c in df.columns])
        ).alias("r")
    ).select("r.*")
    w = Window.partitionBy(F.lit(1))
    return per_col.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "n_missing",
        F.sum("n_missing").over(w).alias("table_missing"),
    )


def duplicate_rows(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows that repeat an earlier row in full (or on ``cols``); removes nothing.

    Grouping, unlike ``count(DISTINCT ...)``, keeps rows holding NULLs and
    treats NULL as equal to NULL and NaN as equal to NaN.
    """
    keys = list(cols) if cols else df.columns
    per_value = df.groupBy(*[col(c) for c in keys]).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_duplicates"),
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    exact: bool = True,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column.

    NULL and NaN are skipped; quartiles interpolate linearly. With
    ``exact=False`` quartiles come from a bounded-memory sketch.
    """
    cols = list(columns) if columns is not None else profile_columns(df, [*KEY_COLUMNS, *group_cols])
    long_df = to_long_form(df, cols, group_cols)
    out = describe_long(long_df, group_cols, exact=exact)
    if group_cols or not cols:
        return out
    # Every column gets a row even when the table is empty (count 0).
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *[c for c in out.columns if c not in ("column_name", "count")]
    )


def batch_profiles(df: DataFrame, batch_col: str = "batch_id", columns: Sequence[str] | None = None) -> DataFrame:
    """Profile of every batch: rows, missing values and the numeric description."""
    cols = list(columns) if columns is not None else profile_columns(df, [*KEY_COLUMNS, batch_col])
    stats = describe_numeric(df, cols, exact=True, group_cols=[batch_col])
    sizes = df.groupBy(col(batch_col)).agg(F.count(F.lit(1)).alias("n_rows"))
    out = stats.join(sizes, batch_col).select(
        col(batch_col),
        "column_name",
        "n_rows",
        (F.col("n_rows") - F.col("count")).alias("n_missing"),
        "count",
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )
    return out


def class_distribution(df: DataFrame, target: str = "target") -> DataFrame:
    """Rows per distinct non-NULL label, with the number of labels on each row."""
    counts = df.where(col(target).isNotNull()).groupBy(col(target)).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.select(
        col(target),
        "n_rows",
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("n_classes"),
    )


def class_balance(df: DataFrame, target: str = "target") -> DataFrame:
    """Smallest class over largest, rated highly, moderately or not imbalanced."""
    counts = df.where(col(target).isNotNull()).groupBy(col(target)).agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = counts.agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.coalesce(F.min("n"), F.lit(0)).cast("long").alias("min_count"),
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_count"),
    )
    ratio = F.when(F.col("max_count") > 0, F.col("min_count") / F.col("max_count"))
    return agg.select(
        "n_classes",
        "min_count",
        "max_count",
        ratio.alias("balance_ratio"),
        F.when(ratio.isNull(), F.lit(None).cast("string"))
        .when(ratio < 0.1, F.lit("highly_imbalanced"))
        .when(ratio < 0.5, F.lit("moderately_imbalanced"))
        .otherwise(F.lit("balanced"))
        .alias("status"),
    )


def missing_rates(df: DataFrame, threshold: float, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing count and share per column, flagged above ``threshold``."""
    cols = list(columns) if columns is not None else df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(missing(df, c)).alias(c) for c in cols],
    )
    rows = agg.select(
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("n_missing")) for c in cols])
        ).alias("r"),
    )
    rate = F.when(F.col("_n") > 0, F.col("r.n_missing") / F.col("_n"))
    return rows.select(
        F.col("r.column_name").alias("column_name"),
        F.col("r.n_missing").alias("n_missing"),
        rate.alias("missing_rate"),
        F.coalesce(rate > F.lit(float(threshold)), F.lit(False)).alias("flagged"),
    )


def missing_rates_by_batch(
    df: DataFrame, threshold: float, columns: Sequence[str], batch_col: str = "batch_id"
) -> DataFrame:
    """Per batch and column: rows, missing values, their share and the flag."""
    agg = df.groupBy(col(batch_col)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(missing(df, c)).alias(c) for c in columns],
    )
    long_df = agg.select(
        col(batch_col),
        "n_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("n_missing")) for c in columns])
        ).alias("r"),
    )
    rate = F.col("r.n_missing") / F.col("n_rows")
    return long_df.select(
        col(batch_col),
        F.col("r.column_name").alias("column_name"),
        "n_rows",
        F.col("r.n_missing").alias("n_missing"),
        rate.alias("missing_rate"),
        (rate > F.lit(float(threshold))).alias("flagged"),
    )


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_float(f.dataType)]
