"""Drift of column means against a baseline, once or batch by batch.

Means come from one wide aggregate with a single small shuffle; comparisons
against a baseline are joins of per-column tables whose size is the number of
columns (times batches), never the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabguard.functions.columns import cleaned, col, drift_score, drifted, utc_date


def _explode_pairs(agg: DataFrame, keep: Sequence[str], pairs: dict[str, Sequence[str]]) -> DataFrame:
    """Turn one row of ``<field>__<column>`` aggregates into one row per column."""
    fields = list(pairs)
    columns = pairs[fields[0]]
    return agg.select(
        *[col(k) for k in keep],
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        *[col(f"{f}__{c}").alias(f) for f in fields],
                    )
                    for c in columns
                ]
            )
        ).alias("_r"),
    ).select(*[col(k) for k in keep], "_r.*")


def column_means(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean per column (NULL and NaN skipped), optionally per group, in long form."""
    agg = df.groupBy(*[col(g) for g in group_cols]).agg(
        *[F.avg(cleaned(df, c)).alias(f"mean__{c}") for c in columns]
    )
    return _explode_pairs(agg, group_cols, {"mean": columns})


def _scored(frame: DataFrame, current: str, baseline: str, threshold: float, denominator: str) -> DataFrame:
    score = drift_score(F.col(current), F.col(baseline), denominator)
    return frame.withColumn("drift_score", score).withColumn(
        "drifted", drifted(F.col("drift_score"), threshold)
    )


def column_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str] | None = None,
    threshold: float = 0.1,
    denominator: str = "signed",
) -> DataFrame:
    """Score each shared numeric column's mean shift from baseline to current."""
    from tabguard.functions.columns import numeric_columns

    if columns is None:
        current_numeric = numeric_columns(current_df)
        columns = [c for c in current_numeric if c in baseline_df.columns]
    base = column_means(baseline_df, columns).withColumnRenamed("mean", "baseline_mean")
    cur = column_means(current_df, columns).withColumnRenamed("mean", "current_mean")
    joined = base.join(cur, "column_name")
    return _scored(joined, "current_mean", "baseline_mean", threshold, denominator).select(
        "column_name", "baseline_mean", "current_mean", "drift_score", "drifted"
    )


def split_drift(
    df: DataFrame,
    is_baseline: Column,
    columns: Sequence[str],
    threshold: float = 0.1,
    denominator: str = "signed",
) -> DataFrame:
    """Drift between the rows where ``is_baseline`` holds and the others, in one scan."""
    agg = df.agg(
        *[F.avg(F.when(is_baseline, cleaned(df, c))).alias(f"baseline_mean__{c}") for c in columns],
        *[F.avg(F.when(~is_baseline, cleaned(df, c))).alias(f"current_mean__{c}") for c in columns],
    )
    long_df = _explode_pairs(agg, [], {"baseline_mean": columns, "current_mean": columns})
    return _scored(long_df, "current_mean", "baseline_mean", threshold, denominator).select(
        "column_name", "baseline_mean", "current_mean", "drift_score", "drifted"
    )


def profile_drift(baseline: DataFrame, current: DataFrame, threshold: float = 0.1, denominator: str = "signed") -> DataFrame:
    """Drift between two stored profiles, over the columns that both describe."""
    means = [p.select("column_name", F.col("mean").alias(f"{name}_mean")) for p, name in ((baseline, "baseline"), (current, "current"))]
    return _scored(means[0].join(means[1], "column_name"), "current_mean", "baseline_mean", threshold, denominator)


def drift_summary(column_drifts: DataFrame) -> DataFrame:
    """Whether any column drifted and the mean of the non-NULL scores.

    With no scored column the answer is ``(false, 0.0, 0)``.
    """
    return column_drifts.agg(
        F.coalesce(F.bool_or("drifted"), F.lit(False)).alias("drift_detected"),
        F.coalesce(F.avg("drift_score"), F.lit(0.0)).alias("drift_score"),
        F.count("drift_score").alias("n_scored"),
    )


def batch_means(df: DataFrame, columns: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """Mean of each column per batch, long form ``(batch, column_name, batch_mean)``."""
    return column_means(df, columns, [batch_col]).withColumnRenamed("mean", "batch_mean")


def drift_history_previous(
    df: DataFrame,
    columns: Sequence[str],
    batch_col: str = "batch_id",
    threshold: float = 0.1,
    denominator: str = "signed",
) -> DataFrame:
    """Each batch against the batch before it, as an overwritten baseline would see it."""
    means = batch_means(df, columns, batch_col)
    w = Window.partitionBy("column_name").orderBy(col(batch_col))
    framed = means.select(
        col(batch_col),
        "column_name",
        "batch_mean",
        F.lag(col(batch_col)).over(w).alias(f"previous_{batch_col}"),
        F.lag("batch_mean").over(w).alias("previous_mean"),
    )
    return _scored(framed, "batch_mean", "previous_mean", threshold, denominator)


def drift_history_fixed(
    df: DataFrame,
    columns: Sequence[str],
    baseline_batch=None,
    batch_col: str = "batch_id",
    threshold: float = 0.1,
    denominator: str = "signed",
) -> DataFrame:
    """Each batch against one fixed baseline batch (default: the first)."""
    means = batch_means(df, columns, batch_col)
    if baseline_batch is None:
        base_id = means.agg(F.min(col(batch_col)).alias("_b0"))
        base = means.join(base_id, col(batch_col) == F.col("_b0")).select(
            "column_name", F.col("batch_mean").alias("baseline_mean")
        )
    else:
        base = means.where(col(batch_col) == F.lit(baseline_batch)).select(
            "column_name", F.col("batch_mean").alias("baseline_mean")
        )
    framed = means.join(base, "column_name", "left").select(
        col(batch_col), "column_name", "batch_mean", "baseline_mean"
    )
    return _scored(framed, "batch_mean", "baseline_mean", threshold, denominator)


def label_drift_by_batch(df: DataFrame, target: str = "target", batch_col: str = "batch_id") -> DataFrame:
    """Class shares per batch and their change from the previous batch.

    Every label seen anywhere gets a row in every batch, 0 when absent.
    """
    labelled = df.where(col(target).isNotNull())
    counts = labelled.groupBy(col(batch_col), col(target)).agg(F.count(F.lit(1)).alias("n"))
    # The class set is small by nature (it is what the model predicts), so it
    # comes to the driver once and every batch is expanded over it locally.
    labels = [r[0] for r in counts.select(col(target)).distinct().collect()]
    batches = df.select(col(batch_col)).distinct()
    if labels:
        label_type = df.schema[target].dataType
        grid = batches.select(
            col(batch_col),
            F.explode(F.array(*[F.lit(v).cast(label_type) for v in sorted(labels)])).alias(target),
        )
    else:
        grid = batches.select(col(batch_col), F.lit(None).cast(df.schema[target].dataType).alias(target)).where(
            F.lit(False)
        )
    full = grid.join(counts, [batch_col, target], "left").select(
        col(batch_col), col(target), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows")
    )
    totals = Window.partitionBy(col(batch_col))
    shared = full.withColumn(
        "share",
        F.when(F.sum("n_rows").over(totals) > 0, F.col("n_rows") / F.sum("n_rows").over(totals)),
    )
    w = Window.partitionBy(col(target)).orderBy(col(batch_col))
    return shared.select(
        col(batch_col),
        col(target),
        "n_rows",
        "share",
        F.lag("share").over(w).alias("previous_share"),
    ).withColumn("share_change", F.col("share") - F.col("previous_share"))


def vector_day_means(
    requests: DataFrame,
    width: int,
    vector_col: str = "features",
    key_col: str = "request_id",
    time_col: str = "received_at",
) -> DataFrame:
    """Per UTC day, the number of distinct valid vectors and each element's mean.

    A vector is valid when it holds exactly ``width`` values, none NULL or NaN.
    """
    vec = col(vector_col)
    valid = requests.where(
        (F.size(vec) == width)
        & ~F.exists(vec, lambda x: x.isNull() | F.isnan(x))
    )
    distinct = valid.select(col(key_col), col(time_col), vec).dropDuplicates([key_col])
    agg = distinct.groupBy(utc_date(col(time_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        *[F.avg(vec[i]).alias(f"current_mean__feature_{i}") for i in range(width)],
    )
    return _explode_pairs(agg, ["day", "n_requests"], {"current_mean": [f"feature_{i}" for i in range(width)]})


def serving_skew_drift(
    samples: DataFrame,
    requests: DataFrame,
    features: Sequence[str],
    threshold: float = 0.1,
) -> DataFrame:
    """Daily drift of request vectors against the training samples' means.

    Element ``i`` of a request vector binds to ``features[i]``.
    """
    base = column_means(samples, features).withColumnRenamed("mean", "baseline_mean")
    cur = vector_day_means(requests, len(features))
    renamed = cur.withColumn(
        "column_name",
        F.element_at(F.array(*[F.lit(f) for f in features]), F.regexp_extract("column_name", r"(\d+)$", 1).cast("int") + 1),
    )
    joined = renamed.join(base, "column_name")
    return _scored(joined, "current_mean", "baseline_mean", threshold, "signed").select(
        "day", "column_name", "n_requests", "current_mean", "baseline_mean", "drift_score", "drifted"
    )
