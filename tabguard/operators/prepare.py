"""Feature preparation: feature selection, label encoding, exact stratified
splitting and train-only standardisation.

The split is exact and reproducible without ranking a whole class in one
task: rows are ordered inside their class by a seeded MD5 hash; counting rows
per (class, hash prefix) locates, for every class, the one prefix bucket that
straddles the class quota. Rows of earlier buckets are test rows, rows of later
buckets train rows, and only the straddling bucket is ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabguard.functions.columns import cleaned, col, missing

PREFIX_DIGITS = 5


def select_features(df: DataFrame, target: str = "target", keys: Sequence[str] = ()) -> list[str]:
    """Every column except the target and the keys, in table order."""
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is absent")
    skip = {target, *keys}
    return [c for c in df.columns if c not in skip]


def feature_positions(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        [(i, f) for i, f in enumerate(features)],
        T.StructType([T.StructField("position", T.IntegerType()), T.StructField("feature_name", T.StringType())]),
    )


def label_map(df: DataFrame, target: str = "target") -> DataFrame:
    """``(label, label_index)``: distinct non-NULL labels ranked in their own type's order."""
    labels = df.where(col(target).isNotNull()).select(col(target).alias("label")).distinct()
    # The label set is as small as the class count, so one ordered window is fine.
    return labels.select(
        "label", (F.row_number().over(Window.orderBy("label")) - 1).cast("long").alias("label_index")
    )


def encode_labels(df: DataFrame, labels: DataFrame, target: str = "target", out: str = "label_index") -> DataFrame:
    """Attach the label index; the label map has one row per class, so it is broadcast."""
    return df.join(F.broadcast(labels.withColumnRenamed("label", "_label")), col(target) == F.col("_label"), "left").drop(
        "_label"
    ).withColumnRenamed("label_index", out)


def decode_labels(df: DataFrame, labels: DataFrame, index_col: str = "prediction", out: str = "label") -> DataFrame:
    m = labels.withColumnRenamed("label_index", "_idx").withColumnRenamed("label", out)
    return df.join(F.broadcast(m), col(index_col) == F.col("_idx"), "left").drop("_idx")


def split_hash(key: Column, seed: int) -> Column:
    """Lowercase hex MD5 of ``'<seed>:<key>'``: the within-class order of the split."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


@dataclass
class ClassQuota:
    label: object
    n: int
    quota: int


def class_quotas(class_counts: dict, test_size: float) -> list[ClassQuota]:
    """Per-class test sizes that follow class shares exactly (largest remainder).

    ``n_test = ceil(test_size * n)`` in double precision, or ``test_size``
    itself when it is an integer of at least 1. Leftover places go to the
    largest fractional remainders, ties to the smaller label.
    """
    n = sum(class_counts.values())
    k = len(class_counts)
    if n == 0:
        raise ValueError("no labelled rows to split")
    if isinstance(test_size, int) and test_size >= 1:
        n_test = int(test_size)
    else:
        n_test = int(math.ceil(float(test_size) * float(n)))
    if any(c < 2 for c in class_counts.values()):
        raise ValueError("every class needs at least two rows to be split")
    if n_test < k or n - n_test < k:
        raise ValueError(f"test size {n_test} and train size {n - n_test} must each reach the class count {k}")
    # Whole numbers only, so that equal remainders are equal.
    quotas = {lab: c * n_test // n for lab, c in class_counts.items()}
    leftover = n_test - sum(quotas.values())
    order = sorted(class_counts, key=lambda lab: (-(class_counts[lab] * n_test % n), lab))
    for lab in order[:leftover]:
        quotas[lab] += 1
    return [ClassQuota(lab, class_counts[lab], quotas[lab]) for lab in sorted(class_counts)]


def stratified_split(
    df: DataFrame,
    target: str,
    key: str,
    test_size: float = 0.2,
    seed: int = 42,
    prefix_digits: int = PREFIX_DIGITS,
) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-class test quotas.

    ``df`` must hold one row per ``key`` and a non-NULL ``target``. The result
    does not depend on partitioning or row order.
    """
    h = split_hash(col(key), seed)
    hashed = df.withColumn("_h", h).withColumn("_p", F.substring("_h", 1, prefix_digits))
    # Rows per (class, hash prefix): at most classes x 16^prefix_digits rows,
    # reused by the two small driver-side decisions below.
    buckets = hashed.groupBy(col(target).alias("_t"), "_p").agg(F.count(F.lit(1)).alias("_c")).persist()
    w = Window.partitionBy("_t").orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.withColumn("_cum", F.sum("_c").over(w))
    totals = buckets.groupBy("_t").agg(F.sum("_c").alias("_n")).collect()
    if any(r["_t"] is None for r in totals):
        buckets.unpersist()
        raise ValueError(f"target column {target!r} holds NULL labels")
    quotas = class_quotas({r["_t"]: int(r["_n"]) for r in totals}, test_size)
    label_type = df.schema[target].dataType
    qmap = F.create_map(*[x for q in quotas for x in (F.lit(q.label).cast(label_type), F.lit(q.quota))])
    straddle = (
        cum.withColumn("_q", qmap[F.col("_t")])
        # The first bucket whose running total reaches the quota.
        .where((F.col("_cum") - F.col("_c") < F.col("_q")) & (F.col("_cum") >= F.col("_q")))
        .select("_t", "_p", (F.col("_q") - (F.col("_cum") - F.col("_c"))).alias("_need"))
        .collect()
    )
    buckets.unpersist()
    cut = {r["_t"]: (r["_p"], int(r["_need"])) for r in straddle}
    # One straddling bucket per class at most: a k-entry lookup as literals.
    cut_p = F.create_map(*[x for lab, (p, _) in cut.items() for x in (F.lit(lab).cast(label_type), F.lit(p))])
    cut_n = F.create_map(*[x for lab, (_, n) in cut.items() for x in (F.lit(lab).cast(label_type), F.lit(n))])
    if not cut:
        cut_p = F.create_map().cast(T.MapType(label_type, T.StringType()))
        cut_n = F.create_map().cast(T.MapType(label_type, T.IntegerType()))
    bp = cut_p[col(target)] if cut else F.lit(None).cast("string")
    bn = cut_n[col(target)] if cut else F.lit(None).cast("int")
    in_cut = F.coalesce(F.col("_p") == bp, F.lit(False))
    # A class with quota 0 has no cut bucket, so all of its rows train.
    decided = hashed.where(~in_cut).withColumn(
        "split", F.when(bp.isNotNull() & (F.col("_p") < bp), "test").otherwise("train")
    )
    ranked = hashed.where(in_cut).withColumn(
        "_rk", F.row_number().over(Window.partitionBy(col(target)).orderBy("_h", col(key)))
    ).withColumn("split", F.when(F.col("_rk") <= bn, "test").otherwise("train")).drop("_rk")
    return decided.unionByName(ranked).drop("_h", "_p")


def fit_scaler(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, n_values, mean, scale)`` from train rows; scale is the
    population std, 1 when it is 0 or undefined. NULL and NaN are ignored."""
    agg = train.agg(
        *[F.count(cleaned(train, f)).alias(f"n_{i}") for i, f in enumerate(features)],
        *[F.avg(cleaned(train, f)).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(cleaned(train, f)).alias(f"s_{i}") for i, f in enumerate(features)],
    )
    rows = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"n_{i}").alias("n_values"),
                        F.col(f"m_{i}").alias("mean"),
                        F.col(f"s_{i}").alias("_s"),
                    )
                    for i, f in enumerate(features)
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows.select(
        "feature",
        "n_values",
        "mean",
        F.when(F.col("_s").isNull() | (F.col("_s") == 0), F.lit(1.0)).otherwise(F.col("_s")).alias("scale"),
    )


def identity_scaler(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """A scaler that changes nothing, saved when scaling is switched off."""
    return spark.createDataFrame(
        [(f, 0, 0.0, 1.0) for f in features], "feature string, n_values long, mean double, scale double"
    )


def scaler_params(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted scaler as ``{feature: (mean, scale)}``: one pair per feature."""
    return {r["feature"]: (r["mean"] if r["mean"] is not None else 0.0, r["scale"]) for r in scaler.collect()}


def scale_columns(df: DataFrame, params: dict[str, tuple[float, float]]) -> list[Column]:
    """``(x - mean) / scale`` per feature as literal arithmetic; NULL and NaN stay NULL."""
    out = []
    for c in df.columns:
        if c in params:
            mean, scale = params[c]
            out.append(((cleaned(df, c) - F.lit(mean)) / F.lit(scale)).alias(c))
        else:
            out.append(col(c))
    return out


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]] | None) -> DataFrame:
    """Standardise the scaler's features; ``None`` passes values through (NaN as NULL)."""
    if params is None:
        return df.select(*[cleaned(df, c).alias(c) for c in df.columns])
    return df.select(*scale_columns(df, params))


def complete_rows(df: DataFrame, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~missing(df, c)
    return cond
