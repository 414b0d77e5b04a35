"""The preprocessing stage over ``samples``: features, labels, split, scaler.

``prepare`` builds the kept rows with their split and label index plus the
train-only scaler; ``preprocess_job`` writes them (splits partitioned by
``split``, scaler, label map, feature order and a summary) so that training
reads a materialised table instead of re-running the lineage.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.functions.columns import cleaned, col
from tabguard.operators import prepare as PR
from tabguard.sources import splits as SPL
from tabguard.sources.tables import read_table, run_dir

TARGET = "target"
KEY = "row_id"
NON_FEATURES = ("row_id", "batch_id", "event_time", "loaded_at")
TEST_SIZE = 0.2
SEED = 42


def distinct_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``row_id``: re-delivered copies collapse (map-side first)."""
    return read_table(spark, root, "samples").dropDuplicates([KEY])


def sample_features(df: DataFrame) -> list[str]:
    return PR.select_features(df, TARGET, NON_FEATURES)


@dataclass
class Prepared:
    """Kept rows (key, split, label, label_index, raw features) and fitted state."""

    rows: DataFrame
    features: list[str]
    labels: DataFrame
    scaler: DataFrame
    params: dict
    kept: DataFrame

    def scaled(self) -> DataFrame:
        """``row_id, split, label_index`` and the standardised features."""
        return self.rows.select(
            KEY,
            "split",
            "label_index",
            *[((col(f) - F.lit(self.params[f][0])) / F.lit(self.params[f][1])).alias(f) for f in self.features],
        )


def prepare(
    spark: SparkSession,
    samples: DataFrame,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    scale_features: bool = True,
) -> Prepared:
    """Distinct labelled complete rows, encoded, split exactly and scaled from train."""
    features = sample_features(samples)
    kept = samples.where(col(TARGET).isNotNull() & PR.complete_rows(samples, features)).select(
        KEY, TARGET, *[cleaned(samples, f).alias(f) for f in features]
    )
    kept = kept.persist()
    labels = PR.label_map(kept, TARGET)
    split = PR.stratified_split(kept, TARGET, KEY, test_size, seed)
    rows = PR.encode_labels(split, labels, TARGET).select(KEY, "split", TARGET, "label_index", *features)
    if scale_features:
        scaler = PR.fit_scaler(rows.where(F.col("split") == "train"), features)
    else:
        scaler = PR.identity_scaler(spark, features)
    params = PR.scaler_params(scaler)
    return Prepared(rows, features, labels, scaler, params, kept)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature positions of samples: all columns but target and keys, in order."""
    s = read_table(spark, root, "samples")
    return PR.feature_positions(spark, sample_features(s))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """The sorted label map of samples' non-NULL targets."""
    return PR.label_map(read_table(spark, root, "samples"), TARGET).select("label", "label_index")


def stratified_split(spark: SparkSession, root: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Exact per-class train/test assignment of the distinct labelled rows."""
    d = distinct_samples(spark, root).where(col(TARGET).isNotNull()).select(KEY, TARGET)
    return PR.stratified_split(d, TARGET, KEY, test_size, seed).select(KEY, TARGET, "split")


def preprocess_samples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the preprocessing stage and return its saved rows, both splits.

    ``out_dir`` then also holds the scaler, the label map, the feature order and
    a summary of counts, rows left out and steps.
    """
    out = out_dir or run_dir(spark, "preprocess")
    preprocess_job(spark, distinct_samples(spark, root), out)
    rows = spark.read.parquet(f"{out}/splits/data")
    return rows.select(KEY, "split", "label_index", *SPL.read_feature_names(spark, f"{out}/splits"))


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Train-only mean and population std per feature."""
    return prepare(spark, distinct_samples(spark, root)).scaler


def apply_scaler(spark: SparkSession, root: str, scale_features: bool = True) -> DataFrame:
    """Every distinct samples row standardised with the train-only scaler."""
    d = distinct_samples(spark, root)
    p = prepare(spark, d, scale_features=scale_features)
    params = p.params if scale_features else None
    return PR.apply_scaler(d.select(KEY, *p.features), params)


def split_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split and label, per split, and in total (a rollup)."""
    rows = prepare(spark, distinct_samples(spark, root)).rows
    return rows.rollup("split", "label_index").agg(F.count(F.lit(1)).alias("n_rows"))


def scaling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Feature spreads before and after scaling, per split."""
    p = prepare(spark, distinct_samples(spark, root))
    raw = p.rows
    sc = p.scaled()
    train_raw = raw.where(F.col("split") == "train").agg(
        *[F.avg(f).alias(f"a_{i}") for i, f in enumerate(p.features)],
        *[F.stddev_samp(f).alias(f"b_{i}") for i, f in enumerate(p.features)],
    )
    scaled = sc.agg(
        *[F.avg(F.when(F.col("split") == "train", col(f))).alias(f"c_{i}") for i, f in enumerate(p.features)],
        *[F.stddev_pop(F.when(F.col("split") == "train", col(f))).alias(f"d_{i}") for i, f in enumerate(p.features)],
        *[F.avg(F.when(F.col("split") == "test", col(f))).alias(f"e_{i}") for i, f in enumerate(p.features)],
        *[F.stddev_pop(F.when(F.col("split") == "test", col(f))).alias(f"g_{i}") for i, f in enumerate(p.features)],
    )
    # Two one-row aggregates side by side: a single-row product, not a row join.
    both = train_raw.join(scaled, how="inner")
    return both.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"a_{i}").alias("train_mean_raw"),
                        F.col(f"b_{i}").alias("train_std_raw"),
                        F.col(f"c_{i}").alias("train_mean_scaled"),
                        F.col(f"d_{i}").alias("train_std_scaled"),
                        F.col(f"e_{i}").alias("test_mean_scaled"),
                        F.col(f"g_{i}").alias("test_std_scaled"),
                    )
                    for i, f in enumerate(p.features)
                ]
            )
        ).alias("r")
    ).select("r.*")


def preprocess_job(
    spark: SparkSession,
    samples: DataFrame,
    out_dir: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    scale_features: bool = True,
) -> dict:
    """Run the preprocessing stage and persist its outputs under ``out_dir``.

    Writes ``splits/`` (partitioned by split, feature order in a manifest),
    ``scaler/``, ``labels/`` and ``summary.json``; returns the summary.
    """
    n_in = samples.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(col(TARGET).isNull()).alias("no_target"),
    ).collect()[0]
    p = prepare(spark, samples, test_size, seed, scale_features)
    SPL.write_splits(p.scaled(), f"{out_dir}/splits", p.features, "label_index")
    p.scaler.write.mode("overwrite").parquet(f"{out_dir}/scaler")
    p.labels.write.mode("overwrite").parquet(f"{out_dir}/labels")
    counts = spark.read.parquet(f"{out_dir}/splits/data").groupBy("split", "label_index").count().collect()
    train = sum(r["count"] for r in counts if r["split"] == "train")
    test = sum(r["count"] for r in counts if r["split"] == "test")
    summary = {
        "n_features": len(p.features),
        "feature_names": p.features,
        "n_train": int(train),
        "n_test": int(test),
        "class_counts": {str(r["label_index"]): 0 for r in counts},
        "left_out_missing_target": int(n_in["no_target"]),
        "left_out_missing_feature": int(n_in["n"] - n_in["no_target"] - train - test),
        "steps": {"encode_labels": True, "stratified_split": True, "scale_features": bool(scale_features)},
        "test_size": test_size,
        "seed": seed,
    }
    for r in counts:
        summary["class_counts"][str(r["label_index"])] += int(r["count"])
    p.kept.unpersist()
    _write_text(spark, f"{out_dir}/summary.json", json.dumps(summary, sort_keys=True))
    return summary


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text document through Spark, so any Hadoop file system works."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def written_splits(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """Run the stage into a fresh folder and read one split back."""
    out = run_dir(spark, "preprocess")
    preprocess_job(spark, distinct_samples(spark, root), out)
    return SPL.read_split(spark, f"{out}/splits", split)
