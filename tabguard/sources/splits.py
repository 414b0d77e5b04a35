"""Persisted train/test splits: Parquet partitioned by ``split``.

The ordered feature names are stored next to the data, so a reader can bind
vectors by position without the training code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_splits(df: DataFrame, path: str, features: Sequence[str], label_col: str = "label_index") -> None:
    """Write rows partitioned by ``split`` and the feature order; replaces earlier output."""
    df.write.mode("overwrite").partitionBy("split").parquet(f"{path}/data")
    spark = df.sparkSession
    spark.createDataFrame(
        [(i, f, label_col) for i, f in enumerate(features)], "position int, feature_name string, label_col string"
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/features")


def read_feature_names(spark: SparkSession, path: str) -> list[str]:
    rows = spark.read.parquet(f"{path}/features").orderBy("position").collect()
    return [r["feature_name"] for r in rows]


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """One split's rows; the partition filter prunes the other split's files."""
    features = read_feature_names(spark, path)
    df = spark.read.parquet(f"{path}/data").where(F.col("split") == split)
    return df.select("row_id", "label_index", *features)
