"""File exchange jobs: samples as CSV, and persisted train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.sources import csv as CSV
from tabguard.sources.tables import read_table, run_dir
from tabguard.plans import prepare as PP


def write_samples_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write every samples row as header CSV and report what was written."""
    path = f"{run_dir(spark, 'samples_csv')}/csv"
    info = CSV.write_csv(read_table(spark, root, "samples"), path)
    return spark.createDataFrame([(info["n_rows"], info["n_files"], info["size_bytes"])], "n_rows long, n_files int, size_bytes long")


def read_samples_csv(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of samples through CSV, written with its columns reversed so
    that reading must bind them by header name."""
    s = read_table(spark, root, "samples")
    path = f"{run_dir(spark, 'samples_csv')}/csv"
    CSV.write_csv(s.select(*reversed(s.columns)), path)
    back = CSV.read_csv(spark, path)
    return back.select(*s.columns)


def write_splits(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """Persist the preprocessing splits and read one of them back."""
    return PP.written_splits(spark, root, split)
