"""Data-quality jobs over the labelled ``samples`` table.

Each function takes a session and the folder holding the service's tables,
and returns a lazy DataFrame; nothing is collected beyond contract rules and
class sets, which are configuration-sized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.functions.columns import col
from tabguard.operators import drift as D
from tabguard.operators import profile as P
from tabguard.operators import validate as V
from tabguard.operators.batch_reports import batch_reports
from tabguard.sources import reports as R
from tabguard.sources.tables import GROWING_TABLES, SERVICE_TABLES, read_table, run_dir

SPLIT_BATCH = 2026061500
DEFAULT_CONTRACT = "samples_v1"


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "samples")


def _contract(spark: SparkSession, root: str, contract: str) -> V.Contract:
    return V.Contract.from_rules(read_table(spark, root, "schema_rules"), contract)


def feature_columns(df: DataFrame) -> list[str]:
    """Profiled columns: numeric, other than the row and batch identifiers."""
    return P.profile_columns(df)


# --- drift -----------------------------------------------------------------


def column_drift(
    spark: SparkSession,
    root: str,
    split_batch: int = SPLIT_BATCH,
    threshold: float = 0.1,
    denominator: str = "signed",
) -> DataFrame:
    """Mean shift of each column from batches before ``split_batch`` to the rest."""
    s = _samples(spark, root)
    return D.split_drift(s, F.col("batch_id") < split_batch, feature_columns(s), threshold, denominator)


def column_drift_abs(spark: SparkSession, root: str, split_batch: int = SPLIT_BATCH, threshold: float = 0.1) -> DataFrame:
    """As ``column_drift`` but dividing by the absolute baseline mean."""
    return column_drift(spark, root, split_batch, threshold, "abs")


def drift_summary(
    spark: SparkSession, root: str, split_batch: int = SPLIT_BATCH, denominator: str = "signed"
) -> DataFrame:
    """Whether any column drifted and the mean score, over ``column_drift``."""
    return D.drift_summary(column_drift(spark, root, split_batch, 0.1, denominator))


def drift_history_previous(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Every batch's means against the batch before it."""
    s = _samples(spark, root)
    return D.drift_history_previous(s, feature_columns(s), "batch_id", threshold).select(
        "batch_id", "column_name", "batch_mean", "previous_batch_id", "previous_mean", "drift_score", "drifted"
    )


def drift_history_fixed(spark: SparkSession, root: str, baseline_batch: int | None = None, threshold: float = 0.1) -> DataFrame:
    """Every batch's means against one fixed baseline batch (default the first)."""
    s = _samples(spark, root)
    return D.drift_history_fixed(s, feature_columns(s), baseline_batch, "batch_id", threshold).select(
        "batch_id", "column_name", "batch_mean", "baseline_mean", "drift_score", "drifted"
    )


def label_drift_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Class shares per batch and their change from the previous batch."""
    return D.label_drift_by_batch(_samples(spark, root), "target", "batch_id")


def serving_skew_drift(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Daily drift of what clients send against the training samples' means."""
    s = _samples(spark, root)
    features = [c for c in feature_columns(s) if c != "target"]
    return D.serving_skew_drift(s, read_table(spark, root, "requests"), features, threshold)


# --- profiles --------------------------------------------------------------


def table_shape(spark: SparkSession, root: str, tables: Sequence[str] = SERVICE_TABLES) -> DataFrame:
    """Rows, columns and the position and type of every column of each table."""
    return P.table_shape(spark, {t: read_table(spark, root, t) for t in tables})


def null_counts(spark: SparkSession, root: str, tables: Sequence[str] = GROWING_TABLES) -> DataFrame:
    """Missing values per column and per table."""
    out = None
    for t in tables:
        one = P.null_counts(read_table(spark, root, t), t)
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_rows(spark: SparkSession, root: str, tables: Sequence[str] = GROWING_TABLES) -> DataFrame:
    """Whole-row duplicates per table, nothing removed."""
    out = None
    for t in tables:
        one = P.duplicate_rows(read_table(spark, root, t), t)
        out = one if out is None else out.unionByName(one)
    return out


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Exact description of every profiled column of samples."""
    s = _samples(spark, root)
    return P.describe_numeric(s, feature_columns(s), exact=True)


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    """As ``describe_numeric`` with sketched quartiles."""
    s = _samples(spark, root)
    return P.describe_numeric(s, feature_columns(s), exact=False)


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label of samples."""
    return P.class_distribution(_samples(spark, root), "target")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Smallest over largest class of samples, rated."""
    return P.class_balance(_samples(spark, root), "target")


def batch_profile_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profile of every load batch, stored as the history that drift checks read.

    A batch that is profiled again replaces its own profile.
    """
    s = _samples(spark, root)
    profiles = P.batch_profiles(s, "batch_id", feature_columns(s))
    path = f"{out_dir or run_dir(spark, 'profile_history')}/profiles"
    R.store_profiles(profiles, path)
    return spark.read.schema(profiles.schema).parquet(path).select(*profiles.columns)


def missing_rate_by_batch(spark: SparkSession, root: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    """Missing share per batch and column, flagged above the contract threshold."""
    s = _samples(spark, root)
    threshold = _contract(spark, root, contract).threshold("missing_rate", 0.1)
    return P.missing_rates_by_batch(s, threshold, feature_columns(s), "batch_id")


# --- contract checks -------------------------------------------------------


def check_columns(spark: SparkSession, root: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    return V.check_columns(spark, _samples(spark, root), _contract(spark, root, contract))


def check_dtypes(spark: SparkSession, root: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    return V.check_dtypes(spark, _samples(spark, root), _contract(spark, root, contract))


def check_required(spark: SparkSession, root: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    return V.check_required(_samples(spark, root), _contract(spark, root, contract))


def check_ranges(spark: SparkSession, root: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    return V.check_ranges(_samples(spark, root), _contract(spark, root, contract))


def validation_report(spark: SparkSession, root: str, contract: str = DEFAULT_CONTRACT, out_dir: str | None = None) -> DataFrame:
    """All findings on samples; the nested report, with statistics, is saved as JSON.

    The table as a whole has no baseline, so that report has no drift analysis.
    """
    s, c = _samples(spark, root), _contract(spark, root, contract)
    _, report, _ = batch_reports(s.withColumn("batch_id", F.lit(0).cast("long")), c)
    R.write_report(report.drop("batch_id", "drift_analysis"), f"{out_dir or run_dir(spark, 'validation_report')}/{contract}")
    return V.validation_report(spark, s, c)


def check_missing_rate(spark: SparkSession, root: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    threshold = _contract(spark, root, contract).threshold("missing_rate", 0.1)
    return P.missing_rates(_samples(spark, root), threshold)


def check_row_count(spark: SparkSession, root: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    return V.row_count_check(_samples(spark, root), _contract(spark, root, contract), "batch_id")


def check_unique_keys(spark: SparkSession, root: str, keys: Sequence[str] = ("row_id",)) -> DataFrame:
    return V.unique_key_check(_samples(spark, root), keys)


def check_anomalies(spark: SparkSession, root: str, split_batch: int = SPLIT_BATCH, threshold: float = 0.05) -> DataFrame:
    s = _samples(spark, root)
    return V.anomaly_check(s, F.col("batch_id") < split_batch, feature_columns(s), threshold)


def check_distribution_psi(spark: SparkSession, root: str, split_batch: int = SPLIT_BATCH, threshold: float = 0.1) -> DataFrame:
    s = _samples(spark, root)
    return V.psi_check(s, col("batch_id") < split_batch, feature_columns(s), threshold)
