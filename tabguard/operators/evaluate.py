"""Classifier evaluation from confusion counts.

Every metric derives from the k x k confusion table, which is built from one
grouped count; the grid of classes is generated from the (small) class list,
so empty cells appear as zeros without any join against the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabguard.functions.columns import ratio_or_zero


def latest_labels(outcomes: DataFrame, key: str = "request_id") -> DataFrame:
    """Latest ground-truth row per key: greatest ``labelled_at``, then the larger
    ``true_label`` (NULL lowest), then the larger ``label_source``; plus the
    number of distinct label rows (exact copies once, ``note`` ignored)."""
    versions = outcomes.select(key, "true_label", "labelled_at", "label_source").distinct()
    best = F.max(F.struct("labelled_at", "true_label", "label_source"))
    return versions.groupBy(key).agg(best.alias("_b"), F.count(F.lit(1)).alias("n_versions")).select(
        key,
        F.col("_b.true_label").alias("true_label"),
        F.col("_b.labelled_at").alias("labelled_at"),
        F.col("_b.label_source").alias("label_source"),
        "n_versions",
    )


def confusion(scored: DataFrame, classes: Sequence, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Rows per (actual, predicted) over the full class grid, zeros included.

    Rows are counted here and now. Metrics read the counts several times, and on
    a plan Spark would predict every row again for each, and more than once where
    a metric compares or joins predictions.
    """
    fields = scored.schema
    known = scored.where(F.col(actual).isin(list(classes))).groupBy(F.col(actual), F.col(predicted)).agg(F.count(F.lit(1)))
    counts = {(a, p): n for a, p, n in known.collect()}
    grid = dict.fromkeys((a, p) for a in classes for p in classes)
    return scored.sparkSession.createDataFrame(
        [(*cell, counts.get(cell, 0)) for cell in grid],
        T.StructType([
            T.StructField("actual", fields[actual].dataType), T.StructField("predicted", fields[predicted].dataType), T.StructField("n_rows", T.LongType())
        ]),
    )


def per_class(conf: DataFrame) -> DataFrame:
    """support, predicted count, true positives, precision, recall and F1 per class."""
    sup = conf.groupBy(F.col("actual").alias("class_label")).agg(F.sum("n_rows").alias("support"))
    pred = conf.groupBy(F.col("predicted").alias("class_label")).agg(F.sum("n_rows").alias("n_predicted"))
    tp = conf.where(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("class_label"), F.col("n_rows").alias("tp")
    )
    out = sup.join(pred, "class_label", "full").join(tp, "class_label", "left").fillna(
        0, ["support", "n_predicted", "tp"]
    )
    precision = ratio_or_zero(F.col("tp"), F.col("n_predicted"))
    recall = ratio_or_zero(F.col("tp"), F.col("support"))
    return out.select(
        "class_label",
        F.col("support").cast("long").alias("support"),
        F.col("n_predicted").cast("long").alias("n_predicted"),
        F.col("tp").cast("long").alias("tp"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(
            F.lit(0.0)
        ),
    )


def classification_report(conf: DataFrame) -> DataFrame:
    """Per-class rows plus 'macro avg' and 'weighted avg' rows."""
    pc = per_class(conf)
    rows = pc.select(
        F.col("class_label").cast("string").alias("row_label"), "precision", "recall", "f1", "support"
    )
    total = F.sum("support")
    macro = pc.agg(
        F.lit("macro avg").alias("row_label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.cast("long").alias("support"),
    )
    weighted = pc.agg(
        F.lit("weighted avg").alias("row_label"),
        ratio_or_zero(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        ratio_or_zero(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        ratio_or_zero(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.cast("long").alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted)


def headline_metrics(conf: DataFrame) -> DataFrame:
    """One row: n_evaluated, accuracy, macro precision/recall/F1 and weighted F1."""
    pc = per_class(conf)
    return pc.agg(
        F.sum("support").cast("long").alias("n_evaluated"),
        ratio_or_zero(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.coalesce(F.avg("precision"), F.lit(0.0)).alias("macro_precision"),
        F.coalesce(F.avg("recall"), F.lit(0.0)).alias("macro_recall"),
        F.coalesce(F.avg("f1"), F.lit(0.0)).alias("macro_f1"),
        ratio_or_zero(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    )


def evaluation_rows(conf: DataFrame) -> DataFrame:
    """Per class that occurs among labels or predictions: support, precision,
    recall and F1, with accuracy, macro F1 and weighted F1 on every row."""
    pc = per_class(conf).where((F.col("support") > 0) | (F.col("n_predicted") > 0))
    # The headline is one row of three numbers; it rides along as literals.
    head = headline_metrics(conf).collect()[0]
    return pc.select(
        "class_label",
        "support",
        "precision",
        "recall",
        "f1",
        F.lit(head["accuracy"]).cast("double").alias("accuracy"),
        F.lit(head["macro_f1"]).cast("double").alias("macro_f1"),
        F.lit(head["weighted_f1"]).cast("double").alias("weighted_f1"),
    )
