"""Vectors that take part in a job, and their values as NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose ``vector`` has only finite entries, with it as ``array<double>``.

    Rows whose vector is null, or holds a null or non-finite entry, are left
    out. So are empty vectors and those of another length than most.
    """
    rows = rows.withColumn(vector, F.col(vector).cast("array<double>"))
    rows = rows.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(vector) == (length.n if length else 0))


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The array column of a batch as a matrix with one row for each of its rows."""
    values = batch.column(batch.schema.get_field_index(column))
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) if len(values) else np.empty((0, 0))
