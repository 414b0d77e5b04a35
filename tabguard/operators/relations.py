"""How features relate to each other, learnt as a mean and covariance for each group of rows.

Both follow from sums that add up over tasks, so one pass over the rows serves
all groups, and what reaches the driver grows with groups and features only.
Values are measured from their column's median, in units of its usual range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabguard.functions.columns import cleaned


def values(df: DataFrame, features: Sequence[str], legacy_code: float | None = None) -> Column:
    """The features as one array, with NaN for missing values and for ``legacy_code``."""
    known = [cleaned(df, f).cast("double") for f in features]
    if legacy_code is not None:
        known = [F.when(c != legacy_code, c) for c in known]
    return F.array(*[F.coalesce(c, F.lit(float("nan"))) for c in known])


@dataclass
class Units:
    """Median and usual range of each feature; NaN if it has no values."""

    middle: np.ndarray
    width: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, n: int) -> Units:
        """From the column ``values`` of ``rows``, arrays of ``n`` numbers."""
        found = rows.agg(*[F.percentile_approx(F.nanvl(F.col("values")[i], F.lit(None).cast("double")), [0.01, 0.5, 0.99], 10_000) for i in range(n)]).first()
        low, middle, high = np.array([q or [np.nan] * 3 for q in found], dtype=float).reshape(n, 3).T
        return cls(middle, np.where(high == low, 1.0, high - low))

    def measure(self, column: pd.Series) -> np.ndarray:
        """One row of measures for each array. Those far outside the usual range count as unknown."""
        if not len(column):
            return np.empty((0, len(self.middle)))
        out = (np.stack(column.to_numpy()).astype(float) - self.middle) / self.width
        out[~(np.abs(out) <= 1)] = np.nan
        return out


def moments(rows: DataFrame, units: Units) -> dict[int, np.ndarray]:
    """For each ``group`` of ``rows``, the sums of products of (1, all measures), over rows without unknown ones."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            measures = units.measure(batch["values"])
            whole = np.isfinite(measures).all(axis=1)
            terms, groups = np.insert(measures[whole], 0, 1.0, axis=1), batch["group"].to_numpy()[whole]
            for group in np.unique(groups):
                part = terms[groups == group]
                sums[group] = sums.get(group, 0) + part.T @ part
        yield pd.DataFrame({"group": list(sums), "sums": [s.ravel() for s in sums.values()]}).astype({"group": "int64"})

    parts = rows.select("group", "values").mapInPandas(add, "group long, sums array<double>")
    found: dict[int, np.ndarray] = {}
    size = len(units.middle) + 1
    for group, place, total in parts.select("group", F.posexplode("sums")).groupBy("group", "pos").agg(F.sum("col")).collect():
        found.setdefault(group, np.zeros(size * size))[place] = total
    return {group: sums.reshape(size, size) for group, sums in found.items()}


@dataclass
class Relations:
    """Mean and covariance of measures. With few rows, features count as nearly unrelated."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray) -> Relations:
        n = sums[0, 0]
        mean = sums[0, 1:] / max(n, 1)
        scatter = sums[1:, 1:] - n * np.outer(mean, mean)
        return cls(mean, (scatter + 0.01 * np.eye(len(mean))) / (n + 1))

    def expected(self, measures: np.ndarray) -> np.ndarray:
        """``measures`` with the unknown ones as expected from the known ones of their row."""
        out = measures.copy()
        patterns, which = np.unique(np.isnan(measures), axis=0, return_inverse=True)
        for i, unknown in enumerate(patterns):
            rows, known = np.flatnonzero(which.ravel() == i), ~unknown
            weights = np.linalg.solve(self.covariance[np.ix_(known, known)], self.covariance[np.ix_(known, unknown)])
            out[np.ix_(rows, unknown)] = self.mean[unknown] + (measures[np.ix_(rows, known)] - self.mean[known]) @ weights
        return out

    def log_density(self, measures: np.ndarray) -> np.ndarray:
        away = measures - self.mean
        return -0.5 * ((away @ np.linalg.inv(self.covariance)) * away).sum(axis=1) - 0.5 * np.linalg.slogdet(self.covariance)[1]
