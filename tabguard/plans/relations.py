"""Jobs that use how features relate: filling missing values, and drift of samples as a whole."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tabguard.functions.columns import col
from tabguard.operators import prepare as PR
from tabguard.operators.relations import Relations, Units, moments, values
from tabguard.plans import prepare as PP
from tabguard.sources.tables import read_table, run_dir, stored

#: The value that older feeds wrote for a missing one.
LEGACY_CODE = -999.0
PERIOD_DAYS, FOLDS = 7, 5
#: Fewest rows on either side that a drift score is given for, and the score above which samples drifted.
LEAST_ROWS, DRIFT_THRESHOLD = 10, 0.1
#: Steps between the scores 0 and 1 of a row.
LEVELS = 10_000
MICROS_PER_DAY = 86_400_000_000


def fill_missing(samples: DataFrame, path: str) -> DataFrame:
    """Write distinct ``samples`` with missing features filled to ``path``; return each value filled.

    A missing value becomes what the known features of its row let expect; in a
    row without any, the column's mean. A column without any value stays NULL.
    Known values stay as they are, and the target is never looked at.
    """
    features = PP.sample_features(samples)
    rows = stored(samples.dropDuplicates([PP.KEY]).withColumn("values", values(samples, features, LEGACY_CODE)), "distinct_samples")
    units = Units.fit(rows, len(features))
    filled = np.isfinite(units.middle)
    some = Units(units.middle[filled], units.width[filled])
    # Columns without values are left out, or no row would be complete.
    held = [i for i, has_values in enumerate(filled) if has_values]
    usable = rows.select(F.lit(0).cast("long").alias("group"), F.array(*[F.col("values")[i] for i in held]).cast("array<double>").alias("values"))
    size = len(held) + 1
    relations = Relations.of(moments(usable, some).get(0, np.zeros((size, size))))

    @pandas_udf("array<double>")
    def estimates(column: pd.Series) -> pd.Series:
        out = np.full((len(column), len(filled)), np.nan)
        if len(column):
            measures = some.measure(column.map(lambda v: v[filled]))
            out[:, filled] = some.middle + some.width * relations.expected(measures)
        return pd.Series(list(out))

    lacks = F.exists("values", F.isnan)
    # Only rows that lack a value go through Python.
    lacking = stored(rows.where(lacks).withColumn("estimates", estimates("values")), "estimates")
    estimate = lambda i: F.nanvl(F.col("estimates")[i], F.lit(None).cast("double"))
    whole = {f: F.when(F.isnan(F.col("values")[i]), estimate(i)).otherwise(col(f)).alias(f) for i, f in enumerate(features)}
    complete = rows.where(~lacks).select(*[col(c) for c in samples.columns])
    complete.unionByName(lacking.select(*[whole.get(c, col(c)) for c in samples.columns])).write.parquet(path)
    each = F.array(*[F.struct(F.lit(f).alias("column_name"), F.col("values")[i].alias("value"), estimate(i).alias("filled_value")) for i, f in enumerate(features)])
    return lacking.select(PP.KEY, F.explode(each).alias("cell")).where(F.isnan("cell.value")).select(PP.KEY, "cell.column_name", "cell.filled_value")


def fill_missing_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Recover the samples that preprocessing leaves out for a missing feature."""
    return fill_missing(read_table(spark, root, "samples"), out_dir or run_dir(spark, "filled_samples"))


def joint_drift(samples: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Can a model tell each period's rows from those of the period before?

    The features of either side get a mean and covariance, so a change in how
    features relate shows even where no single column changed. A row's score is
    the chance that it belongs to the later side, from models fitted without
    the row's fold. One pass fits the models of all periods, another scores.
    """
    spark = samples.sparkSession
    features = PP.sample_features(samples)
    first = samples.agg(F.min(F.unix_micros("loaded_at"))).first()[0] or 0
    start, step = first // MICROS_PER_DAY * MICROS_PER_DAY, days * MICROS_PER_DAY
    rows = samples.dropDuplicates([PP.KEY]).where(PR.complete_rows(samples, features))
    period, fold = F.floor((F.unix_micros("loaded_at") - start) / step), F.pmod(F.xxhash64(PP.KEY), F.lit(FOLDS))
    rows = stored(rows.select((period * FOLDS + fold).cast("long").alias("group"), values(samples, features).alias("values")), "periods")
    units = Units.fit(rows, len(features))
    counts = {r[0]: r[1] for r in rows.groupBy(F.floor(F.col("group") / FOLDS)).count().collect()}
    sums, none = moments(rows, units), np.zeros((len(features) + 1,) * 2)
    others = lambda p, fold: sum((sums.get(p * FOLDS + f, none) for f in range(FOLDS) if f != fold), none)
    models = {(p, fold): Relations.of(others(p, fold)) for p in counts for fold in range(FOLDS)}
    periods = sorted(counts)
    pairs = list(zip(periods[1:], periods))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Measures far outside the usual range tell no more than that they are outside.
            measures = np.clip((np.stack(batch["values"].to_numpy()) - units.middle) / units.width, -1, 1) if len(batch) else None
            own, folds = np.divmod(batch["group"].to_numpy(), FOLDS)
            for now, before in pairs:
                for fold in range(FOLDS):
                    for side in (now, before):
                        part = (own == side) & (folds == fold)
                        if part.any():
                            ratio = models[now, fold].log_density(measures[part]) - models[before, fold].log_density(measures[part])
                            level, n = np.unique(np.rint(LEVELS / (1 + np.exp(-np.clip(ratio, -50, 50)))).astype(int), return_counts=True)
                            yield pd.DataFrame({"period": now, "later": side == now, "level": level, "n": n})

    levels = rows.mapInPandas(score, "period long, later boolean, level long, n long").groupBy("period", "level")
    levels = levels.agg(F.sum(F.when(F.col("later"), F.col("n")).otherwise(0)).alias("now"), F.sum(F.when(~F.col("later"), F.col("n")).otherwise(0)).alias("before"))
    # At most LEVELS + 1 rows a period, however many rows were scored.
    below = F.sum("before").over(Window.partitionBy("period").orderBy("level")) - F.col("before") / 2
    wins = levels.select("period", (F.col("now") * below).alias("wins")).groupBy("period").agg(F.sum("wins").alias("wins"))
    begins = lambda p: dt.datetime.fromtimestamp((start + p * step) / 1e6, dt.timezone.utc)
    known = spark.createDataFrame([(p, begins(p), counts[p], counts[q]) for p, q in pairs], "period long, period_start timestamp, n_rows long, n_previous long")
    auc = F.col("wins") / (F.col("n_rows").cast("double") * F.col("n_previous"))
    drift = F.when(F.least("n_rows", "n_previous") >= LEAST_ROWS, F.greatest(F.lit(0.0), 2 * auc - 1))
    found = known.join(wins, "period").select("period_start", "n_rows", "n_previous", drift.alias("drift_score"))
    return found.withColumn("drifted", F.coalesce(F.col("drift_score") > DRIFT_THRESHOLD, F.lit(False)))


def detect_joint_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weeks whose samples as a whole differ from those of the week before."""
    return joint_drift(read_table(spark, root, "samples"))
