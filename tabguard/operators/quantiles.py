"""Per-group statistics and quantiles over long-form values.

Input is long form: group columns, ``column_name`` and a double ``value``
whose missing entries are NULL (see ``functions.columns.to_long_form``).

Exact quartiles never gather a whole group in one task. A first aggregate
(partial on every executor) yields count, mean, std, min, max and an
approximate bracket around each quantile. A second pass counts, per group and
quantile, the rows below the bracket and ranks only the distinct values inside
it, which is a sliver of the data for large groups. Groups smaller than
``2 * accuracy`` use their whole range as the bracket, so the result is exact
everywhere and interpolated linearly between order statistics, as pandas and
SQL ``quantile_cont`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
ACCURACY = 10_000


def _pnames(probs: Sequence[float]) -> list[str]:
    return [f"p{int(round(q * 100))}" for q in probs]


def describe_long(
    long_df: DataFrame,
    group_cols: Sequence[str] = (),
    probs: Sequence[float] = QUARTILES,
    exact: bool = True,
    accuracy: int = ACCURACY,
    few_groups: bool = True,
) -> DataFrame:
    """count, mean, std (n-1), min, quantiles and max per group and column.

    Returns group columns, ``column_name``, ``count``, ``mean``, ``std``,
    ``min``, one column per probability (``p25``...) and ``max``.

    ``few_groups`` says that groups are as many as columns or load batches, not
    as keys of the data. Their brackets are then broadcast, so that values stay
    where they are and no task gets a whole column.
    """
    keys = [*group_cols, "column_name"]
    names = _pnames(probs)
    v = F.col("value")
    delta = 3.0 / accuracy
    if exact:
        bracket_probs = []
        for q in probs:
            bracket_probs += [max(q - delta, 0.0), min(q + delta, 1.0)]
        sketch = F.percentile_approx(v, bracket_probs, accuracy)
    else:
        sketch = F.percentile_approx(v, list(probs), accuracy)
    stats = long_df.groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        sketch.alias("_sketch"),
    )
    if not exact:
        return stats.select(
            *keys,
            "count",
            "mean",
            "std",
            "min",
            *[F.col("_sketch")[i].alias(n) for i, n in enumerate(names)],
            "max",
        )

    small = F.col("count") < F.lit(2 * accuracy)
    brackets = stats.select(
        *keys,
        F.col("count").alias("_n"),
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("qi"),
                    F.when(small, F.col("min")).otherwise(F.col("_sketch")[2 * i]).alias("lo_b"),
                    F.when(small, F.col("max")).otherwise(F.col("_sketch")[2 * i + 1]).alias("hi_b"),
                )
                for i in range(len(probs))
            ]
        ).alias("_br"),
    ).where(F.col("_n") > 0)

    tagged = (
        long_df.where(v.isNotNull())
        .join(F.broadcast(brackets) if few_groups else brackets, keys)
        .select(*keys, v, F.explode("_br").alias("b"))
        .where(v <= F.col("b.hi_b"))
        .select(
            *keys,
            F.col("b.qi").alias("qi"),
            F.when(v >= F.col("b.lo_b"), v).alias("v"),
        )
    )
    # Rows below the bracket collapse into one NULL-keyed count per group and
    # quantile on the map side; only bracket values survive as distinct keys.
    counted = tagged.groupBy(*keys, "qi", "v").agg(F.count(F.lit(1)).alias("c"))
    w = (
        Window.partitionBy(*keys, "qi")
        .orderBy(F.col("v").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = counted.withColumn("cum", F.sum("c").over(w))

    qarr = F.array(*[F.lit(float(q)) for q in probs])
    located = cum.join(stats.select(*keys, F.col("count").alias("_n")), keys).withColumn(
        "pos", qarr[F.col("qi")] * (F.col("_n") - 1)
    )
    k_lo = F.floor("pos")
    k_hi = F.ceil("pos")
    order_stats = located.groupBy(*keys, "qi").agg(
        F.min(F.when(F.col("cum") > k_lo, F.col("v"))).alias("v_lo"),
        F.min(F.when(F.col("cum") > k_hi, F.col("v"))).alias("v_hi"),
        F.first("pos").alias("pos"),
    )
    interp = order_stats.select(
        *keys,
        "qi",
        (
            F.col("v_lo")
            + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.floor("pos"))
        ).alias("q"),
    )
    wide = interp.groupBy(*keys).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(n) for i, n in enumerate(names)]
    )
    return stats.join(wide, keys, "left").select(
        *keys, "count", "mean", "std", "min", *names, "max"
    )


def exact_quantiles(
    long_df: DataFrame, group_cols: Sequence[str], probs: Sequence[float]
) -> DataFrame:
    """Exact linearly interpolated quantiles per group and column."""
    out = describe_long(long_df, group_cols, probs, exact=True)
    return out.select(*group_cols, "column_name", *_pnames(probs))
