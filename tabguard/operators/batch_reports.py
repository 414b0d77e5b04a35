"""Complete validation reports of many load batches at once, in the shape of a single one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabguard.functions.columns import col, drift_score, missing
from tabguard.operators import profile as P
from tabguard.operators import validate as V
from tabguard.sources import reports as R
from tabguard.sources.tables import stored


def batch_reports(df: DataFrame, contract: V.Contract, batch_col: str = "batch_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(summary, reports, profiles)`` with the rows of every batch of ``df``.

    A report holds what :data:`tabguard.sources.reports.REPORT_SCHEMA` names.
    Its drift is measured from the batch before; the first batch has none. All
    parts are grouped by batch, so the number of jobs does not grow with them.
    """
    columns = P.profile_columns(df)
    summary, findings = V.batch_validation(df.sparkSession, df, contract, columns, batch_col)
    # Reports and baselines both read the profiles, whose exact quartiles take several passes over all values.
    profiles = stored(P.batch_profiles(df, batch_col, columns), "batch_profiles")

    issue = F.struct("group", "order", "side", "check", "column_name", "severity", "n_violations")
    listed = F.transform(F.array_sort(F.collect_list(issue)), lambda r: F.struct(*[r[f.name].alias(f.name) for f in R.ISSUE.fields]))
    issues = findings.groupBy(col(batch_col)).agg(listed.alias("issues"))
    gaps = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.count_if(missing(df, c)))])
    missing_values = df.groupBy(col(batch_col)).agg(gaps.alias("missing_values"))
    before = Window.partitionBy("column_name").orderBy(col(batch_col))
    scored = profiles.withColumn("score", drift_score(F.col("mean"), F.lag("mean").over(before)))
    stats = scored.groupBy(col(batch_col)).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", R.stats_of_row()))).alias("numeric_stats"),
        F.map_from_entries(F.collect_list(F.struct("column_name", "score"))).alias("column_drifts"),
    )
    joined = summary.join(issues, batch_col, "left").join(missing_values, batch_col).join(stats, batch_col, "left")
    parts = {
        "issues": F.coalesce("issues", F.array().cast(R.REPORT_SCHEMA["issues"].dataType)),
        "n_cols": F.lit(len(df.columns)),
        "data_types": F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))]),
        "drift_analysis": F.when(F.col("has_baseline"), F.struct("drift_detected", "drift_score", "column_drifts")),
    }
    fields = [parts.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in R.REPORT_SCHEMA.fields]
    return summary, joined.select(col(batch_col), *fields), profiles
