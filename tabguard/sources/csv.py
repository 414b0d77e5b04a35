"""Header CSV at the edges of the pipeline.

Reading follows the conventions of common data-frame libraries: a fixed set
of missing-value tokens, columns bound by header name (never by position),
whole-number columns as ``long``, other numeric columns as ``double`` and
everything else as text. Values are read as strings first, so one bad token
never fails the file, then typed with ``try_cast``.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabguard.functions.columns import cleaned, col, is_float

# Tokens read as a missing value, as pandas' CSV reader treats them by default.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


# A quote within a quoted value is doubled, as other tools write and expect it.
TEXT = {"header": True, "escape": '"'}


def write_csv(df: DataFrame, path: str) -> dict:
    """Write a header CSV folder, replacing earlier output; report rows, files and bytes.

    Doubles are written in their shortest round-trip form and timestamps as
    ISO-8601 text; missing values are empty fields.
    """
    out = df.select(
        *[
            F.date_format(col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(f.name)
            if isinstance(f.dataType, T.TimestampType)
            else cleaned(df, f.name).alias(f.name)
            if is_float(f.dataType)
            else col(f.name)
            for f in df.schema.fields
        ]
    )
    out.write.mode("overwrite").options(**TEXT).option("emptyValue", "").csv(path)
    spark = df.sparkSession
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select("length")
    stats = files.agg(F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes")).collect()[0]
    n_rows = spark.read.options(**TEXT, multiLine=True).csv(path).count()
    return {"n_rows": int(n_rows), "n_files": int(stats["n_files"]), "size_bytes": int(stats["size_bytes"])}


def _is_whole(c) -> F.Column:
    return c.isNull() | c.rlike(r"^[+-]?[0-9]+$")


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text. Files whose headers differ are read apart and united by column name."""
    lines = spark.read.text(path).select("value", F.monotonically_increasing_id().alias("at"), "_metadata.file_path", "_metadata.file_block_start")
    # Within a task, lines have rising numbers, so the first of a file's first block is its header.
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    files: dict[str, list[str]] = {}
    for r in headers.orderBy("file_path").collect():
        files.setdefault(r.header, []).append(unquote(r.file_path))
    if len(files) < 2:
        return spark.read.options(**TEXT, multiLine=True).csv(path)
    parts = [spark.read.options(**TEXT, multiLine=True).csv(same) for same in files.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV with missing tokens and type inference, binding by name.

    Raises on a missing path, an empty file or a file without columns.
    """
    raw = _read_text(spark, path)
    names = raw.columns
    if not names:
        raise ValueError(f"{path} is empty or holds no columns")
    nulled = raw.select(*[F.when(col(c).isin(*NA_TOKENS), None).otherwise(col(c)).alias(c) for c in names])
    # One pass decides each column's type: all whole numbers -> long, all
    # numbers -> double, otherwise text. Whole numbers too large for a long
    # stay text, as a double would round them.
    probe = nulled.agg(
        *[F.bool_and(_is_whole(col(c))).alias(f"w_{i}") for i, c in enumerate(names)],
        *[F.bool_and(col(c).isNull() | F.expr(f"try_cast(`{c}` AS BIGINT)").isNotNull()).alias(f"l_{i}") for i, c in enumerate(names)],
        *[F.bool_and(col(c).isNull() | F.expr(f"try_cast(`{c}` AS DOUBLE)").isNotNull()).alias(f"d_{i}") for i, c in enumerate(names)],
    ).collect()[0]
    typed = []
    for i, c in enumerate(names):
        if probe[f"w_{i}"] and probe[f"l_{i}"]:
            typed.append(F.expr(f"try_cast(`{c}` AS BIGINT)").alias(c))
        elif probe[f"d_{i}"] and not probe[f"w_{i}"]:
            typed.append(F.expr(f"try_cast(`{c}` AS DOUBLE)").alias(c))
        else:
            typed.append(col(c))
    return nulled.select(*typed)
