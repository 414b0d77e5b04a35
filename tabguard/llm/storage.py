"""Intermediate tables in the shared folder, and joins that broadcast only what is small."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabguard.sources.tables import run_dir

#: Most rows of a lookup table that a join may broadcast; at under 100 bytes a row, at most 20 MB.
BROADCAST_ROWS = 200_000
#: Bits of the filter that leaves rows out before a join; a map of them takes 8 MB.
FILTER_BITS = 1 << 26

#: The folders that this process wrote, by the table that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` to a new table below ``spark.checkpoint.dir`` and read it back.

    ``options`` go to the Parquet writer.

    What follows no longer depends on the executors that made the rows, and
    several readers share one computation.
    """
    path = run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete what :func:`saved` wrote for ``tables``, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def possible_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``.

    The hashes of all wanted keys are marked in a map of bits, whose size does
    not grow with the data. A join with ``wanted`` has to follow, but then
    moves few rows in vain.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marked = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(marked), (part == F.col("_part")) & is_set, "left_semi")


def lookup(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it is counted to have at most ``most`` rows.

    A larger table stays unmarked and is joined by a shuffle. The table should
    be a saved one, as it is counted first.
    """
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table
