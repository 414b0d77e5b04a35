"""Shards of bounded size by extendible hashing.

The address of a row is a string of bits: the hash of its key, then a hash of
the row's place in its input, which only matters where one key alone outgrows
a shard. A shard is a prefix of addresses. Starting from one shard for all
rows, only shards over the byte limit are split, on their next bit, so that
small and large regions of the key space get shards of like size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.llm.storage import lookup, release, saved
from tabguard.sources.tables import read_table, run_dir

SHARD_BYTES = 64 << 20
#: Whole rows are stored twice for a while, so they are packed tightly.
CODEC = "zstd"
#: Bits that one pass over the rows looks ahead below the expected depth.
LOOK_AHEAD = 6
ADDRESS_BITS = 128


def _bits(hashed: Column) -> Column:
    return F.lpad(F.bin(hashed), 64, "0")


def address(key: str) -> Column:
    """The address of a row. A null key is a key like any other."""
    return F.concat(_bits(F.xxhash64(key)), _bits(F.xxhash64(F.monotonically_increasing_id())))


def directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Shards of ``rows``: ``cell``, ``shard``, ``shard_bytes``, ``shard_rows``.

    A cell is an address prefix as long as or longer than its shard's. Every
    shard holds at most ``max_bytes``, unless it is a single row.
    """
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(ADDRESS_BITS, max(0, math.ceil(math.log2(max(1.0, total / max_bytes)))) + LOOK_AHEAD)
    open_rows, found, above = rows, None, 0
    while True:
        cells = saved(
            open_rows.groupBy(F.substring("address", 1, depth).alias("cell")).agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n")),
            "shard_cells",
        )
        # The sizes of all shards on the way from what was too large before to the cells.
        sizes = (
            cells.select("cell", "b", "n", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("bits"))
            .groupBy(F.expr("substring(cell, 1, bits)").alias("shard"), "bits")
            .agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
            .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.col("bits") == ADDRESS_BITS))
        )
        # The first shard on a cell's way that fits is the one at which splitting stopped.
        steps = cells.select("cell", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("bits")).withColumn("shard", F.expr("substring(cell, 1, bits)"))
        placed = steps.join(sizes, ["shard", "bits"]).groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes", "shard_rows"), "bits").alias("at"))
        placed = saved(placed.select("cell", "at.*"), "shard_directory")
        found = placed if found is None else found.unionByName(placed)
        left = saved(cells.join(placed, "cell", "left_anti").select("cell"), "shard_overflow")
        if left.isEmpty():
            return found
        # Only rows in cells that are still too large are read again, with more bits.
        open_rows = open_rows.join(lookup(left), F.substring("address", 1, depth) == F.col("cell"), "left_semi")
        above, depth = depth + 1, min(ADDRESS_BITS, depth + 2 * LOOK_AHEAD)


def _with_shards(placed: DataFrame, max_bytes: int) -> DataFrame:
    """Rows with an ``address`` and ``n_bytes``, and the ``shard``, ``shard_bytes`` and ``shard_rows`` of each."""
    found = directory(placed, max_bytes)
    lengths = sorted(r[0] for r in found.select(F.length("cell")).distinct().collect())
    out = None
    for bits in lengths:
        part = found.where(F.length("cell") == bits)
        joined = placed.join(lookup(part), F.substring("address", 1, bits) == F.col("cell")).drop("cell")
        out = joined if out is None else out.unionByName(joined)
    if out is None:
        out = placed.withColumns({"shard": F.lit(""), "shard_bytes": F.lit(0).cast("long"), "shard_rows": F.lit(0).cast("long")})
    return out


def assign_shards(rows: DataFrame, key: str, size: Column, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for each of ``rows``: ``key``, ``n_bytes``, ``shard``, ``shard_bytes``, ``shard_rows``.

    ``shard`` is the address prefix as a string of bits, empty if all rows fit
    one shard. Repeated rows and keys are spread like others where they must be.
    """
    placed = saved(rows.select(F.col(key), size.cast("long").alias("n_bytes"), address(key).alias("address")), "row_addresses")
    return _with_shards(placed, max_bytes).select(key, "n_bytes", "shard", "shard_bytes", "shard_rows")


def write_shards(rows: DataFrame, key: str, size: Column, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write whole ``rows`` into the new folder ``path``, one folder per shard, and read them back.

    The result has all columns of ``rows`` and ``shard``, as in
    :func:`assign_shards`; an input column of that name is kept, and the new one
    gets underscores at its end. A null size counts as no bytes.
    """
    name = "shard"
    while name in (c.lower() for c in rows.columns):
        name += "_"
    # Addresses depend on the rows' places, so rows and addresses are stored together.
    placed = saved(rows.select(F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"), address(key).alias("address")), "addressed_rows", compression=CODEC)
    shards = _with_shards(placed, max_bytes).select("row.*", F.col("shard").alias(name))
    shards.repartition(name).write.partitionBy(name).option("compression", CODEC).parquet(path)
    release(placed)
    # With the schema given, a shard's bits are not taken for a number.
    written = rows.sparkSession.read.schema(shards.schema).parquet(path)
    return written.withColumn(name, F.coalesce(name, F.lit("")))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents in shards; the shard of each, as read back, with its bytes of text (null: none)."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    written = write_shards(read_table(spark, root, "documents"), "doc_id", n_bytes, run_dir(spark, "shards"))
    rows = written.select("doc_id", n_bytes.alias("n_bytes"), "shard")
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return rows.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows")
