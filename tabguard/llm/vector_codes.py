"""Compression of vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by rounds of assignment and averaging over all vectors. The
nearest entry is found by equal-average search: entries are sorted by the sum of
their components. By the Cauchy-Schwarz inequality the squared distance of two
parts is at least the squared gap between their sums over their length, so the
search starts at a part's own sum and goes outward only while that bound does
not exceed the best distance found.

All values are integers, so no result depends on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.llm.storage import lookup, saved
from tabguard.llm.vectors import matrix, whole_vectors
from tabguard.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components become ``floor(SCALE * component)``.
SCALE = 1024
#: Largest component after scaling; squared distances up to it are exact.
LARGEST = 1 << 26
BLOCK = 4096


class Codebook:
    """Entries for one part of the vectors, sorted by their sums."""

    def __init__(self, entries: np.ndarray):
        sums = entries.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.sums, self.entries = sums[self.order], entries[self.order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry for each of ``parts``, the lower of equally near ones, and its squared distance."""
        own, length, last = parts.sum(axis=1), parts.shape[1], len(self.sums) - 1
        best = np.full(len(parts), np.iinfo(np.int64).max)
        index = np.full(len(parts), len(self.sums))
        start, rows = np.searchsorted(self.sums, own), np.arange(len(parts))
        ways = [(1, rows, start), (-1, rows, start - 1)]
        while ways:
            further = []
            for step, rows, at in ways:
                inside = (at >= 0) & (at <= last)
                rows, at = rows[inside], at[inside]
                # Rounded up, the bound exceeds a whole distance exactly when it does so unrounded.
                close = -(-((self.sums[at] - own[rows]) ** 2) // length) <= best[rows]
                rows, at = rows[close], at[close]
                if len(rows):
                    distance, entry = ((self.entries[at] - parts[rows]) ** 2).sum(axis=1), self.order[at]
                    better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
                    best[rows[better]], index[rows[better]] = distance[better], entry[better]
                    further.append((step, rows, at + step))
            ways = further
        return index, best


def _assigned(batch: pa.RecordBatch, books: list[Codebook]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batch with their parts, and each part's entry and squared distance."""
    for at in range(0, len(batch), BLOCK):
        rows = batch.slice(at, BLOCK)
        parts = matrix(rows, "x").reshape(len(rows), len(books), -1)
        found = [book.nearest(parts[:, p]) for p, book in enumerate(books)]
        yield rows, parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _refined(rows: DataFrame, entries: np.ndarray) -> np.ndarray:
    """``entries`` (part, entry, position) after one round over all rows; unused ones stay."""
    n_parts, n_entries, length = entries.shape
    shared = rows.sparkSession.sparkContext.broadcast(entries)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in shared.value]
        counts = np.zeros((n_parts, n_entries), dtype=np.int64)
        sums = np.zeros((n_parts, n_entries, length), dtype=np.int64)
        for batch in batches:
            for _, parts, index, _ in _assigned(batch, books):
                for p in range(n_parts):
                    counts[p] += np.bincount(index[:, p], minlength=n_entries)
                    np.add.at(sums[p], index[:, p], parts[:, p])
        used = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[0]), pa.array(used[1]), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"]
        )

    added = rows.select("x").mapInArrow(add, "part long, entry long, n long, sums array<long>")
    totals = added.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(length)]).alias("sums"))
    entries = entries.copy()
    for r in totals.collect():
        entries[r.part, r.entry] = np.array(r.sums, dtype=np.int64) // r.n
    return entries


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for the integer vectors ``x`` of a saved table.

    They start as the parts of the vectors with the smallest ``vec_id``. Rows
    without an id come last, and equal ids by their vectors.
    """
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).select("x").collect()
    books = np.array([r.x for r in first], dtype=np.int64)
    if books.shape[1] % parts:
        raise ValueError(f"vectors of {books.shape[1]} components cannot be cut into {parts} equal parts")
    books = books.reshape(len(books), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _refined(rows, books)
    return books


def compress(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for each of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. ``code`` names the
    entry of each part by two hex digits, ``error`` is the squared distance to
    the vector that the code stands for, ``label_error`` its sum over all rows
    with the same label, where null is a label like others. The digest covers
    the decimal components of all entries, joined by commas.

    Vectors that are null, empty, of another length than most, or with a null or
    non-finite component take no part; without any there are no rows. Repeated
    rows count each. With fewer than 256 vectors the codebooks have as many
    entries. Components of 65,536 and more raise an error.
    """
    whole = whole_vectors(vectors.select(F.col("vec_id").cast("long"), "label", "embedding"))
    scaled = F.transform("embedding", lambda c: F.floor(SCALE * c).cast("long"))
    fits = F.forall("x", lambda c: F.abs(c) < LARGEST)
    rows = whole.select("vec_id", "label", scaled.alias("x"))
    rows = saved(rows.withColumn("x", F.when(fits, F.col("x")).otherwise(F.raise_error(F.lit("a component is too large to be compressed")).cast("array<long>"))), "scaled_vectors")
    result = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    if rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], result)
    entries = fit_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    shared = rows.sparkSession.sparkContext.broadcast(entries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in shared.value]
        for batch in batches:
            for part, _, index, distance in _assigned(batch, books):
                codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(codes), pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    coded = saved(rows.select("vec_id", "label", "x").mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), "vector_codes")
    by_label = lookup(saved(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all vectors in the table ``embeddings``."""
    return compress(read_table(spark, root, "embeddings"))
