"""Removing passages that occur more than once in a corpus, to the byte.

A byte is removed if it lies in a string of 200 bytes that also starts at
another place, in the same text or another. Equal strings are neighbours among
the sorted suffixes of all texts, so the suffixes are partitioned by ranges of
their leading bytes, with splitters from a sample, and each range is sorted and
compared on its own.

Sorting a suffix for every byte would move each text 200 times. So a string is
filed under the suffix that starts at its anchor, the 40 bytes within it with
the smallest hash. Equal strings have equal anchors, one anchor serves about 80
strings in a row, and only anchors that occur twice can matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.llm.shingles import prefix_sums, run_hashes
from tabguard.llm.storage import saved
from tabguard.sources.tables import read_table

LENGTH = 200
ANCHOR = 40
#: Places in a string at which its anchor can start.
PLACES = LENGTH - ANCHOR + 1
#: Leading bytes that suffixes are partitioned by: all of the anchor, as many anchors can start alike, such as with a row of dashes.
LEAD = ANCHOR
#: Suffixes that one task sorts, about.
BUCKET = 60_000

_LOW = np.uint64(0xFFFFFFFF)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true ``flags``."""
    turns = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return turns[::2], turns[1::2]


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Anchors of all strings in ``text``, and passages found to repeat within it.

    Gives for each run of string starts with one anchor: the anchor's hash, its
    place, and how far before it the first and last start lie. In texts that
    repeat themselves at short distance every period would get an anchor; there
    only the first of equal strings is filed, and all of them are reported.
    """
    n = len(text) - LENGTH + 1
    if n < 1:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none, []
    sums = prefix_sums(text)
    hashes = run_hashes(sums, ANCHOR)
    # Hash above, place below: the smallest is the leftmost of the least hashes.
    ranked = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // PLACES) * PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, PLACES)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(from_here[:n], to_here[PLACES - 1 : PLACES - 1 + n])
    place = (least & _LOW).astype(np.int64)
    edges = np.flatnonzero(np.diff(place)) + 1
    filed, within = np.ones(n, dtype=bool), []
    seen = least[np.concatenate([[0], edges])]
    if np.any((seen[1:] >> np.uint64(32) == seen[:-1] >> np.uint64(32)) & (np.diff(seen & _LOW) < PLACES)):
        _, first, which, times = np.unique(run_hashes(sums, LENGTH), return_index=True, return_inverse=True, return_counts=True)
        filed[:] = False
        filed[first] = True
        within = [(int(a), int(b) + LENGTH - 1) for a, b in zip(*_runs(times[which] > 1))]
    turn = np.zeros(n, dtype=bool)
    turn[edges] = True
    turn[0] = True
    turn[1:] |= filed[1:] != filed[:-1]
    starts = np.flatnonzero(turn)
    ends = np.append(starts[1:], n) - 1
    starts, ends = starts[filed[starts]], ends[filed[starts]]
    at = place[starts]
    return hashes[at].view(np.int64), at, at - starts, at - ends, within


def _file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["k1", "k2", "anchor", "at", "before", "after", "until"]
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        for k1, k2, text in zip(batch["k1"], batch["k2"], batch["text"]):
            hashes, at, before, after, within = anchors(text)
            zero = np.zeros(len(within), dtype=np.int64)
            spans = np.array(within, dtype=np.int64).reshape(-1, 2).T
            n = len(at) + len(within)
            parts = ([np.full(n, k1)], [np.full(n, k2)], [hashes, zero], [at, spans[0]], [before, zero], [after, zero], [np.zeros(len(at), dtype=np.int64), spans[1]])
            for column, part in zip(columns, parts):
                column += part
        yield pd.DataFrame({name: np.concatenate(column) for name, column in zip(names, columns)})


#: An anchor's place, its reach, and whether it is so common that its suffixes fill several ranges, as one number.
PLACE = "shiftleft(cast(common AS bigint), 62) | shiftleft(cast(at AS bigint), 16) | shiftleft(cast(before AS bigint), 8) | after"


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The suffix at each repeated anchor, with the bytes before it that its strings reach back to."""
    names = ["k1", "k2", "at", "before", "after", "common", "lead", "part"]
    for batch in batches:
        rows: list[tuple] = []
        for k1, k2, text, found in zip(batch["k1"], batch["k2"], batch["text"], batch["found"]):
            for place in np.unique(found).tolist():
                p, b, a = place >> 16 & int(_LOW), place >> 8 & 255, place & 255
                rows.append((k1, k2, p, b, a, bool(place >> 62), text[p : p + LEAD], text[p - b : p - a + LENGTH]))
            if len(rows) > BUCKET:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """Order of the rows of ``keys`` by their columns, from the first on.

    As in multikey quicksort, rows are parted by one column at a time, and only
    rows that are still equal go on to the next.
    """
    order = np.arange(len(keys))
    group = np.zeros(len(keys), dtype=np.int64)  # by position in the order
    tied = np.arange(len(keys))
    for column in keys.T:
        values = column[order[tied]]
        by = np.lexsort((values, group[tied]))
        order[tied] = order[tied][by]
        values, old = values[by], group[tied]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (old[1:] != old[:-1])
        group[tied] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
    return order


def _classes(rows: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``rows``; gives the order and how many bytes each shares with the one before it."""
    width = -(-width // 8) * 8
    data = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), dtype=np.uint8).reshape(len(rows), width)
    order = multikey_order(data.view(">u8").astype(np.uint64))
    differ = data[order[1:]] != data[order[:-1]]
    return order, np.concatenate([[-1], np.where(differ.any(axis=1), differ.argmax(axis=1), width)])


def _repeated(bucket: pd.DataFrame) -> np.ndarray:
    """For each suffix and distance before it, whether the string that starts there has an equal in the bucket."""
    before, after = bucket["before"].to_numpy(), bucket["after"].to_numpy()
    right, shared_right = _classes([p[b:] for p, b in zip(bucket["part"], before)], LENGTH)
    left, shared_left = _classes([p[:b][::-1] for p, b in zip(bucket["part"], before)], PLACES)
    out = np.zeros((len(bucket), PLACES), dtype=bool)
    after_class, before_class = (np.empty(len(bucket), dtype=np.int64) for _ in range(2))
    for k in range(PLACES):
        rows = np.flatnonzero((after <= k) & (k <= before))
        if len(rows) > 1:
            after_class[right] = np.cumsum(shared_right < LENGTH - k)
            before_class[left] = np.cumsum(shared_left < k)
            both = after_class[rows] * (len(bucket) + 1) + before_class[rows]
            by = np.argsort(both)
            equal = both[by[1:]] == both[by[:-1]]
            out[rows[by[1:][equal]], k] = True
            out[rows[by[:-1][equal]], k] = True
    return out


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated passages of one range of suffixes.

    A range ends between different anchors, so no string has an equal in another
    range, unless its anchor is too common for one range. Such strings
    at either end of the range are given out once each with a digest, and with
    their place unless they are known to repeat.
    """
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    bucket = pd.concat(held, ignore_index=True)
    # Suffixes with the same strings repeat as a whole, and one of them stands for all against the others.
    same = ["part", "before", "after"]
    copies = bucket.duplicated(same, keep=False).to_numpy()
    first = ~bucket.duplicated(same).to_numpy()
    found = np.zeros((len(bucket), PLACES), dtype=bool)
    found[first] = _repeated(bucket[first])
    k = np.arange(PLACES)
    before, after = bucket["before"].to_numpy()[:, None], bucket["after"].to_numpy()[:, None]
    found[copies] = ((after <= k) & (k <= before))[copies]
    turns = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, low = np.nonzero(turns == 1)
    high = np.nonzero(turns == -1)[1] - 1
    at = bucket["at"].to_numpy()[row]
    yield pd.DataFrame({"k1": bucket["k1"].to_numpy()[row], "k2": bucket["k2"].to_numpy()[row], "at": at - high, "until": at - low + LENGTH, "digest": None})

    leads = bucket["lead"]
    edge = np.flatnonzero(first & bucket["common"].to_numpy(dtype=bool) & ((leads == leads.min()) | (leads == leads.max())).to_numpy())
    for start in range(0, len(edge), 256):
        seen: dict[bytes, tuple] = {}
        for i in edge[start : start + 256]:
            r = bucket.iloc[i]
            for j in range(r["after"], r["before"] + 1):
                offset = r["before"] - j
                digest = hashlib.blake2b(r["part"][offset : offset + LENGTH], digest_size=16).digest()
                place = r["at"] - j
                seen[digest] = (r["k1"], r["k2"], place, 0 if found[i, j] else place + LENGTH, digest)
        yield pd.DataFrame(list(seen.values()), columns=["k1", "k2", "at", "until", "digest"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of bytes (``at``, ``until``) to remove, which may overlap, by the keys of ``docs`` (``k1``, ``k2``, ``text``)."""
    filed = saved(docs.mapInPandas(_file, "k1 long, k2 long, anchor long, at int, before short, after short, until int"), "anchors")
    places = filed.where("until = 0")
    twice = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", (F.col("n") > BUCKET).alias("common"))
    found = places.join(twice, "anchor").groupBy("k1", "k2").agg(F.collect_list(F.expr(PLACE)).alias("found"))
    found = saved(found, "repeated_anchors")
    suffixes = docs.join(found, ["k1", "k2"]).mapInPandas(_cut, "k1 long, k2 long, at int, before short, after short, common boolean, lead binary, part binary")
    buckets = -(-(found.agg(F.sum(F.size("found"))).first()[0] or 0) // BUCKET)
    # Suffixes of a very common anchor are spread by a hash; all others with the same anchor share a range.
    ranges = suffixes.repartitionByRange(max(1, buckets), "lead", F.when(F.col("common"), F.xxhash64("k1", "at")))
    compared = saved(ranges.mapInPandas(_compare, "k1 long, k2 long, at int, until int, digest binary"), "repeats")
    # One row per range and string at most, so a string's rows are no more than the ranges.
    split = compared.where("digest IS NOT NULL").groupBy("digest").agg(F.collect_list(F.struct("k1", "k2", "at", "until")).alias("rows")).where("size(rows) > 1")
    across = split.select(F.explode("rows").alias("r")).select("r.*").where("until > 0")
    return (
        compared.where("digest IS NULL").select("k1", "k2", "at", "until").unionByName(across)
        .unionByName(filed.where("until > 0").select("k1", "k2", "at", "until"))
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, count, kept = [], [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            out, end, gone, runs = [], 0, 0, 0
            for span in sorted(spans or (), key=lambda s: s["at"]):
                if span["at"] > end or not runs:
                    out.append(text[end : span["at"]])
                    runs += 1
                    end = span["at"]
                gone += max(0, span["until"] - end)
                end = max(end, span["until"])
            out.append(text[end:])
            sizes.append(len(text))
            removed.append(gone)
            count.append(runs)
            kept.append(b"".join(out))
        columns = [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``row``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` for every row of ``docs``.

    ``row`` holds the columns of ``docs`` but the text, so they never clash with
    the others. ``kept`` is what is left of the text in UTF-8; a null text is
    empty. Repeated rows are documents that repeat each other, so they lose
    everything from 200 bytes on.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.struct(*others).alias("row"), text.alias("text"))
    # Rows with equal keys are equal rows, of which each gets the spans of all.
    rows = rows.withColumns({"k1": F.xxhash64("row", "text"), "k2": F.xxhash64("text", "row", F.lit(1))})
    spans = repeated_spans(rows.select("k1", "k2", "text")).distinct()
    spans = saved(spans.groupBy("k1", "k2").agg(F.collect_list(F.struct("at", "until")).alias("spans")), "spans")
    joined = rows.join(spans, ["k1", "k2"], "left").select("row", "text", "spans")
    schema = rows.select("row", *(F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")), F.col("text").alias("kept")).schema
    return joined.mapInArrow(_remove, schema)


def strip_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts cut, and ``n_chars``, if there, counted anew.

    Where a cut goes through a character, the rest of it goes too.
    """
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    text = F.coalesce(text, F.make_valid_utf8(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")))
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return remove_repeats(docs).select(*(columns[c].alias(c) if c in columns else F.col(f"row.`{c}`") for c in docs.columns))


def deduplicate_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, with a digest of the bytes."""
    cut = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
