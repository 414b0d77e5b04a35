"""Groups of near-duplicate documents.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; a group is what links connect. Candidates come from
a fast similarity sketch whose coordinates are cut into bands, and every link is
confirmed on the full sets of shingles.

Documents with the same set count once. Documents that agree in a band are all
compared with the most central of them, so the comparisons grow with the size of
a group and not with its square. Two others of the band can then only be linked
unseen if one of them is too far from the centre, and such pairs are found by
what both of them changed (see ``_across``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabguard.llm.components import connected_components
from tabguard.llm.shingles import mix, shingle_set
from tabguard.llm.storage import possible_matches, release, saved
from tabguard.sources.tables import read_table

WORDS = 5
#: Percent of the union that two sets must share.
SIMILARITY = 75
#: At a similarity of 0.75, one pair in 200,000 shares no band of four coordinates.
BANDS, ROWS = 32, 4
#: Linked sets differ in at most ``ONE / BOTH`` of the sum of their sizes.
ONE, BOTH = 100 - SIMILARITY, 100 + SIMILARITY

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_COMPARED = "a long, b long, linked boolean, size long, near long, far long, apart array<long>"


def sketch(values: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Similarity sketch of a non-empty set: two sets agree in a coordinate with their Jaccard similarity.

    In each of the first ``size`` rounds every element is thrown into a random
    coordinate with a random value, and smaller rounds come first. One round
    mostly fills a large set's sketch. Round ``size + i`` throws all elements
    into coordinate ``i``, so nothing stays empty.
    """
    out = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(2 * size):
        thrown = mix(values + np.uint64((k * 0xD1342543DE82EF95 + 1) % 2**64))
        place = thrown % np.uint64(size) if k < size else np.full(len(values), k - size)
        np.minimum.at(out, place.astype(np.int64), (thrown >> np.uint64(9)) | np.uint64(k << 55))
        if out.max() != np.iinfo(np.uint64).max:
            break
    return out


def _bands(coordinates: np.ndarray) -> np.ndarray:
    """One hash for the coordinates of each band and the band's number, which is all that candidates are found by."""
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        bands = mix(bands) ^ column
    return mix(bands)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingle_set(text, WORDS)
            if len(found):
                whole = (found.sum(dtype=np.uint64), mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64))
                rows.append((doc_id, len(found), *(int(x.view(np.int64)) for x in whole), _bands(sketch(found)).view(np.int64)))
            else:
                rows.append((doc_id, 0, None, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the sets of ``a`` and ``b``; all columns after ``linked`` are for :func:`_across`."""
    for batch in batches:
        last, left, rows = None, None, []
        for a, b, one, other in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
            if a != last:
                last, left = a, shingle_set(one, WORDS)
            right = shingle_set(other, WORDS)
            added, removed = np.setdiff1d(right, left, assume_unique=True), np.setdiff1d(left, right, assume_unique=True)
            apart = np.concatenate([added, removed]).view(np.int64)
            linked = BOTH * len(apart) <= ONE * (len(left) + len(right))
            shared = (BOTH * len(apart) + ONE * (len(left) - len(right))) // (2 * BOTH) + 1
            # What b has alone against a linked set is at most this much of b.
            alone = ONE * len(right) // SIMILARITY
            near = max(0, min(len(apart) - shared, alone) + 1)
            rows.append((a, b, linked, len(right), near, 0 if linked else alone + 1, apart))
        yield pd.DataFrame(rows, columns=["a", "b", "linked", "size", "near", "far", "apart"])


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Every pair (``a``, ``b``) with the columns of :func:`_compared`, from the full sets."""
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(_compared, _COMPARED)


def _across(star: DataFrame) -> DataFrame:
    """Pairs of documents that may be linked though one of them is not linked to the document both were compared with.

    Let X and Y be what sets x and y differ in from a common set c. Then x and y
    differ in what X and Y differ in, so the sizes tell how much X and Y must
    share for a link. Both are in one order, shingles that few others differ in
    first. From the first shingle that X and Y share, each must go on for at
    least as long as what they must share.
    ``near`` and ``far`` are how much of Y and X can hold such a shingle. Documents
    that links to centres have already brought into one ``group`` form no pair.
    """
    useful = star.where("NOT linked").select("a").distinct()
    parts = star.join(useful, "a").select("a", "b", "group", "size", "near", "far", F.size("apart").alias("apart"), F.explode("apart").alias("shingle"))
    often = parts.groupBy("a", "shingle").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy("often", "shingle")) - 1
    parts = parts.join(often, ["a", "shingle"]).withColumn("at", place).where("often > 1 AND at < greatest(near, far)")
    parts = saved(parts, "differences")
    of = ["group", "size", "apart", "at"]
    far = parts.where("at < far").select("a", "shingle", F.col("b").alias("x"), *[F.col(c).alias(f"{c}_x") for c in of])
    near = parts.where("at < near").select("a", "shingle", F.col("b").alias("y"), *[F.col(c).alias(f"{c}_y") for c in of])
    left = F.least(F.col("apart_x") - F.col("at_x"), F.col("apart_y") - F.col("at_y"))
    enough = 2 * BOTH * left >= BOTH * (F.col("apart_x") + F.col("apart_y")) - ONE * (F.col("size_x") + F.col("size_y"))
    same = (far["a"] == near["a"]) & (far["shingle"] == near["shingle"])
    pairs = far.join(near, same & (F.col("group_x") != F.col("group_y")) & enough)
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _with_centre(members: DataFrame) -> DataFrame:
    """``id`` and ``centre`` for every member of a band, which has ``n`` of them.

    The centre shares its bands with the most others, so it is a copy with few
    changes of its own, and most others are near to it.
    """
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    centres = members.join(company, "id").groupBy("band").agg(F.max(F.struct("company", "id"))["id"].alias("centre"))
    return members.join(centres, "band").select("id", "centre")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the group. Texts that are
    null or without words are linked with nothing. Rows without a ``doc_id``
    can't be named, so they are linked with nothing either and are kept.
    Repeated rows have one id, and so one verdict.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sketches = saved(rows.mapInPandas(_sketches, _SKETCH), "sketches")

    named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    # One row for each distinct set. Equal sets have equal bands.
    sets = saved(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")), "distinct_sets")

    members = sets.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    in_bands = saved(members.join(shared, "band").select("band", "id", "n"), "band_members")
    members = saved(_with_centre(in_bands), "band_centres")
    release(in_bands)

    # The texts of candidates, by the id that stands for their set.
    wanted = saved(members.select("id").distinct(), "candidates")
    near = possible_matches(rows.withColumnRenamed("doc_id", "id"), wanted, "id")
    texts = saved(near.join(wanted, "id").dropDuplicates(["id"]), "candidate_texts")

    star = members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    star = saved(_compare(star, texts), "star_pairs")
    release(members, wanted)
    groups = connected_components(star.where("linked"))
    grouped = star.join(groups.withColumnRenamed("id", "b"), "b", "left").withColumn("group", F.coalesce("component", "b"))
    across = saved(_compare(_across(grouped), texts).select("a", "b", "linked"), "cross_pairs")
    release(star, texts)
    links = across.where("linked").select("a", "b")
    groups = connected_components(groups.toDF("a", "b").unionByName(links))

    by_set = sets.join(groups, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    found = named.join(by_set, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("doc_id IS NULL OR n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates of a row with a smaller ``doc_id``.

    Of rows that share an id, one stays.
    """
    dropped = saved(near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct(), "near_duplicates")
    kept = docs.join(dropped, "doc_id", "left_anti")
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id IS NULL"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents").select("doc_id", "text"))
