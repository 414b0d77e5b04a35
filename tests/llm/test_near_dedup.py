"""Groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tabguard.llm import near_dedup
from tabguard.llm.components import connected_components
from tabguard.llm.shingles import shingle_set
from tabguard.sources.tables import read_table


def plain_set(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """All pairs that share a shingle, then the smallest id that links reach."""
    sets, by_shingle = {r[0]: plain_set(r[1]) for r in rows}, {}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, found in sets.items():
        for s in found:
            by_shingle.setdefault(s, []).append(i)
    for i, j in {(a, b) for ids in by_shingle.values() for a in ids for b in ids if a < b}:
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def groups(df):
    return {r[0]: tuple(r)[1:] for r in near_dedup.near_duplicate_groups(df).collect()}


def test_groups_equal_all_pairs(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    assert groups(docs) == plain_groups(docs.select("doc_id", "text").collect())


def test_chains_of_edits_and_odd_texts(spark):
    rng = random.Random(5)
    rows = []
    for base in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for step in range(25):  # each version edits the one before, so the ends of a chain differ widely
            for _ in range(2):
                words[rng.randrange(200)] = f"w{rng.randrange(10**6)}"
            rows.append((base * 100 + step, " ".join(words)))
    rng.shuffle(rows)
    texts = [None, "", "  \n", "one", "ONE", "one two", "a b c d e", "A b\tc d\n\ne", "é É", "É é", "x " * 30000]
    rows += [(1000 + i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, component_id string")
    assert groups(df) == plain_groups(rows)


def test_nulls_repeated_rows_and_an_empty_table(spark):
    df = spark.createDataFrame([(3, "same text"), (3, "same text"), (None, "same text"), (1, "same text")], "doc_id long, text string")
    found = sorted(map(str, map(tuple, near_dedup.near_duplicate_groups(df).collect())))
    assert found == ["(1, 1, 1, True)", "(3, 1, 1, False)", "(3, 1, 1, False)", "(None, 1, None, True)"]
    assert [r.doc_id for r in near_dedup.keep_one_of_each_group(df).orderBy("doc_id").collect()] == [None, 1]
    assert near_dedup.near_duplicate_groups(df.limit(0)).count() == 0


def test_sketches_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    for size in (4, 40, 4000):
        agree = []
        for _ in range(60):
            values = rng.integers(0, 2**63, 5 * size // 4, dtype=np.uint64)
            agree.append((near_dedup.sketch(values[:size]) == near_dedup.sketch(values[size // 4 :])).mean())
        assert abs(np.mean(agree) - 0.6) < 0.04


def test_shingles_ignore_the_place_of_a_word():
    text = b"alpha beta gamma delta epsilon zeta"
    assert set(shingle_set(text, 5)) == set(shingle_set(b" ALPHA  beta\ngamma delta epsilon", 5)) | set(shingle_set(b"x " * 9 + text[6:], 5)) & set(shingle_set(text, 5))


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 150)] + [(7, 7), (300, 299)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 150)} | {300: 299}
    assert connected_components(spark.createDataFrame([], "a long, b long")).where(F.col("id") > 0).isEmpty()
