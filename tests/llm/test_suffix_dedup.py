"""Bytes removed equal those of a comparison of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tabguard.llm import suffix_dedup as dedup
from tabguard.sources.tables import read_table


def plain(texts):
    """For each text: size, bytes removed, runs of them, digest of the rest."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i : i + 200]) for t in texts for i in range(len(t) - 199))
    found = []
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=np.int32)
        for i in range(len(t) - 199):
            if seen[hash(t[i : i + 200])] > 1:
                gone[i] += 1
                gone[i + 200 if i + 200 < len(gone) else -1] -= 1
        gone = np.cumsum(gone[: len(t)]) > 0
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
        found.append((len(t), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
    return found


def cut(df):
    rows = dedup.remove_repeats(df).collect()
    return {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}


def test_documents_lose_what_repeats(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text")
    rows = docs.collect()
    expected = dict(zip([r.doc_id for r in rows], plain([r.text for r in rows])))
    assert {r[0]: tuple(r)[1:] for r in dedup.deduplicate_passages(spark, sf01).collect()} == expected


@pytest.mark.parametrize("bucket", [dedup.BUCKET, 40])
def test_odd_texts(spark, monkeypatch, bucket):
    """With small buckets, equal leading bytes are spread over many ranges."""
    monkeypatch.setattr(dedup, "BUCKET", bucket)
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared, long = noise(260), noise(3000)
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab " * 400, "ab " * 90, noise(50) + "ab " * 70, "w" * 150, "w" * 150]
    texts += [noise(rng.randrange(300)) + shared + noise(rng.randrange(300)) for _ in range(60)]
    texts += [long, long[:1500] + "!" + long[1500:], long[100:], long[:199], "\0" * 500 + noise(30), noise(40) + "\0" * 230]
    texts += [noise(20) + shared[5:204], noise(20) + shared[5:205] + "?"]
    df = spark.createDataFrame([(i, t, b"x", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept binary, n_bytes int")
    assert cut(df) == dict(enumerate(plain(texts)))


def test_repeated_rows_columns_and_an_empty_table(spark):
    text = "".join(f"é{i} " for i in range(100))
    df = spark.createDataFrame([(1, text, 9, "a")] * 2 + [(None, "Ü" + text[50:], 9, None), (4, None, None, "b")], "doc_id long, text string, n_chars long, kept string")
    left = dedup.strip_repeats(df)
    assert left.columns == df.columns
    assert sorted(map(str, map(tuple, left.collect()))) == ["(1, '', 0, 'a')", "(1, '', 0, 'a')", "(4, '', 0, 'b')", "(None, 'Ü', 1, None)"]
    assert dedup.strip_repeats(df.limit(0)).count() == 0


def test_rows_are_sorted_by_all_columns():
    keys = np.random.default_rng(4).integers(0, 3, (500, 6)).astype(np.uint64)
    assert keys[dedup.multikey_order(keys)].tolist() == sorted(keys.tolist())


def test_anchors_that_start_alike_can_part():
    texts = [b"-" * 30 + f"{i:010}".encode() + b"x" * dedup.LENGTH for i in range(100)] * 2
    rows = pd.DataFrame({"k1": range(200), "k2": 0, "text": texts, "found": [np.array([0])] * 200})
    leads = pd.concat(dedup._cut(iter([rows])))["lead"]
    assert sorted(Counter(leads).values()) == [2] * 100
