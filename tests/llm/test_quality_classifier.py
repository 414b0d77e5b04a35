"""Accuracy on documents that were held out of training, and odd rows."""

from __future__ import annotations

import zlib

from tabguard.llm import quality_classifier as quality
from tabguard.sources.tables import read_table


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r.quality for r in read_table(spark, root, "labels").collect()}
    rows = quality.score_quality(spark, root).collect()
    assert len(rows) == read_table(spark, root, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    judged = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    good, poor = ([p for q, p in judged if q == k] for k in (1, 0))
    assert sum(good) / len(good) > 0.99
    assert sum(poor) / len(poor) < 0.1


def test_odd_rows_and_clashing_columns(spark):
    good, poor = "The quiet river runs past the old mill and the field. " * 5, "WIN### $$$ %%% &&& ***" * 9
    rows = [(i, good if i % 2 else poor, "x", 0.0) for i in range(60)] + [(None, None, None, None), (61, "", "x", 0.0), (62, good * 3000, "x", 0.0), (62, good * 3000, "x", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, quality_score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None), (3, 1)], "doc_id long, quality int")
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in ids if i is not None and i < 60} == set(range(1, 60, 2)) and ids.count(62) == 2
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == len(rows)


def test_own_label_never_votes(spark):
    """Made-up texts; turning one label over leaves the score of its document as it was."""
    texts = [f"{'plain words about rivers' if i % 2 else 'xx 77 zz qq'} number {i} " * 3 for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    own = next(i for i in range(40) if zlib.crc32(str(i).encode()) % 5)
    score = lambda turned: quality.train(docs, spark.createDataFrame([(i, int(i % 2 != (i == turned))) for i in range(40)], "doc_id long, quality int")).score([texts[own]], [own])[0]
    assert score(None) == score(own)
