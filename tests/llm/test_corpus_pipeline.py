"""The stages in turn, over one small table."""

from __future__ import annotations

import corpus_pipeline
from tabguard.sources.tables import read_table


def test_each_stage_keeps_columns_and_the_last_packs_what_is_left(spark, sf01, tmp_path):
    docs = read_table(spark, sf01, "documents")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf01).write.parquet(f"{tmp_path}/{i}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{i}")
        if i < 4:
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == {r.doc_id for r in before.select("doc_id").collect()}
