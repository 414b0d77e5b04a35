"""Saved tables can be released, and the filter before a join loses no match."""

from __future__ import annotations

import glob

from tabguard.llm.storage import possible_matches, release, saved
from tabguard.sources.tables import shared_dir


def test_filter_keeps_matches_and_few_others(spark):
    rows = spark.range(-1000, 200_000).selectExpr("id", "'kept' AS text").unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS id, 'none' AS text"))
    wanted = spark.range(-1000, 200_000, 7)
    found = possible_matches(rows, wanted, "id")
    assert found.columns == ["id", "text"]
    assert found.join(wanted, "id").count() == wanted.count() <= found.count() < wanted.count() + 2000
    assert possible_matches(rows, wanted.limit(0), "id").count() == 0


def test_released_tables_are_gone_and_others_stay(spark):
    folders = lambda job: glob.glob(f"{shared_dir(spark).removeprefix('file:')}/tabguard/{job}/*")
    first, second = saved(spark.range(3), "release_test"), saved(spark.range(4), "release_test")
    assert len(folders("release_test")) == 2
    release(first)
    assert len(folders("release_test")) == 1 and second.count() == 4
