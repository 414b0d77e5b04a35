"""Every row gets one shard, and no shard of several rows is over the limit."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabguard.llm import sharding


def shards(spark, rows, limit):
    df = spark.createDataFrame(rows, "key string, size long, shard string")
    out = sharding.assign_shards(df, "key", F.col("size"), limit).collect()
    assert sorted((str(r[0]), r[1]) for r in out) == sorted((str(r[0]), r[1]) for r in rows)
    held = {}
    for r in out:
        held.setdefault(r[2], []).append(r[1])
        assert r.shard_bytes <= limit or r.shard_rows == 1
    for r in out:
        assert (sum(held[r[2]]), len(held[r[2]])) == (r.shard_bytes, r.shard_rows)
    names = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:])), "a shard lies within another"
    return held


def test_many_keys_split_no_more_than_needed(spark):
    held = shards(spark, [(f"k{i}", 10, "x") for i in range(2000)], 500)
    by_parent = {}
    for name, sizes in held.items():
        by_parent[name[:-1]] = by_parent.get(name[:-1], 0) + sum(sizes)
    assert len(held) < 2000 * 10 / 500 * 2.2
    assert all(total > 500 for parent, total in by_parent.items() if parent + "0" in held and parent + "1" in held)


def test_hot_and_null_keys_are_spread(spark):
    held = shards(spark, [("hot", 10, None)] * 700 + [(None, 10, None)] * 300 + [(f"k{i}", 10, "x") for i in range(500)], 300)
    assert len(held) >= 50


def test_one_shard_a_giant_row_and_no_rows(spark):
    assert set(shards(spark, [("a", 1, ""), ("b", 2, "")], 100)) == {""}
    assert max(len(v) for v in shards(spark, [("giant", 1000, "")] + [(f"k{i}", 1, "") for i in range(50)], 20).values()) <= 20
    assert shards(spark, [], 10) == {}


def test_whole_rows_are_written_by_shard(spark, tmp_path):
    rows = [(f"k{i % 40}" if i % 3 else None, i, None if i % 7 == 0 else 10, "own") for i in range(300)]
    df = spark.createDataFrame(rows, "key string, n long, size long, shard string")
    back = sharding.write_shards(df, "key", F.col("size"), f"{tmp_path}/a", 200)
    found = back.collect()
    assert back.columns == ["key", "n", "size", "shard", "shard_"]
    assert sorted((r[:4] for r in found), key=lambda r: r[1]) == rows
    held = {}
    for r in found:
        held[r[4]] = held.get(r[4], 0) + (r[2] or 0)
    assert len(held) > 10 and max(held.values()) <= 200
    one = sharding.write_shards(df.drop("shard"), "key", F.col("size"), f"{tmp_path}/b")
    assert {r.shard for r in one.collect()} == {""}
    assert sharding.write_shards(df.limit(0), "key", F.col("size"), f"{tmp_path}/c").count() == 0


def test_documents(spark, as_table):
    root = as_table("documents", [(1, "é", "a"), (2, None, "b"), (3, "", None)], "doc_id long, text string, source string")
    assert sorted(map(tuple, sharding.shard_documents(spark, root).collect())) == [(1, 2, "", 2, 3), (2, 0, "", 2, 3), (3, 0, "", 2, 3)]
