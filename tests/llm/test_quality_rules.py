"""Measures equal a plain count in Python; host verdicts follow the rates."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tabguard.llm import quality_rules as rules
from tabguard.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def measured(df):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return {r[0]: tuple(r)[1:] for r in rules.measure(df).select("row.doc_id", *columns).collect()}


def test_measures_equal_a_plain_count(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    expected = {r.doc_id: plain(r.text) for r in docs.collect()}
    assert measured(docs) == expected


def test_odd_texts(spark):
    texts = [None, "", " \t\n\x0b\x0c\r ", "a", "a b", "a b c", "a b c a b c", "a a a a", " x\u00a0y \u2003 z\n\nx\nx\n x\n", "é " * 9, "w%d " * 3 + "tail", "x y z " * 20000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert measured(df) == {i: plain(t) for i, t in enumerate(texts)}


def test_clashing_columns_and_rows_come_back_unchanged(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good, "s", 7, "x"), (1, good, "s", 7, "x"), (None, good, None, None, None), (2, "too short", "s", 1, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, host string")
    kept = rules.keep_good_documents(df)
    assert kept.columns == df.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[:3]))


def test_a_host_of_failing_documents_is_rejected_but_a_small_one_is_not(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, "bad text", "farm") for i in range(60)] + [(100 + i, good, "farm") for i in range(3)]
    rows += [(1000 + 100 * h + i, good, f"host{h}") for h in range(20) for i in range(30)]
    rows += [(5000, "bad", "tiny"), (5001, good, "tiny")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in rules.keep_good_documents(df).collect()}
    assert not kept & set(range(200))
    assert 5001 in kept and len(kept) == 601


def test_empty_table(spark, as_table):
    root = as_table("documents", [], DOCUMENTS)
    result = rules.judge_documents(spark, root)
    assert result.count() == 0 and result.columns[-1] == "kept"


def test_query_keeps_one_row_per_document(spark, sf01):
    result = rules.judge_documents(spark, sf01)
    assert result.count() == read_table(spark, sf01, "documents").count()
    assert result.where(F.col("kept") & F.col("base_failed")).isEmpty()


def test_no_chance_repeats_in_a_very_long_text(spark):
    """Four million distinct words: every window of three is new."""
    words = spark.range(1).select(F.lit(1).alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4_000_000)), lambda i: i.cast("string")), " ").alias("text"))
    assert rules.measure(words).select("n_words", "n_repeat_words").first() == (4_000_000, 0)
