"""Pieces rebuild every document's ids and fill their sequences without gaps."""

from __future__ import annotations

import os
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tabguard.llm import packing
from tabguard.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(texts: list[tuple], pieces: list, capacity: int):
    """``texts`` have distinct ids. Returns the share of padding."""
    tokenizer, documents, sequences = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(documents) == {i for i, _ in texts}
    for doc_id, text in texts:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        found = sorted(documents[doc_id], key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, dtype="<u4") for p in found]).tolist() == expected
        assert [p.start for p in found] == np.cumsum([0] + [p.length for p in found])[:-1].tolist()
        assert {p.doc_tokens for p in found} == {len(expected)}
    for found in sequences.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == np.cumsum([0] + [p.length for p in found])[:-1].tolist()
        assert sum(p.length for p in found) <= capacity
    return 1 - sum(p.length for p in pieces) / (capacity * len(sequences))


def test_documents_are_rebuilt_with_little_padding(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.1", "documents").select("doc_id", "text").where("doc_id < 3000")
    assert check(docs.collect(), packing.pack_documents(docs, PATH).collect(), 2048) < 0.02


def test_odd_texts(spark):
    texts = [None, "", " ", "A", "it's we'LL", "a b c\x1cd\re\tf", "ΟΔΟΣ İx ﬁ", "YENİ. YENİ! yenİ, İ. İ", "é É.", "wait... what?! no.5 a.,b", "<|endoftext|> x<|endoftext|>y", "word " * 50000, "!" * 3000, "5. x. é."]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, length int")
    check(rows, packing.pack_documents(docs, PATH, 64).collect(), 64)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(7, "one two"), (7, "one two"), (None, "three")], "doc_id long, text string")
    rows = packing.with_checksums(packing.pack_documents(docs, PATH)).collect()
    assert sorted((str(r.doc_id), r.length) for r in rows) == [("7", 3), ("7", 3), ("None", 2)]
    ids = Tokenizer.from_file(PATH).encode("three", add_special_tokens=False).ids + [1]
    assert [r.ids_crc32 for r in rows if r.doc_id is None] == [zlib.crc32(np.array(ids, "<u4").tobytes())]
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0


def test_windows_are_balanced_and_grow_in_number_when_one_overflows():
    sums = [sum(g) for g in ([[8, 7, 6, 5, 4][i] for i in g] for g in packing.balance([8, 7, 6, 5, 4], 2))]
    assert abs(sums[0] - sums[1]) <= 2
    groups = packing.fill_windows([6, 6, 6], 9)
    assert len(groups) == 3 and sorted(i for g in groups for i in g) == [0, 1, 2]


def test_memory_on_distinct_words():
    """A worker's memory stays bounded when hardly any word comes twice. It is measured in a process of its own."""
    program = f"""
import resource
from tabguard.llm import packing
tokenizer = packing.WordTokenizer(open({PATH!r}, encoding="utf-8").read())
tokenizer.encode(["start"])
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
for k in range(40):
    tokenizer.encode([" ".join(f"w{{k}}x{{i:x}}" for i in range(30_000))])
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    grown = int(subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, check=True).stdout)
    assert grown < 250


def test_table(spark, sf01):
    found = packing.pack_corpus(spark, sf01)
    assert found.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert found.select("doc_id").distinct().count() == 1000
