"""Archives give back every page, and plain zstandard tools can read them."""

from __future__ import annotations

import base64
import glob
import hashlib
import random
import struct

import pandas as pd
import zstandard

from tabguard.llm import warc
from tabguard.sources.tables import read_table

SCHEMA = "page_id long, url string, html string, payload string"


def plain(rows):
    stored = {}
    for r in rows:
        if r[0] is not None:
            stored[r[2] or ""] = max(r[0], stored.get(r[2] or "", r[0]))
    found = []
    for r in rows:
        data, to = (r[2] or "").encode(), stored.get(r[2] or "")
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        found.append((r[0], len(data), digest, "response" if to == r[0] else "revisit", None if to == r[0] else to))
    return sorted(found, key=str)


def test_every_page_comes_back(spark, sf01):
    pages = read_table(spark, sf01, "pages").select("page_id", "url", "html")
    assert sorted(map(tuple, warc.archive_pages(spark, sf01).collect()), key=str) == plain(pages.collect())


def test_odd_pages(spark, tmp_path):
    rows = [(1, "http://a/\r\nX: y", None), (2, None, ""), (3, "é ü", "é" * 70000), (4, "http://a", "same"), (9, "http://b", "same"), (9, "http://b", "same")]
    rows += [(None, "http://c", "same"), (None, None, "no id"), (11, "", warc.EMPTY_FRAME * 3 + "\r\n\r\nWARC/1.1\r\n")]
    warc.write_archives(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), f"{tmp_path}/odd")
    assert sorted(map(tuple, warc.read_archives(spark, f"{tmp_path}/odd").collect()), key=str) == plain(rows)


def test_records_are_frames_after_a_dictionary(spark, sf01, tmp_path):
    warc.write_archives(read_table(spark, sf01, "pages").limit(150), f"{tmp_path}/w")
    records = 0
    for name in glob.glob(f"{tmp_path}/w/part-*"):
        data = open(name, "rb").read()
        magic, size = struct.unpack("<II", data[:8])
        assert magic == 0x184D2A5D
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        records += reader.stream_reader(data, read_across_frames=True).read().count(b"WARC-Type: response")
    assert records == 150


def test_small_payloads_are_all_stored_and_no_pages_make_no_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "long enough"), (4, "u", "long enough")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/a", least_bytes=8)
    assert {r.page_id: r.refers_to for r in warc.read_archives(spark, f"{tmp_path}/a").collect()} == {1: None, 2: None, 3: 4, 4: None}
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_a_full_archive_is_followed_by_another(monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 2000)
    monkeypatch.setattr(warc, "ARCHIVE_BATCHES", 2)
    rng = random.Random(5)
    rows = [(i, "u", rng.randbytes(rng.choice([10, 3000])).hex(), "") for i in range(60)]
    pages = pd.DataFrame({"page_id": [r[0] for r in rows], "url": "u", "payload": [r[2].encode() for r in rows], "refers_to": None})
    batches = [b for part in warc._batches("2026-01-01T00:00:00Z")(iter([pages])) for b in part["frames"]]
    archives = [b"".join(batches[i : i + 2]) for i in range(0, len(batches), 2)]
    assert len(archives) > 5
    found = pd.concat(warc._read(iter([pd.DataFrame({"content": archives})])))
    assert found["page_id"].tolist() == list(range(60))
