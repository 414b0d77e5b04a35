"""Web archives of zstandard frames that share a dictionary.

Archives are of bounded size. Each starts with a skippable frame that holds a dictionary made from
the archive's own first records. Then comes one frame per record, so a record
can be read alone, and small pages still compress well. Of pages with equal
payloads only one is stored, the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.sources.tables import read_table, run_dir

#: Magic number of the skippable frame that holds a dictionary, in the convention for .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame. The text writer puts it after every batch, where readers ignore it.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 64 << 10
#: Bytes of records, and of each record, that a dictionary is made from.
SAMPLE_BYTES, SAMPLE_RECORD_BYTES = 2 << 20, 32 << 10
LEVEL = 3
#: Compressed bytes handed to the writer at once, about, and how many times that an archive holds.
BATCH_BYTES, ARCHIVE_BATCHES = 4 << 20, 16

FOUND = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit holds the page's HTTP header only."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if revisit:
        head["WARC-Refers-To"] = f"<urn:page:{int(refers_to)}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    samples = [r[:SAMPLE_RECORD_BYTES] for r in records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few or too uniform records to train on: their text itself serves
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _sample(records: Iterator[bytes]) -> list[bytes]:
    """The next records, as many as a dictionary is made from."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += min(len(record), SAMPLE_RECORD_BYTES)
        if size >= SAMPLE_BYTES:
            break
    return first


def _archive(records: Iterator[bytes], first: list[bytes]) -> Iterator[bytes]:
    """The batches of one archive: a dictionary made from ``first``, then frames until it is full."""
    shared = _dictionary(first)
    content = shared.as_bytes()
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
    frames, size, batches = [struct.pack("<II", DICTIONARY_FRAME, len(content)) + content], 0, 0
    for record in records:
        frames.append(compressor.compress(record))
        size += len(frames[-1])
        if size >= BATCH_BYTES:
            yield b"".join(frames)
            frames, size, batches = [], 0, batches + 1
            if batches == ARCHIVE_BATCHES:
                return
    if frames:
        yield b"".join(frames)


def _batches(date: str):
    """Records of a task as batches of frames; every ``ARCHIVE_BATCHES`` of them are an archive."""

    def write(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (_record(*row, date) for p in pages for row in zip(p["page_id"], p["url"], p["payload"], p["refers_to"]))
        while first := _sample(records):
            records = chain(first, records)
            for batch in _archive(records, first):
                yield pd.DataFrame({"frames": [batch]})

    return write


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to`` of every page.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is stored and the others refer to it. Repeated rows of that page
    are all stored, as are pages that share a payload but all lack an id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256))
    stored = rows.where(F.octet_length("payload") >= least_bytes).groupBy("same").agg(F.max("page_id").alias("stored"))
    joined = rows.join(stored, "same", "left")
    return joined.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write archives into the new folder ``path``, in any store that Spark writes to.

    A task starts its next archive, with a dictionary of its own, once one holds
    about 64 MB. Only a single record that is larger makes a larger archive.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    batches = with_references(pages, least_bytes).mapInPandas(_batches(date), "frames binary")
    writer = batches.select(F.col("frames").cast("string")).write.option("lineSep", EMPTY_FRAME)
    writer.option("maxRecordsPerFile", ARCHIVE_BATCHES).text(path)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            magic, size = struct.unpack("<II", content[:8])
            if magic != DICTIONARY_FRAME:
                raise ValueError("the archive does not start with a dictionary")
            shared = zstandard.ZstdCompressionDict(content[8 : 8 + size])
            stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(content, read_across_frames=True), 1 << 20)
            rows = []
            while line := stream.readline():
                if line != b"WARC/1.1\r\n":
                    raise ValueError("no record where one should start")
                head = dict(_header(stream))
                block = stream.read(int(head["Content-Length"]))
                stream.read(4)
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(http.rpartition(b"Content-Length: ")[2])
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if head["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (length, digest):
                    raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
                rows.append((_page(head["WARC-Record-ID"]), length, digest, head["WARC-Type"], _page(head.get("WARC-Refers-To", ""))))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})


def _header(stream: io.BufferedReader) -> Iterator[tuple[str, str]]:
    while (line := stream.readline()) != b"\r\n":
        name, _, value = line.decode().rstrip("\r\n").partition(": ")
        yield name, value


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in ``path``; payloads are checked against their digests."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.where("length > 0").select("content").mapInPandas(_read, FOUND)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then list the records that the archives hold."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages").select("page_id", "url", "html"), path)
    return read_archives(spark, path)
