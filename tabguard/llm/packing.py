"""Packing tokenised documents into training sequences of bounded length.

Whole sequences are cut off long documents first. What is left of all documents
is cut into pieces, which the Karmarkar-Karp differencing method spreads over
windows so evenly that all of them are nearly full.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.llm.word_ids import join_ids
from tabguard.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
#: Windows that are balanced against each other.
WINDOWS = 32
#: Longest piece of a remainder; with several pieces to a window, the differencing leaves little unevenness.
PIECE = 256
#: How full windows are meant to be. The rest is room for what unevenness stays.
FILL = 0.993
#: Characters of text whose tokens are held at once.
CHUNK_CHARS = 1 << 20
#: A worker remembers the ids of at most twice so many words, at about 200 bytes each.
KNOWN_WORDS = 300_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that lower-cases and keeps letters, punctuation and white space apart.

    Each distinct word is tokenised once, then looked up. Of the words not asked
    for lately, those from before the last ``KNOWN_WORDS`` new ones are forgotten.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = [w for w in words if w not in known]
        known.update((w, older[w]) for w in missing if w in older)
        self._learn([w for w in missing if w not in known])
        return [known[w] for w in words]

    def _learn(self, words: list[str]) -> None:
        """Remember ``words``; a mark after a letter is a token of its own, so the word before it is learnt without it."""
        known, merge, split, others = self.known, self.tokenizer.model.tokenize, [], set()
        for word in words:
            # Python lower-cases a capital sigma by its place in the word and a dotted capital I to two characters.
            stem = word if "\u03a3" in word or "\u0130" in word else word.lower()
            mark = ""
            # Lower-cased, a dotted capital I ends with a mark of its own, to which the next one is joined.
            if stem[-1:] in (".", ",", "!") and stem[-2:-1].isalpha() and stem[-2] != "\u0130":
                stem, mark = stem[:-1], stem[-1]
            split.append((word, stem, mark))
            if stem not in known:
                if stem.isascii() and stem.isalpha():
                    # Lower-case Latin letters are one word as they stand, so only the merging is left to do.
                    known[stem] = array("I", [t.id for t in merge(stem)]).tobytes()
                elif stem.isalpha() and max(stem) < "\u0250" and "\u0130" not in stem:
                    known[stem] = array("I", [t.id for t in merge(self.as_bytes.pre_tokenize_str(stem)[0][0])]).tobytes()
                else:
                    others.add(stem)
            if mark and mark not in known:
                others.add(mark)
        others = list(others)
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[part] = array("I", found.ids).tobytes()
        for word, stem, mark in split:
            known[word] = known[stem] + known[mark] if mark else known[stem]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        return join_ids(words, self._ids)


#: Tokenizers by definition; tasks that run in one process after each other share them and the words they know.
_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    if hash(definition) not in _TOKENIZERS:
        _TOKENIZERS[hash(definition)] = WordTokenizer(definition)
    return _TOKENIZERS[hash(definition)]


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` in ``windows`` groups of nearly equal sums.

    Every size starts as a partition of its own, all else empty. Again and
    again the two partitions with the widest gap between their largest and
    smallest sum are merged, the largest sums of one with the smallest of the
    other, so that their imbalances cancel out.
    """
    order = count()
    heap = [(-size, next(order), [(0, None)] * (windows - 1) + [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(a + b, y if x is None else x if y is None else (x, y)) for (a, x), (b, y) in zip(one, reversed(other))]
        merged.sort(key=lambda w: w[0])
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], next(order), merged))
    groups = []
    for _, items in heap[0][2] if heap else []:
        found, stack = [], [items]
        while stack:
            x = stack.pop()
            if isinstance(x, tuple):
                stack.extend(x)
            elif x is not None:
                found.append(x)
        groups.append(found)
    return groups


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of ``sizes`` that each sum to ``capacity`` at most; one more window whenever one is too full."""
    windows = -(-sum(sizes) // capacity)
    while True:
        groups = balance(sizes, windows)
        if all(sum(sizes[i] for i in found) <= capacity for found in groups):
            return [found for found in groups if found]
        windows += 1


class _Packer:
    """Turns token arrays into rows of pieces, one pool of windows at a time."""

    def __init__(self, task: int, capacity: int):
        self.capacity = capacity
        self.sequence = count(task << 33)
        self.rows: list[tuple] = []
        self.pool: list[tuple] = []
        self.held = 0

    def _place(self, pieces: list[tuple]) -> None:
        sequence, offset = next(self.sequence), 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
            offset += len(ids)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        room, start = int(WINDOWS * self.capacity * FILL), whole
        step = min(PIECE, max(1, self.capacity // 4))
        while start < len(ids):
            end = min(len(ids), start + step, start + room - self.held)
            self.pool.append((doc_id, start, ids[start:end], len(ids)))
            self.held += end - start
            start = end
            if self.held >= room:
                self.close()

    def close(self) -> None:
        """Pack what waits in the pool."""
        if self.pool:
            for found in fill_windows([len(p[2]) for p in self.pool], self.capacity):
                self._place([self.pool[i] for i in found])
        self.pool, self.held = [], 0

    def take(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``) with their place in a sequence.

    ``ids`` holds a piece's token ids as unsigned little-endian 32-bit numbers,
    ``start`` the ids of its document before it, ``doc_tokens`` all ids of the
    document. Each document ends with the id 1; null texts are empty, so they
    are that id alone. Repeated rows are packed each, null ids stay null. Every
    task packs the rows it reads, so nothing is shuffled.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        packer = _Packer(TaskContext.get().partitionId(), capacity)
        for batch in batches:
            texts, at = batch["text"].tolist(), 0
            ends = np.cumsum([len(t) for t in texts])
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_CHARS)))
                for doc_id, ids in zip(batch["doc_id"].iloc[at:to], tokenizer.encode(texts[at:to])):
                    packer.add(None if pd.isna(doc_id) else int(doc_id), np.append(ids, np.uint32(END_ID)))
                at = to
                yield packer.take()
        packer.close()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(pack, PIECES)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, or else in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids."""
    return with_checksums(pack_documents(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_path(tokenizer_dir)))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
