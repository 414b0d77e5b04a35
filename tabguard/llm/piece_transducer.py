"""Encoding and decoding with a SentencePiece model as a weighted transducer.

The model is compiled into three transducers: one that normalises white space,
one whose arcs read the characters of a piece and write its id, with arcs that
write bytes for characters outside the vocabulary, and one that weighs which
piece may follow which. The encoding of a text is the shortest path through
their composition with it in the tropical semiring, where weights along a path
add up and the smallest sum wins.

In a model trained by merging pairs, a piece may follow another if merging the
characters of both gives just these two. Such a step weighs nothing and any
other is impossible, so exactly one path is left. These weights are worked out
when a path first needs them.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.llm.word_ids import look_up
from tabguard.sources.tables import read_table

SPACE = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
BATCH_CHARS = 2 << 20


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 2: None, 5: 4}[key & 7]
            size = number() if size is None else size
            yield key >> 3, data[at : at + size]
            at += size


class PieceTransducer:
    """A compiled pair-merging model with byte fallback."""

    def __init__(self, model: bytes):
        self.pieces: list[str] = []
        self.scores: dict[str, float] = {}
        self.arcs: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.unknown, self.prefix, self.squeeze, frozen = 0, True, True, []
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                text, kind, i = piece.get(1, b"").decode(), piece.get(3, NORMAL), len(self.pieces)
                self.pieces.append(text)
                if kind == BYTE:
                    self.bytes[int(text[3:5], 16)] = i
                elif kind == UNKNOWN:
                    self.unknown = i
                elif kind == USER_DEFINED:
                    frozen.append(text)
                    self.arcs[text] = i
                elif kind == NORMAL:
                    self.arcs[text] = i
                    self.scores[text] = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            elif field == 2:
                trainer = dict(_fields(value))
                if trainer.get(3, 1) != 2:
                    raise ValueError("only models trained by merging pairs are supported")
            elif field == 3:
                normaliser = dict(_fields(value))
                if normaliser.get(2):
                    raise ValueError("models with a table of character replacements are not supported")
                self.prefix, self.squeeze = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
        self.frozen = re.compile("|".join(map(re.escape, sorted(frozen, key=len, reverse=True)))) if frozen else None
        # Lengths of the pieces that end with the same two characters, longest first.
        lengths: dict[str, set[int]] = {}
        for text in self.scores:
            lengths.setdefault(text[-2:], {1}).add(len(text))
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        # Text may be cut where no piece goes on: before white space, and around line feeds if no piece has them.
        inner = any(SPACE in p.lstrip(SPACE) for p in self.arcs)
        line = any("\n" in p for p in self.arcs)
        self.words = re.compile(r"(?s).+" if inner else rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if line else rf"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        control = {i for i, p in enumerate(self.pieces) if p not in self.arcs}
        self.written = [b"" if i in control else p.encode() for i, p in enumerate(self.pieces)]
        self.written[self.unknown] = " ⁇ ".encode()
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return (SPACE if self.prefix and text else "") + text.replace(" ", SPACE)

    def _merged(self, text: str) -> list[str]:
        """``text`` after merging, again and again, the pair whose piece has the best score."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > -np.inf:
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            for i in range(max(0, at - 1), min(at + 1, len(pairs))):
                pairs[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def _may_follow(self, last: str, piece: str) -> bool:
        found = self.follows[last, piece] = self._merged(last + piece) == [last, piece]
        return found

    def _path(self, text: str) -> list[int]:
        """Ids on the shortest path through ``text``: for each place, the last piece of the only path that leads there."""
        arcs, scores, follows, last = self.arcs, self.scores, self.follows, [""] + [None] * len(text)
        for end in range(1, len(text) + 1):
            for size in self.lengths.get(text[max(0, end - 2) : end], (1,)):
                before = last[end - size] if size <= end else None
                if before is not None and ((piece := text[end - size : end]) in scores or size == 1):
                    fits = not before or follows.get((before, piece))
                    if fits or fits is None and self._may_follow(before, piece):
                        last[end] = piece
                        break
        ids, end = [], len(text)
        while end:
            piece = last[end]
            ids.append([arcs[piece]] if piece in arcs else [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown])
            end -= len(piece)
        return [i for found in reversed(ids) for i in found]

    def _learn(self, words: list[str]) -> None:
        for word in words:
            ids, at = [], 0
            for fixed in self.frozen.finditer(word) if self.frozen else ():
                ids += self._path(word[at : fixed.start()]) + [self.arcs[fixed[0]]]
                at = fixed.end()
            self.known[word] = np.array(ids + self._path(word[at:]), dtype=np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.follows) > 1 << 21:
            self.follows.clear()
        return look_up(pa.array([self.words.findall(self.normalise(t)) for t in texts], pa.list_(pa.string())), self.known, self._learn)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the transducer reads to write ``ids``, with spaces for their marks."""
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


#: Compiled models; tasks that run in one process after each other share them and the words they know.
_COMPILED: dict[int, PieceTransducer] = {}


def _compiled(model: bytes) -> PieceTransducer:
    if hash(model) not in _COMPILED:
        _COMPILED[hash(model)] = PieceTransducer(model)
    return _COMPILED[hash(model)]


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_ids``, ``ids`` and ``decoded`` of every row of ``docs``.

    ``decoded`` is the text that the ids stand for: the whole text again. A
    null text is empty and has no ids. Repeated rows are encoded each.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(model.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ends, at = np.cumsum([len(t) for t in texts]), 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_CHARS)))
                ids = transducer.encode(texts[at:to])
                sizes = [len(i) for i in ids]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                columns = [batch.column("doc_id").slice(at, to - at), pa.array(sizes, pa.int64()), lists, pa.array([transducer.decode(i) for i in ids], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_ids", "ids", "decoded"])
                at = to

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(work, "doc_id long, n_ids long, ids array<int>, decoded string")


def encode_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(read_table(spark, root, "documents").select("doc_id", "text"), path)
