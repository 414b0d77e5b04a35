"""Quality scores by the votes of similar labelled documents.

A document is its counts of hashed three-byte terms, weighted by how rare they
are and projected onto the main directions of the labelled documents (latent
semantic analysis). Its nearest labelled documents by cosine vote for their
labels with their similarity. A labelled document is no neighbour of its own, so
its label takes no part in its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabguard.llm.shingles import word_hashes
from tabguard.sources.tables import read_table

#: Most labelled documents that the classifier learns from, taken by a hash of their ids.
SAMPLE = 4000
TERMS = 2048
DIRECTIONS = 64
NEIGHBOURS = 15
#: Similarities are raised to this power, so that close neighbours outvote the rest.
SHARPNESS = 8
#: Documents that score lower are poor.
THRESHOLD = 0.3
#: One of so many documents is held out of training, by a checksum of its id.
FOLDS = 5
BLOCK = 1024


def term_counts(texts: list[str]) -> np.ndarray:
    """One row for every whole text: damped counts of hashed three-byte terms, then the share of words that repeat the one before."""
    out = np.zeros((len(texts), TERMS + 1), dtype=np.float32)
    for row, text in zip(out, map(str.encode, texts)):
        data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
        if len(data) > 2:
            terms = ((data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]) * np.uint32(2654435761)
            row[:-1] = np.log1p(np.bincount(terms >> np.uint32(21), minlength=TERMS))
            words = word_hashes(text)
            row[-1] = np.count_nonzero(words[1:] == words[:-1]) / max(1, len(words))
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Terms of unit length in all, so that the last column weighs as much for long texts as for short ones."""
    return np.hstack([_unit(counts[:, :-1] * weights), counts[:, -1:]])


@dataclass
class NeighbourVote:
    """Labelled vectors and the projection that leads to them; about a megabyte in all."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    places: dict[int, list[int]]

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, doc_ids: list[int]) -> NeighbourVote:
        places: dict[int, list[int]] = {}
        for i, doc_id in enumerate(doc_ids):
            places.setdefault(doc_id, []).append(i)
        weights = np.log((1 + len(counts)) / (1 + (counts[:, :-1] > 0).sum(axis=0))).astype(np.float32) + 1
        rows = _weighted(counts, weights)
        _, axes = np.linalg.eigh(rows.T @ rows)
        axes = np.ascontiguousarray(axes[:, ::-1][:, :DIRECTIONS])
        return cls(weights, axes, _unit(rows @ axes), labels.astype(np.float32), places)

    def score(self, texts: list[str], doc_ids: list[int | None]) -> np.ndarray:
        """Between 0 and 1; texts like no labelled one get 0.5."""
        scores = []
        for at in range(0, len(texts), BLOCK):
            found = _unit(_weighted(term_counts(texts[at : at + BLOCK]), self.weights) @ self.axes)
            cosine = np.maximum(found @ self.vectors.T, 0)
            for row, doc_id in zip(cosine, doc_ids[at : at + BLOCK]):
                row[self.places.get(doc_id, [])] = 0
            k = min(NEIGHBOURS, cosine.shape[1])
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.take_along_axis(cosine, near, axis=1).astype(np.float64) ** SHARPNESS
            total = vote.sum(axis=1)
            scores.append(np.where(total > 1e-12, (vote * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), 0.5))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.empty(0)


def held_out(doc_id) -> F.Column:
    """Whether a document is kept out of training. One without an id is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NeighbourVote | None:
    """Learn from at most ``sample`` labelled documents; none without any labels.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor, null ignored).
    """
    usable = labels.where(~held_out("doc_id") & F.col("quality").isNotNull())
    chosen = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "terms": [row.tobytes() for row in term_counts(batch["text"].tolist())]})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").mapInPandas(count, "doc_id long, quality double, terms binary").toPandas()
    if rows.empty:
        return None
    # In one order, so that equally near neighbours are picked alike in every run.
    rows = rows.sort_values(["doc_id", "terms"])
    terms = np.stack([np.frombuffer(t, dtype=np.float32) for t in rows["terms"]])
    return NeighbourVote.fit(terms, rows["quality"].to_numpy(), rows["doc_id"].tolist())


def score_documents(docs: DataFrame, model: NeighbourVote | None, name: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text in the new last column ``name``.

    A null text counts as empty. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            doc_ids = batch.column(batch.schema.get_field_index("doc_id")).to_pylist()
            scores = shared.value.score(texts, doc_ids) if shared.value else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least the threshold, unchanged."""
    name = "quality_score"
    while name in docs.columns:
        name += "_"
    return score_documents(docs, train(docs, labels), name).where(F.col(name) >= THRESHOLD).drop(name)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, root, "labels").select("doc_id", "quality"))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
