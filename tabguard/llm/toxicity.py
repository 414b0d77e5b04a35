"""Toxicity scores from two language models, one of toxic and one of ordinary text.

Both are Kneser-Ney models of the next byte of a word, given the four before it.
A document counts as toxic when its text is, byte for byte, more likely under the
toxic model than usual. Models of bytes know the stem of an expression whose
endings they never saw. What a class has rarely or never shown is smoothed by
continuation counts that both classes share, so that a gap in the fewer toxic
texts says nothing by itself.

Counts cover every labelled document that is not held out. A labelled document is
scored by models that were counted without its own fold, so no label takes part
in the score of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabguard.llm.storage import lookup, saved
from tabguard.sources.tables import read_table

#: Bytes of an expression: one that is predicted and those before it.
ORDER = 5
DISCOUNT = 0.75
THRESHOLD = 0.5
#: The remainder of a document's id; those of fold 0 are held out.
FOLDS = 5
#: Expressions whose weights one task holds at a time, at about 80 bytes each.
PIECE = 1_000_000
#: Bytes of text whose expressions are worked out at once.
CHUNK = 1 << 20
#: A toxic document that is let through weighs as much as so many ordinary ones that are not.
MISSED = 2
#: Width of the classes in which training scores are counted.
STEP = 0.0005

_CONTEXT = 1 << (8 * ORDER)
_WEIGHTS = [f"w{fold}" for fold in range(FOLDS)]
#: A-Z to a-z and white space to a space.
_PLAIN = np.arange(256, dtype=np.uint64)
_PLAIN[65:91] += np.uint64(32)
_PLAIN[9:14] = 32


def fold_of(doc_id: str) -> F.Column:
    """The fold of a document by a checksum of its id; without an id it is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def expressions(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The expression at every byte of the ``texts`` and the number of them in each text.

    An expression does not reach beyond the start of its word; spaces stand for
    what is missing. The space after a word ends it, further ones are skipped.
    """
    data = _PLAIN[np.frombuffer(b" " + b"".join(t + b" " for t in texts), dtype=np.uint8)]
    before, data = data[:-1] == 32, data[1:]
    places = np.arange(len(data))
    inside = places - np.maximum.accumulate(np.where(before, places, 0))
    found = data.copy()
    for k in range(1, ORDER):
        earlier = np.full(len(data), 32, dtype=np.uint64)
        earlier[k:] = np.where(inside[k:] >= k, data[:-k], np.uint64(32))
        found |= earlier << np.uint64(8 * k)
    kept = ~(before & (data == 32))
    edges = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return found[kept].astype(np.int64), np.diff(np.concatenate([[0], np.cumsum(kept)])[edges])


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[bytes]]]:
    """The texts of a batch, some at a time; a longer one than a chunk comes alone and whole."""
    texts, at, size = batch.column(batch.schema.get_field_index("text")).to_pylist(), 0, 0
    for i, text in enumerate(texts):
        if i > at and size + len(text) > CHUNK:
            yield slice(at, i), texts[at:i]
            at, size = i, 0
        size += len(text)
    if texts:
        yield slice(at, len(texts)), texts[at:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each expression occurs, by fold and label."""
    groups = 2 * FOLDS
    for batch in batches:
        group = 2 * batch.column(1).to_numpy() + batch.column(2).to_numpy()
        for rows, texts in _chunks(batch):
            found, sizes = expressions(texts)
            keys, n = np.unique(found * groups + np.repeat(group[rows], sizes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys // groups), pa.array((keys % groups).astype(np.int32)), pa.array(n)], ["expression", "group", "n"])


def _shared(known: DataFrame) -> DataFrame:
    """``expression`` (one byte shorter) and ``shared``: its last byte's probability after those before, by continuation counts.

    An expression counts once for every different byte seen before it.
    """
    levels = [known.select("expression")]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("expression").bitwiseAND(F.lit((1 << (8 * size)) - 1))
        levels.append(saved(levels[-1].groupBy(shorter.alias("expression")).agg(F.count("*").alias("seen")), "continuations"))
    found = levels[-1].select("expression", (F.col("seen") / F.sum("seen").over(Window.partitionBy())).alias("shared"))
    for size, level in zip(range(2, ORDER), reversed(levels[1:-1])):
        after = Window.partitionBy(F.shiftright("expression", 8))
        own = level.select("expression", "seen", F.sum("seen").over(after).alias("all"), F.count("*").over(after).alias("kinds"))
        own = own.withColumn("shorter", F.col("expression").bitwiseAND(F.lit((1 << (8 * (size - 1))) - 1)))
        known_part, rest = F.greatest(F.col("seen") - DISCOUNT, F.lit(0.0)) / F.col("all"), DISCOUNT * F.col("kinds") / F.col("all")
        joined = own.join(found.select(F.col("expression").alias("shorter"), "shared"), "shorter")
        found = joined.select("expression", (known_part + rest * F.col("shared")).alias("shared"))
    return found


def train(docs: DataFrame, labels: DataFrame) -> DataFrame | None:
    """What each expression adds to a text's score: ``key`` and one weight for each fold that is left out.

    The weight is the logarithm of its probability in toxic over that in
    ordinary text. A key above all expressions stands for its first bytes,
    followed by one that was never seen there. ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1, null ignored). Nothing without documents of both labels.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    usable = usable.withColumn("fold", fold_of("doc_id")).where("fold > 0").join(docs.select("doc_id"), "doc_id", "left_semi")
    usable = saved(usable, "toxic_labels")
    if usable.agg(F.count_distinct("toxic")).first()[0] < 2:
        return None
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(lookup(usable), "doc_id")
    counted = texts.select("text", "fold", "toxic").mapInArrow(_count, "expression long, group int, n long")
    # Fold 0 holds no labelled document, so leaving it out leaves nothing out.
    sums = [F.sum(F.when((F.col("group") % 2 == toxic) & (F.floor(F.col("group") / 2) != fold), F.col("n")).otherwise(0)).alias(f"n{toxic}{fold}") for toxic in (0, 1) for fold in range(FOLDS)]
    known = saved(counted.groupBy("expression").agg(*sums), "expressions")

    # At most 256 expressions have the same first bytes.
    start = Window.partitionBy("start")
    rows = known.withColumn("start", F.shiftright("expression", 8))
    pairs = [f"{toxic}{fold}" for toxic in (0, 1) for fold in range(FOLDS)]
    rows = rows.select(
        "*",
        *[F.sum(f"n{p}").over(start).alias(f"all{p}") for p in pairs],
        *[F.count_if(F.col(f"n{p}") > 0).over(start).alias(f"kinds{p}") for p in pairs],
        F.row_number().over(start.orderBy("expression")).alias("place"),
    )
    rest = {p: F.when(F.col(f"all{p}") > 0, DISCOUNT * F.col(f"kinds{p}") / F.col(f"all{p}")).otherwise(1.0) for p in pairs}
    shorter = F.col("expression").bitwiseAND(F.lit((1 << (8 * (ORDER - 1))) - 1))
    rows = rows.withColumn("shorter", shorter).join(_shared(known).select(F.col("expression").alias("shorter"), "shared"), "shorter")
    likely = {p: F.greatest(F.col(f"n{p}") - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"all{p}"), F.lit(1)) + rest[p] * F.col("shared") for p in pairs}

    def weights(of: dict[str, F.Column]) -> list[F.Column]:
        return [F.log(of[f"1{fold}"] / of[f"0{fold}"]).cast("float").alias(name) for fold, name in enumerate(_WEIGHTS)]

    seen = rows.select("start", F.col("expression").alias("key"), *weights(likely))
    unseen = rows.where("place = 1").select("start", (F.col("start") + _CONTEXT).alias("key"), *weights(rest))
    return saved(seen.unionByName(unseen), "expression_weights")


def _add(rows: DataFrame, piece: DataFrame) -> DataFrame:
    """``rows`` with the weights of one piece of the table added to their ``total``."""
    table = piece.select("key", *_WEIGHTS).toArrow()
    held = rows.sparkSession.sparkContext.broadcast((table.column(0).to_numpy(), np.stack([table.column(i + 1).to_numpy() for i in range(FOLDS)], axis=1)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights = held.value
        # The last row is for expressions of other pieces and for what no document has shown.
        keys, weights = pd.Index(keys), np.vstack([weights, np.zeros((1, FOLDS), dtype=np.float32)])
        names = ["doc_id", "fold", "text", "total", "size"]
        for batch in batches:
            fold, total, size = batch.column(1).to_numpy(), batch.column(3).to_numpy().copy(), np.zeros(len(batch), dtype=np.int64)
            for part, texts in _chunks(batch):
                found, size[part] = expressions(texts)
                at = keys.get_indexer(found)
                missing = np.flatnonzero(at < 0)
                at[missing] = keys.get_indexer((found[missing] >> 8) + _CONTEXT)
                sums = np.concatenate([[0.0], np.cumsum(weights[at, np.repeat(fold[part], size[part])], dtype=np.float64)])
                total[part] += np.diff(sums[np.cumsum([0, *size[part]])])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(total), pa.array(size)], names)

    return rows.select("doc_id", "fold", "text", "total", "size").mapInArrow(add, rows.schema)


def compare(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``doc_id``, ``fold`` and ``excess``: how much likelier a byte of the text is under the toxic model, as a mean logarithm.

    The table of weights is handed out in pieces of bounded size, which the
    texts pass one after the other.
    """
    pieces = -(-weights.count() // PIECE)
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col("doc_id").cast("long"), fold_of("doc_id").alias("fold"), text, F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("size"))
    parts = [weights.where(F.pmod(F.xxhash64("start"), F.lit(pieces)) == k) for k in range(pieces)]
    return reduce(_add, parts, rows).select("doc_id", "fold", (F.col("total") / F.greatest("size", F.lit(1))).alias("excess"))


def calibrate(scored: DataFrame, labels: DataFrame) -> tuple[float, float]:
    """Slope and middle of the logistic curve from ``excess`` to a score.

    The middle is where the labelled documents on the wrong side weigh least,
    and the mean toxic one scores 0.9.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = scored.where("fold > 0").join(lookup(saved(known, "calibration_labels")), "doc_id").groupBy(F.round(F.col("excess") / STEP).alias("at"))
    classes = found.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("plain")).orderBy("at").toPandas()
    at, toxic, plain = (classes[c].to_numpy(dtype=float) for c in ("at", "toxic", "plain"))
    toxic *= MISSED
    # Errors of a cut before the first class, and after each.
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + plain.sum() - np.concatenate([[0], np.cumsum(plain)])
    edges = np.concatenate([[at[0] - 1], at, [at[-1] + 1]])
    best = int(wrong.argmin())
    middle = STEP * (edges[best] + edges[best + 1]) / 2
    mean = STEP * (at * toxic).sum() / max(toxic.sum(), 1)
    return float(np.log(9) / max(mean - middle, STEP)), float(middle)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1) for every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty, and an empty one is as likely in both models.
    Repeated rows are scored each. Without labelled documents of both kinds
    every score is 0, as nothing is known to be toxic.
    """
    weights = train(docs, labels)
    if weights is None:
        return docs.select(F.col("doc_id").cast("long"), (fold_of("doc_id") == 0).alias("held_out"), F.lit(0.0).alias("score"))
    scored = saved(compare(docs, weights), "toxic_excess")
    slope, middle = calibrate(scored, labels)
    return scored.select("doc_id", (F.col("fold") == 0).alias("held_out"), (1 / (1 + F.exp((middle - F.col("excess")) * slope))).alias("score"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, root, "labels").select("doc_id", "toxic"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
