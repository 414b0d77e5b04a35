"""Toxicity on made-up words: weights against a plain model, held-out accuracy, and odd rows."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tabguard.llm import toxicity

DOCS, LABELS = "doc_id long, text string, source string", "doc_id long, toxic int"
#: Invented for these tests; "grobl" with any ending makes a text toxic.
WORDS = ["mera", "tolin", "sava", "korum", "pelit", "gora", "grana", "losse", "vintu", "arem"]


def made_up(n: int, seed: int):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words, toxic = [rng.choice(WORDS) for _ in range(rng.randint(20, 60))], i % 4 == 0
        if toxic:
            for at in rng.sample(range(len(words)), 2):
                words[at] = "Grobl" + rng.choice("aeiou") + rng.choice("nrst")
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    return rows, labels


def plain_expressions(text: str) -> list[bytes]:
    found = []
    for word in text.lower().encode().split():
        padded = b"    " + word + b" "
        found += [padded[i : i + 5] for i in range(len(word) + 1)]
    return found


def plain_weights(texts, labels):
    """Logarithm of the probability in toxic over that in ordinary text, for every expression seen."""
    counts = {k: Counter(e for t, own in zip(texts, labels) if own == k for e in plain_expressions(t)) for k in (0, 1)}
    known = set(counts[0]) | set(counts[1])
    level, shared = known, {}
    seen = {}
    for size in (4, 3, 2, 1):
        seen[size] = Counter(e[-size:] for e in level)
        level = set(seen[size])
    shared[1] = {e: n / sum(seen[1].values()) for e, n in seen[1].items()}
    for size in (2, 3, 4):
        total, kinds = Counter(), Counter()
        for e, n in seen[size].items():
            total[e[:-1]] += n
            kinds[e[:-1]] += 1
        shared[size] = {e: (n - 0.75) / total[e[:-1]] + 0.75 * kinds[e[:-1]] / total[e[:-1]] * shared[size - 1][e[1:]] for e, n in seen[size].items()}
    likely = defaultdict(dict)
    for k in (0, 1):
        total, kinds = Counter(), Counter()
        for e, n in counts[k].items():
            total[e[:-1]] += n
            kinds[e[:-1]] += 1
        for e in known:
            all_, rest = total[e[:-1]], 0.75 * kinds[e[:-1]] / total[e[:-1]] if total[e[:-1]] else 1.0
            likely[k][e] = max(counts[k][e] - 0.75, 0) / max(all_, 1) + rest * shared[4][e[1:]]
    return {int.from_bytes(e, "big"): math.log(likely[1][e] / likely[0][e]) for e in known}


def test_weights_of_a_plain_model(spark):
    rows, labels = made_up(60, 1)
    train = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5]
    expected = plain_weights([rows[i][1] for i in train], [labels[i][1] for i in train])
    table = toxicity.train(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    found = {r.key: r.w0 for r in table.where(F.col("key") < toxicity._CONTEXT).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-4, abs_tol=1e-5) for k in expected)


def test_expressions_of_a_text():
    texts = ["Ab  c\n", "", "wörter im Satz", " \t "]
    found, sizes = toxicity.expressions([t.encode() for t in texts])
    assert found.tolist() == [int.from_bytes(e, "big") for t in texts for e in plain_expressions(t)]
    assert sizes.tolist() == [len(plain_expressions(t)) for t in texts]


def test_held_out_accuracy_with_unseen_endings(spark):
    rows, labels = made_up(400, 2)
    found = toxicity.score_documents(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).where("held_out").collect()
    right = [(r.score >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in found]
    assert len(right) > 50 and sum(right) / len(right) >= 0.95


def test_own_label_takes_no_part(spark):
    rows, labels = made_up(80, 3)
    docs = spark.createDataFrame(rows, DOCS)
    own = next(i for i in range(80) if zlib.crc32(str(i).encode()) % 5 == 1)
    excess = lambda labels: toxicity.compare(docs, toxicity.train(docs, spark.createDataFrame(labels, LABELS))).where(F.col("doc_id") == own).first().excess
    assert excess(labels) == excess([(i, 1 - t if i == own else t) for i, t in labels])


def test_pieces_of_the_table_add_up(spark, monkeypatch):
    rows, labels = made_up(60, 4)
    docs = spark.createDataFrame(rows, DOCS)
    table = toxicity.train(docs, spark.createDataFrame(labels, LABELS))
    scores = lambda: {r.doc_id: r.excess for r in toxicity.compare(docs, table).collect()}
    whole = scores()
    monkeypatch.setattr(toxicity, "PIECE", table.count() // 3 + 1)
    assert all(math.isclose(whole[i], x, abs_tol=1e-9) for i, x in scores().items())


def test_odd_rows(spark):
    rows, labels = made_up(60, 5)
    odd = [(100, None, None), (101, "", "a"), (None, "mera groblan", "a"), (102, "mera " * 300_000, "a"), (0, *rows[0][1:])]
    docs, known = spark.createDataFrame(rows + odd, DOCS), spark.createDataFrame([*labels, (100, None), (None, 1), (999, 1)], LABELS)
    found = toxicity.score_documents(docs, known).collect()
    assert len(found) == 65 and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[100] == by_id[101]
    assert [r.held_out for r in found if r.doc_id is None] == [True]


def test_nothing_known_to_be_toxic(spark):
    rows, labels = made_up(10, 6)
    docs = spark.createDataFrame(rows, DOCS)
    for known in ([], [(i, 0) for i, _ in labels], [(999, 1), (998, 0)]):
        assert {r.score for r in toxicity.score_documents(docs, spark.createDataFrame(known, LABELS)).collect()} == {0.0}
    assert toxicity.score_documents(spark.createDataFrame([], DOCS), spark.createDataFrame(labels, LABELS)).count() == 0


def test_table(spark, sf01):
    found = toxicity.score_toxicity(spark, sf01)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.count() == 1000
