"""Ids equal those of the SentencePiece library, and decode to the text again."""

from __future__ import annotations

import os

import numpy as np
import sentencepiece

from tabguard.llm import piece_transducer as pieces
from tabguard.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check(texts, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    found = {r.doc_id: r for r in rows}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        assert found[i].ids == library.encode(text or ""), repr(text)[:200]
        assert found[i].decoded == (text or "") and found[i].n_ids == len(found[i].ids)


def test_documents(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text")
    check({r.doc_id: r.text for r in docs.collect()}, pieces.encode_and_decode(docs, PATH).collect())


def test_odd_texts(spark):
    texts = [None, "", " ", "  a", "a  b   c ", "\n\n x\t\ty\r\n", "\0\x01", "\U0001f600\U0001f680 é é", "日本語のテキスト 梦想", "<s> </s> <unk> <0x41>", "x" * 5000, " " * 50, "don't stop, 1234.56!", "ſ ﬁ Ⅳ   ​"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    check(dict(enumerate(texts)), pieces.encode_and_decode(df, PATH).collect())


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted(str((r.doc_id, r.decoded)) for r in pieces.encode_and_decode(df, PATH).collect()) == ["(1, 'a b')", "(1, 'a b')", "(None, 'c')"]
    assert pieces.encode_and_decode(df.limit(0), PATH).count() == 0


def test_a_path_is_the_result_of_merging():
    transducer = pieces.PieceTransducer(open(PATH, "rb").read())
    for word in ("▁unbelievable", "▁eauouan", "abababab", "▁thethethe"):
        ids = np.frombuffer(transducer.encode([word.replace("▁", "")])[0], dtype=np.uint32)
        assert [transducer.pieces[i] for i in ids] == transducer._merged("▁" + word.replace("▁", ""))
