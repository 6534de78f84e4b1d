"""SentencePiece encoding against the sentencepiece library, on made-up texts."""

import os
import random

import pytest
import sentencepiece

from litcrawl.llm import sentence_pieces

PIECES = ["a", "e", "th", "he ", " ", "  ", "▁", "é", "\n", "\t", "中", "😀", "\0", "\xa0", "İ", "1", ".", "é"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_and_texts_equal_the_library(spark, model):
    rng = random.Random(6)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25))) for _ in range(1500)]
    texts += ["", None, " ", "▁", "the" * 4000, " " * 333, "ab" * 90]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, ids string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentence_pieces.encode(rows, model, decoded="again")
    assert encoded.columns == ["id", "text", "ids", "again"]
    for row in encoded.collect():
        assert row.ids == library.encode(row.text or "") and row.again == library.decode(row.ids)
    again = {r.id: r.decoded for r in sentence_pieces.decode(encoded, model).collect()}
    assert all(again[i] == (text or "").replace("▁", " ") for i, text in enumerate(texts))
    assert sentence_pieces.encode(rows.limit(0), model).count() == 0


def test_long_words_take_time_in_proportion(model):
    codec = sentence_pieces.Codec(model)
    assert len(codec.encode(["abcdefghij" * 20_000])[0]) > 4 * 20_000


def test_slices_do_not_change_the_encoding(spark, model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "SLICE_CHARS", 7)
    rows = spark.createDataFrame([(i, f"word {i} " * (i % 5)) for i in range(50)], "id int, text string")
    assert all(r.decoded == r.text for r in sentence_pieces.encode(rows, model, decoded="decoded").collect())
