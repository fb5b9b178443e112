"""Ids and texts of the piece encoder against the sentencepiece library; all texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from tabletree.llm import pieces

ODD = [
    None, "", " ", "   ", "a", " a", "a ", "  two   blanks ", "tab\tand\nline\r\n\r\n  end", "▁", "a▁b ▁ c", "▁▁a", "\0", "x\0y",
    "<s> </s> <unk> <0x41>", "éèêç ñ ß Ω 中文字 😀😀 \U00020000", "é", "　wide\xa0fixed line", "aaaaaaaaaaaaaaaaaaaaaaa", "3.14159 1,000",
    "word" * 3000, "x " * 5000, "=" * 2000 + " " * 3000 + "=",
]


@pytest.fixture(scope="module")
def model():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def library(model):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=pieces.read_model(model))


def test_ids_and_texts_equal_those_of_the_library(spark, model, library):
    # ``ids`` and ``decoded`` clash with names that the encoder uses itself.
    rows = [(i, t, "x", 1) for i, t in enumerate([*ODD, ODD[7]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded int").repartition(3)
    found = {r.doc_id: r for r in pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids, text
        assert found[i].decoded == library.decode(ids), text
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


def test_random_texts(model, library):
    table, draw = pieces.piece_table(pieces.read_model(model)), random.Random(8)
    texts = ["".join(draw.choices("aeinrsth  ▁'é.\n7中", k=draw.randint(1, 60))) for _ in range(5000)]
    expected = library.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in table.encode_all(texts)] == expected
    assert [table.segment("▁" + t.replace(" ", "▁")) for t in texts] == expected


def test_a_full_table_starts_anew(monkeypatch, model, library):
    monkeypatch.setattr(pieces, "REMEMBERED", 2)
    table = pieces.PieceTable(pieces.read_model(model))
    for text in ["one two three four", "five two", "one two three"]:
        assert np.frombuffer(table.encode_all([text])[0], "<u4").tolist() == library.encode(text)


def test_a_cut_character_is_no_crash(model):
    table = pieces.piece_table(pieces.read_model(model))
    assert table.decode(table.encode_all(["é😀"])[0][:-4]).startswith("é")
