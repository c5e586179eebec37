"""Ids and decoded texts equal those of the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from campaignlake.llm import word_blocks, word_encoding

FOLDER = os.environ["TOKENIZER_DIR"]
FILE = os.path.join(FOLDER, "word_bpe_49k.json")

ODD = [
    None, "", "\n\n  \t", " a  B\tc\x0b d e x<|endoftext|>y  z", "<|ENDOFTEXT|> <|startoftext|>", "don't!! we'LL 123 4½ ²",
    "J̌ H̱ T̈ é ́ x", "İSTANBUL ΑΣ ß ﬁ", "a\x1cb \x85 c d e", "日本語 😀👩‍👩‍👧", "word " * 40_000, "x" * 30_000,
    "Thin  the\tthin it's we'LL", "é ́x İIΣ Σ", "X <|ENDOFTEXT|> THE End.", "x <|endoftext|>y <|startoftext|>", "1 22 333.4,5",
    "J\u030c H\u0331 T\u0308 THE",
]


def encoded(spark, rows):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in rows], "doc_id long, text string, ids array<int>")
    return word_encoding.decode_documents(word_encoding.encode_documents(docs, FILE), FILE).collect()


def test_equals_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(word_blocks, "PART_BYTES", 1000)
    monkeypatch.setattr(word_encoding, "JOINED_WORDS", 50)
    draw = random.Random(1)
    letters = "abcdeXYZ  \n'.,!12éÉ́"
    texts = ODD + ["".join(draw.choices(letters, k=draw.randrange(200))) for _ in range(200)] + ["copy of a row"] * 3
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((i % 210, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    rows = encoded(spark, [(i % 210, t) for i, t in enumerate(texts)])
    assert sorted((r.doc_id, r.ids, r.decoded) for r in rows) == sorted(expected)


def test_rows_without_id_and_empty_table(spark):
    assert [r.doc_id for r in encoded(spark, [(None, "one"), (None, None)])] == [None, None]
    assert encoded(spark, []) == []


def test_unknown_ids_are_left_out(spark):
    ids = spark.createDataFrame([([320, 99_999_999, 320],), ([],), (None,)], "ids array<int>")
    tokenizer = Tokenizer.from_file(FILE)
    got = [r.decoded for r in word_encoding.decode_documents(ids, FILE).collect()]
    assert got[0] == tokenizer.decode([320, 320], skip_special_tokens=False)
    assert [g or "" for g in got[1:]] == ["", ""]


def test_other_tokenizers_are_refused(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    with pytest.raises(ValueError):
        word_encoding.encode_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.json"))
