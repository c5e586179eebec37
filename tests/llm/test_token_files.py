"""Token shards: exact round trips, order, and word-wise encoding."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from campaignlake.llm import token_files, word_encoding

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    None, "", " ", "\n\n", "Thin  the\tthin it's we'LL", "é ́x İIΣ Σ", "a\x1cb \x85  c",
    "x <|endoftext|>y <|startoftext|>", "\U0001f600 café 你好 " * 50, "q" * 5000, "1 22 333.4,5",
]


@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=9), min_size=1, max_size=5))
@settings(max_examples=200, deadline=None)
def test_packing_round_trip(documents):
    packed = [token_files.pack(np.array(d, np.uint32)) for d in documents]
    control = np.frombuffer(b"".join(p[0] for p in packed), np.uint8)
    data = np.frombuffer(b"".join(p[1] for p in packed), np.uint8)
    expected = [r for d in documents for r in d + [0] * (-len(d) % 4)]
    assert token_files.unpack(control, data).tolist() == expected


@pytest.mark.parametrize("shard_tokens", [40, 1_000_000])
def test_shards_hold_every_document_in_order(spark, documents, shard_tokens):
    tokenizer = Tokenizer.from_file(FILE)
    rows = [(100 - i, t) for i, t in enumerate(ODD_TEXTS)] + [(95, "again")] * 2 + [(None, "no id")]
    files = token_files.write_token_files(documents(rows), FILE, 2, shard_tokens=shard_tokens)
    expected = {}
    for i, t in rows:
        expected.setdefault(i, []).append([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
    found = files.documents().orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for row in found:
        assert row.start == start and row.n_tokens == len(row.ids)
        expected[row.doc_id].remove(row.ids)
        start += row.n_tokens
    sums = {r.start: r.ids_crc32 for r in files.checksums().collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found}


def test_ids_are_joined_to_each_text_once(spark, documents, monkeypatch, tmp_path):
    joined, folder = word_encoding._joined, str(tmp_path)

    def noted(*args):
        for batch in joined(*args):
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
                f.write(str(batch.num_rows))
            yield batch

    monkeypatch.setattr(word_encoding, "_joined", noted)
    rows = [(i, f"text number {i}") for i in range(100)]
    files = token_files.write_token_files(documents(rows), FILE, 2, shard_tokens=100)
    assert [r.doc_id for r in files.checksums().orderBy("start").collect()] == list(range(100))
    assert sum(int(p.read_text()) for p in tmp_path.iterdir()) == 100


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_of_one_id_fill_several_shards(spark, documents, doc_id):
    rows = [(doc_id, f"text number {i}") for i in range(200)] + [(8, "behind"), (6 if doc_id else None, "before")]
    files = token_files.write_token_files(documents(rows), FILE, 2, shard_tokens=200)
    assert files.shards.count() > 2
    found = files.documents().orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: i or -1)
    tokenizer = Tokenizer.from_file(FILE)
    assert sorted(r.ids for r in found) == sorted([*tokenizer.encode(t, add_special_tokens=False).ids, 2] for _, t in rows)


def test_empty_table(spark, documents):
    assert token_files.write_token_files(documents([]), FILE, 2).checksums().collect() == []
