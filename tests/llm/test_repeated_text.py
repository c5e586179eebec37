"""Removed passages against a brute-force search for earlier copies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from campaignlake.llm import repeated_text


def brute_force(rows, length):
    seen: dict[bytes, tuple] = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, text in data:
        for s in range(len(text) - length + 1):
            place = (i, s)
            seen[text[s : s + length]] = min(place, seen.get(text[s : s + length], place))
    out = []
    for i, text in data:
        gone = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if seen[text[s : s + length]] < (i, s):
                gone[s : s + length] = b"\1" * length
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        out.append((i, len(text), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("frequent", [False, True])
def test_equals_brute_force(spark, documents, monkeypatch, frequent):
    if frequent:
        # Treat every repeated anchor as a very frequent one, in several groups.
        monkeypatch.setattr(repeated_text, "GROUP_STRETCHES", 20)
        monkeypatch.setattr(repeated_text, "MANY", -1000)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdé fgh\n", k=n))
    passages = [text(rng.choice([90, 100, 101, 130, 400])) for _ in range(10)]
    rows = [(i, text(rng.randrange(200)) + rng.choice(passages) + text(rng.randrange(60)) + rng.choice(passages)) for i in range(90)]
    rows += [(100, "ab" * 400), (101, "x" * 100), (102, "x" * 99), (103, "x" * 350), (104, None), (105, ""), (106, rows[3][1]), (106, rows[3][1]), (106, rows[5][1])]
    rng.shuffle(rows)
    docs = documents(rows).withColumn("row", F.lit(1)).withColumn("spans", F.lit("x"))
    found = repeated_text.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in found) == brute_force(rows, 100)


def test_empty_table(spark, documents):
    assert repeated_text.remove_repeats(documents([])).collect() == []
