"""Benchmark windows in documents against a brute-force word comparison."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from campaignlake.llm.decontaminate import find_contamination


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, window):
    own, hit, names = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i : i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    names.update([] if item is None else [str(item)])
    digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(own), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(own)


@pytest.mark.parametrize("pass_bytes", [4_000_000, 200])
def test_hits_equal_brute_force(spark, documents, pass_bytes):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["ab", "Bé", "c3", "the", "of", "wordy", "xyzzy", "längst"]) for _ in range(n))
    items = [(i, text(rng.choice([13, 20, 40]))) for i in range(8)] + [(20, "of the"), (21, "Xyzzy!"), (3, text(15)), (22, "--"), (23, None), (None, "längst ab the")]
    rows = []
    for i in range(60):
        passage = words(rng.choice(items[:8])[1])
        cut = rng.randrange(len(passage))
        parts = [text(rng.randrange(40)), "; ".join(passage[cut:] + passage[: rng.randrange(20)]), text(rng.randrange(200))]
        rows.append((i, "\n".join(parts)))
    rows += [(90, None), (91, ""), (92, "?!"), (92, "xyzzy " * 3000)]
    docs = documents(rows).withColumn("items", F.lit(1)).withColumn("starts", F.lit("x"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, benchmark, pass_bytes=pass_bytes).drop("items").collect()
    expected = [(i, *brute_force(t, items, 13)) for i, t in rows]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_tables(spark, documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents([]), empty).collect() == []
    assert find_contamination(documents([(1, "some words")]), empty).first().n_hit == 0
