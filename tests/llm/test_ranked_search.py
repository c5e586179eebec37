"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from campaignlake.llm import ranked_search


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def every_score(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in held if c)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for name, text in set(queries):
        scores = []
        for i, c in held:
            m = 50 + (50 * sum(c.values()) * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, i))
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, queries, k):
    table = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, score double")
    items = spark.createDataFrame(queries, "item_id string, text string")
    rows = ranked_search.build_index(table).search(items, k=k)
    assert rows.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    draw = random.Random(3)
    words = ["the", "The", "a-b", "É", "x1", "_", "zoo", "q", "rare"] + [f"w{i}" for i in range(30)]
    weights = [30, 20, 5, 5, 5, 5, 3, 2, 1] + [1] * 30
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randrange(40)))) for i in range(300)]
    docs += [(1000 + i, "the same text twice") for i in range(20)] + [(2000, None), (2001, ""), (2002, "--"), (2003, "the " * 5000)]
    queries = [(f"q{i}", " ".join(draw.choices(words, k=8))) for i in range(12)]
    queries += [queries[0], ("none", None), ("empty", "!"), ("unknown", "nowhere"), (None, "the same")]
    assert found(spark, docs, queries, 7) == every_score(docs, queries, 7)


def test_queries_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_BYTES", 10)
    docs, queries = [(1, "one two"), (2, "two three"), (3, "four")], [("a", "two one"), ("b", "three"), ("c", "four two")]
    assert found(spark, docs, queries, 5) == every_score(docs, queries, 5)


def test_empty_tables(spark):
    assert found(spark, [], [("a", "one")], 5) == []
    assert found(spark, [(1, "one")], [], 5) == []
