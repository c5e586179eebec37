"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from campaignlake.llm.ngram_join import near_duplicates, one_per_group


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), lowest[group[i]]) for i in range(len(rows)))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("width,percent,block", [(3, 90, 1000), (3, 90, 16), (5, 80, 16)])
def test_groups_equal_brute_force(spark, documents, width, percent, block):
    rng = random.Random(width)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 12, 40, 150]))] for _ in range(12)]
    texts = [edited(rng, b, rng.randrange(0, 5)) for b in base for _ in range(12)]
    texts += [" ".join(base[0]).upper()] * 5 + [None, "", "  \n", "one", "ONE", "one two", "É é", "one two"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = near_duplicates(documents(rows), width=width, threshold=percent / 100, block=block)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, width, percent)


def test_rows_that_repeat_an_id_and_clashing_columns(spark, documents):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(5, long), (5, "quite another text of some words"), (7, long + " end"), (None, long), (9, None)]
    docs = documents(rows).withColumn("id", F.lit("x")).withColumn("set_id", F.lit(1)).withColumn("family", F.lit(None))
    found = sorted(map(tuple, near_duplicates(docs).select("doc_id", "component_id").collect()), key=str)
    assert found == [(5, 5), (5, 5), (7, 5), (9, 9), (None, 5)]
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 5, 5, 9]


def test_empty_table(spark, documents):
    assert near_duplicates(documents([])).collect() == []
