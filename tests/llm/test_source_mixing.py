"""Mixtures: fitted shares, draws, and rows without categories."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlake.llm import jobs, source_mixing


@pytest.fixture
def shares(spark):
    """Makes a table of targets from a dict."""
    return lambda wanted: spark.createDataFrame([*wanted.items()], "category string, share double")


def test_rake_meets_all_targets_and_equals_plain_fitting(spark, shares):
    tokens = np.random.default_rng(1).integers(1, 100, (4, 3, 2))
    targets = {"a": [0.4, 0.3, 0.2, 0.1], "b": [0.5, 0.25, 0.25], "c": [0.9, 0.1]}
    cells = spark.createDataFrame([(*map(str, at), int(n)) for at, n in np.ndenumerate(tokens)], "a string, b string, c string, n_tokens long")
    found = source_mixing.rake(cells, {c: shares({str(i): s for i, s in enumerate(own)}) for c, own in targets.items()}, tolerance=1e-8).collect()
    fitted = np.zeros(tokens.shape)
    for r in found:
        fitted[int(r.a), int(r.b), int(r.c)] = r.weight * r.n_tokens / tokens.sum()
    plain = tokens / tokens.sum()
    for _ in range(100):
        for axis, own in enumerate(targets.values()):
            others = tuple({0, 1, 2} - {axis})
            plain = plain * (np.array(own) / plain.sum(axis=others)).reshape([-1 if i == axis else 1 for i in range(3)])
    assert fitted == pytest.approx(plain, abs=1e-7)
    for axis, own in enumerate(targets.values()):
        assert fitted.sum(axis=tuple({0, 1, 2} - {axis})) == pytest.approx(own, abs=1e-7)


def test_drawn_tokens_have_the_target_shares(spark, shares):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.array_repeat(F.concat(F.lit("w"), F.col("id") % 7), 20)).alias("text"),
        F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "mid").otherwise("small").alias("source"),
        F.when(F.col("id") % 4 == 0, "de").otherwise("en").alias("lang"),
        F.lit("x").alias("weight"),
    )
    described = source_mixing.describe(docs)
    targets = {"source": {"big": 0.5, "mid": 0.3, "small": 0.2}, "lang": {"de": 0.4, "en": 0.6}}
    weights = source_mixing.rake(source_mixing.combinations(described, [*targets]), {c: shares(s) for c, s in targets.items()})
    drawn = source_mixing.sample(described, weights, [*targets], 0.45)
    total = drawn.agg(F.sum(F.col("n_tokens") * F.col("copies"))).first()[0]
    for column, wanted in targets.items():
        found = {r[column]: r.n / total for r in drawn.groupBy(column).agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n")).collect()}
        assert found == pytest.approx(wanted, abs=0.03)


def drawn_by_source(docs, exponent):
    return source_mixing.mix(docs, {"source": exponent}, jobs.DRAWN).groupBy("source").agg(
        F.sum("n_tokens").alias("n"), F.sum(F.col("n_tokens") * F.col("copies")).alias("drawn"), F.max("weight").alias("weight")
    ).collect()


def test_rare_sources_reach_their_shares_beside_a_large_one(spark):
    source = F.when(F.col("id") % 100 < 36, "large").when(F.col("id") % 100 == 99, "rare").otherwise(F.concat(F.lit("s"), F.col("id") % 9))
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), source.alias("source"), F.lit("en").alias("lang")
    )
    exponent = jobs.MIXTURE["source"]
    found = drawn_by_source(docs, exponent)
    raised = {r.source: r.n**exponent for r in found}
    total, drawn = sum(r.n for r in found), sum(r.drawn for r in found)
    assert drawn == pytest.approx(jobs.DRAWN * total, rel=0.02)
    for r in found:
        share = raised[r.source] / sum(raised.values())
        assert r.weight == pytest.approx(share * total / r.n)
        assert r.drawn / drawn == pytest.approx(share, rel=0.06)
    assert max(r.weight for r in found) > 1 / jobs.DRAWN


def test_each_of_thousands_of_small_sources_gains(spark):
    """500 larger sources hold half of all documents, 4,500 small ones the other half."""
    source = F.when(F.col("id") % 2 == 0, F.concat(F.lit("large"), F.col("id") % 1000)).otherwise(F.concat(F.lit("small"), F.col("id") % 9000))
    docs = spark.range(36_000).select(
        F.col("id").alias("doc_id"), F.lit("one two").alias("text"), source.alias("source"), F.lit("en").alias("lang")
    )
    found = drawn_by_source(docs, 0.9)
    assert len(found) == 5000
    assert all((r.weight > 1) == r.source.startswith("small") for r in found)


def test_topics_follow_the_use_of_words(spark):
    """Two made-up vocabularies, with many copies of one text among them."""
    words = F.when(F.col("id") % 2 == 0, F.lit("sea ship sail wind harbour")).otherwise(F.lit("bread flour oven salt yeast"))
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.concat(words, F.when(F.col("id") > 200, F.concat(F.lit(" x"), F.col("id") % 5)).otherwise("")).alias("text"),
        F.lit("s").alias("source"), F.lit("en").alias("lang"),
    )
    found = source_mixing.describe(docs).groupBy("topic").agg(F.count_distinct(F.col("doc_id") % 2).alias("kinds")).collect()
    assert len(found) > 1 and all(r.topic and r.kinds == 1 for r in found)


def test_missing_categories_repeated_rows_and_empty_tables(spark, documents):
    rows = [(1, "a b c"), (1, "a b c"), (2, None), (3, ""), (None, "d e")]
    docs = documents(rows).withColumn("source", F.when(F.col("doc_id") == 1, "s")).withColumn("lang", F.lit(None).cast("string"))
    found = source_mixing.mix(docs, {"source": 0.5, "lang": 0.5, "topic": 0.5}, 0.5).collect()
    assert len(found) == 5 and all(r.selected is not None and 0 < r.probability <= 1 for r in found)
    assert all(r.copies == 1 for r in found if not r.n_tokens)
    assert source_mixing.mix(documents([]), {"source": 0.5, "lang": 0.5, "topic": 0.5}, 0.5).collect() == []
