"""Language predictions: held-out accuracy and texts without a language."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from campaignlake.llm import jobs, language_id


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    right, n, accepted = found.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.avg(F.col("accepted").cast("int"))
    ).first()
    assert n > 250 and right > 0.98 and accepted > 0.98


def test_texts_without_letters_long_texts_and_clashing_columns(spark, documents):
    rng = random.Random(3)
    words = {"xa": ["lorem", "ipsum", "dolor", "amet"], "xb": ["kuka", "mikä", "missä", "talo"]}
    made = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    labelled = documents([(i, made("xa" if i % 2 else "xb", 60)) for i in range(40)]).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 1, "xa").otherwise("xb")
    )
    dictionaries = language_id.fit_dictionaries(labelled)
    assert list(dictionaries) == ["xa", "xb"]
    rows = [(1, None), (2, ""), (3, "123 --"), (3, "½ ²"), (4, made("xa", 50_000)), (5, made("xb", 9).upper()), (5, made("xb", 9)), (None, made("xa", 9))]
    docs = documents(rows).withColumn("accepted", F.lit("x"))
    found = language_id.predict_language(docs, dictionaries, carry=["doc_id"]).collect()
    assert [(r.doc_id, r.lang_pred) for r in found] == [
        (1, "und"), (2, "und"), (3, "und"), (3, "und"), (4, "xa"), (5, "xb"), (5, "xb"), (None, "xa")
    ]
    assert [r.accepted for r in found] == [False] * 4 + [True] * 4
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark, documents):
    empty = documents([])
    assert language_id.fit_dictionaries(empty) == {}
    assert language_id.predict_language(empty, {}, carry=["doc_id"]).collect() == []
    assert language_id.predict_language(documents([(1, "some text")]), {}, carry=["doc_id"]).first().lang_pred == "und"
