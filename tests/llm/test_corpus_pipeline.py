"""The whole pipeline on made-up documents: what goes and what stays."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_removes_only_its_own_documents(spark, documents, sf0001, tmp_path):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghiklmnorstu", k=rng.randrange(2, 9)))
    texts = {i: " ".join(word() for _ in range(80)) for i in range(40)}
    texts |= {50: texts[3] + " end", 51: texts[3], 52: None, 53: "12 34", 54: texts[7] + " " + texts[8]}
    item = " ".join(word() for _ in range(20))
    texts[60] = item + " " + texts[9][:100]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents(list(texts.items())).selectExpr("*", "1.5 as Score", "'x' as lang_pred").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = corpus_pipeline.written(kept, "test")
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == set(texts) - {52, 53}
    assert left[1] == left[0] - {50, 51}
    assert left[2] == left[1] - {60}
    assert left[3] <= left[2] and len(left[3]) > 30
    shards = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in shards} == left[3]


def test_empty_documents(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_benchmark_texts_go_even_without_an_id(spark, documents, tmp_path):
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(None, item), (None, "other words"), (1, f"so {item}"), (2, None), (3, "")]).withColumn("dropped", F.lit(1))
    left = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.where("text is not null").collect()) == [(0, "other words"), (3, "")]
    assert left.count() == 3
