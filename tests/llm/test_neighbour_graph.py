"""Neighbour searches against brute force: recall, exact scores, copies and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from campaignlake.llm import jobs, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, node string"


def brute_force(rows, query, k=10):
    near = sorted((float(np.sqrt(((v - query[1]) ** 2).sum())), i) for i, v in rows if i != query[0])
    return near[:k]


def test_recall_and_scores(spark, sf001):
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect() if r.embedding]
    found: dict = {}
    for r in jobs.nearest_vectors(spark, sf001).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    queries = [r for r in rows if r[0] % 100 == 0]
    assert set(found) == {q[0] for q in queries}
    hits = 0
    for query in queries:
        best = brute_force(rows, query)
        hits += len({i for _, i in best} & {i for _, i in found[query[0]]})
        exact = dict((i, d) for d, i in brute_force(rows, query, len(rows)))
        assert all(abs(exact[i] - s) < 1e-12 for s, i in found[query[0]])
    assert hits >= 0.95 * 10 * len(queries)


def test_copies_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    copies = [(i, [1.0, 0.0], "x") for i in range(0, 300, 10)]
    odd = [(400, None, "x"), (500, [], "x"), (600, [0.0, 0.0], "x"), (700, [nan, 1.0], "x"), (800, [inf, 1.0], "x"), (900, [None, 1.0], "x"), (None, [1.0, 0.0], "x")]
    vectors = neighbour_graph.usable(spark.createDataFrame([*copies, (7, [1.0, 1.0], "x"), *odd], SCHEMA))
    found = neighbour_graph.build_graph(vectors).search(vectors.where("vec_id in (7, 100)")).orderBy("query_id", "rank").collect()
    smallest = list(range(0, 100, 10))
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(7, i, 1.0) for i in smallest] + [(100, i, 0.0) for i in smallest]
    two = neighbour_graph.usable(spark.createDataFrame([(1, [1.0], "x"), (2, [3.0], "x")], SCHEMA))
    assert [tuple(r) for r in neighbour_graph.build_graph(two).search(two.where("vec_id = 1")).collect()] == [(1, 1, 2, 2.0)]


def recall(spark, points, queries):
    """Share of the true ten nearest that a search finds."""
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    vectors = neighbour_graph.usable(spark.createDataFrame(rows, SCHEMA)).localCheckpoint()
    found = neighbour_graph.build_graph(vectors).search(vectors.where(F.col("vec_id").isin(queries))).collect()
    true = {q: {i for _, i in brute_force(list(enumerate(points)), (q, points[q]))} for q in queries}
    return sum(r.vec_id in true[r.query_id] for r in found) / (10 * len(queries))


def test_recall_beside_one_very_large_vector(spark):
    points = np.random.default_rng(3).normal(size=(3000, 8)).astype(np.float32).astype(float)
    points[5] *= 1e7
    assert recall(spark, points, list(range(10, 3000, 100))) >= 0.95


def test_recall_among_nearly_equal_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 8))
    points[:1000] = points[0] + 1e-5 * rng.normal(size=(1000, 8))
    assert recall(spark, points.astype(np.float32).astype(float), list(range(10, 1000, 40))) >= 0.95


def test_empty_table(spark):
    none = neighbour_graph.usable(spark.createDataFrame([], SCHEMA))
    assert neighbour_graph.build_graph(none).search(none).collect() == []
