"""Approximate nearest neighbours over a graph built by NN-descent.

Every distinct vector is a node that keeps its nearest nodes found so far. The
first lists come from cells of similar vectors, compared within blocks of bounded
size. Then neighbours of neighbours are joined, round by round: all nodes linked
with one hub meet there and learn of each other. Only links found in the last
round bring new pairs, so rounds get cheaper until few links are new. A search
starts at the query's own node and moves along the graph, keeping the nearest
nodes, until no closer one turns up.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS = 24
BLOCK = 1000
HUBS = 250
CELL_ROWS = 500
MOST_CELLS = 1000
SAMPLE_PER_CELL = 20
MOST_ROUNDS = 8
# Rounds end when a smaller share of all links is new.
NEW_LINKS = 0.05
MOST_HOPS = 10
# Larger components are cut to this while the graph is built, so that squares stay finite.
LARGEST = 1e150


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of rows with an id and a vector that is finite throughout and not zero.

    Vectors of floats stay so, all others become doubles.
    """
    floats = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    value = F.col("embedding").cast("array<float>" if floats else "array<double>")
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), value.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def _nearest(rows: DataFrame, by: str, keep: int, *order: Column | str) -> DataFrame:
    """The first ``keep`` rows of each ``by``; tasks drop the others before the shuffle."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= keep).drop("place")


def _points(vectors, rows: int):
    """An Arrow array of ``rows`` vectors as a matrix in double precision."""
    import numpy as np

    return np.clip(vectors.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(float), -LARGEST, LARGEST)


def _cells(batches, centres, cells: int):
    """Add the nearest cells of each vector."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        if batch.num_rows:
            points = _points(batch.column("vector"), batch.num_rows)
            distance = (centres**2).sum(axis=1) - 2 * points @ centres.T
            nearest = np.argsort(distance, axis=1)[:, :cells]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("vector"), pa.array(nearest.tolist(), pa.list_(pa.int64()))],
                names=["node", "vector", "cells"],
            )


def _with_pair_hash(distance, node):
    """``distance`` with its last 16 bits taken from a hash of the two nodes.

    Equal distances then have an order that is the same in every hub and differs
    from node to node, so ties don't all lead to the same few neighbours.
    """
    import numpy as np

    mixed = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
    pair = (mixed[:, :, None] * mixed[:, None]) >> np.uint64(48)
    bits = np.maximum(distance, 1e-300).view(np.uint64)
    return (bits & np.uint64(0xFFFFFFFFFFFF0000) | pair).view(float)


def _closest(block, keep: int):
    """Compare the members of each hub with each other.

    ``block``: (hub, node, vector, fresh, worst). Gives each member up to ``keep``
    others that are nearer than its ``worst`` neighbour so far. Two members
    without a fresh link have met before.
    """
    import numpy as np
    import pyarrow as pa

    hub, node, fresh, worst = (block[c].to_numpy() for c in ("hub", "node", "fresh", "worst"))
    order = np.argsort(hub, kind="stable")
    _, first, size = np.unique(hub[order], return_index=True, return_counts=True)
    place = np.arange(size.max())
    inside = place < size[:, None]
    at = order[first[:, None] + np.where(inside, place, 0)]
    points = _points(block["vector"].combine_chunks(), len(hub))
    # Distances lose the fewest digits when measured from a member of middling size, which is never an outlier.
    length = np.where(inside, np.abs(points).max(axis=1)[at], np.inf)
    middle = np.argsort(length, axis=1)[np.arange(len(size)), (size - 1) // 2]
    points = points[at] - points[at[np.arange(len(size)), middle]][:, None]
    squares = (points**2).sum(axis=2)
    distance = _with_pair_hash(squares[:, :, None] + squares[:, None] - 2 * points @ points.transpose(0, 2, 1), node[at])
    new = inside[:, :, None] & inside[:, None] & (fresh[at][:, :, None] | fresh[at][:, None])
    new &= distance < worst[at][:, :, None]
    new[:, place, place] = False
    distance[~new] = np.inf
    keep = min(keep, len(place))
    near = np.argpartition(distance, keep - 1, axis=2)[:, :, :keep]
    found = np.take_along_axis(distance, near, axis=2)
    h, i, j = np.nonzero(np.isfinite(found))
    return pa.table({"node": node[at[h, i]], "near": node[at[h, near[h, i, j]]], "distance": found[h, i, j]})


def _scores(batches):
    """Euclidean distance between ``asked`` and ``vector``, in double precision."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        if batch.num_rows:
            asked, vector = (
                batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(float)
                for c in ("asked", "vector")
            )
            score = np.sqrt(((asked - vector) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("node"), pa.array(score)], names=["query_id", "node", "score"])


@dataclass
class NeighbourGraph:
    """``nodes``: (node, vector, ids), ``lists``: (node, near)."""

    nodes: DataFrame
    lists: DataFrame

    def search(self, queries: DataFrame, k: int = 10, pool: int = 200) -> DataFrame:
        """The ``k`` nearest vectors of each query (vec_id, vector), a row of the indexed table.

        Returns query_id, rank, vec_id and score, the Euclidean distance in double
        precision. Ties go to the smaller id; the query's own row is no candidate.
        """
        points = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")).distinct()
        points = written(points.join(self.nodes.select("node", F.col("vector").alias("asked")), "asked"), "search")
        asked = points.select("query_id", "asked")
        near = points.select("query_id", "node", F.lit(0.0).alias("score"), F.lit(True).alias("open"))
        for _ in range(MOST_HOPS):
            # Only nodes that joined the pool in the last step still have new neighbours to offer.
            reached = near.where("open").join(self.lists.select("node", "near"), "node").select("query_id", F.col("near").alias("node"))
            fresh = reached.distinct().join(near.select("query_id", "node"), ["query_id", "node"], "left_anti")
            pairs = fresh.join(self.nodes.select("node", "vector"), "node").join(asked, "query_id")
            scored = pairs.mapInArrow(_scores, "query_id long, node long, score double").withColumn("open", F.lit(True))
            near = written(_nearest(near.withColumn("open", F.lit(False)).unionByName(scored), "query_id", pool, "score", "node"), "search")
            if near.where("open").isEmpty():
                break
        found = near.join(self.nodes.select("node", "ids"), "node").select("query_id", "score", F.explode("ids").alias("vec_id"))
        ranked = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return (
            found.where("vec_id != query_id").withColumn("rank", ranked).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )


def _first_cells(nodes: DataFrame, cells: int):
    """Centres of ``cells`` cells, by k-means on a sample of the nodes."""
    import numpy as np

    chosen = nodes.select("vector").orderBy(F.xxhash64("node")).limit(cells * SAMPLE_PER_CELL).collect()
    points = np.clip(np.array([r.vector for r in chosen] or np.empty((0, 1)), float), -LARGEST, LARGEST)
    centres = points[:cells]
    for _ in range(10 if len(points) else 0):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def _compared(members: DataFrame, group: Column, keep: int) -> DataFrame:
    """New (node, near, distance) of members (hub, node, vector, fresh, worst); hubs of one ``group`` share a call."""
    found = members.groupBy(group.alias("group")).applyInArrow(lambda b: _closest(b, keep), "node long, near long, distance double")
    return found.withColumn("fresh", F.lit(True))


def _merged(links: DataFrame, neighbours: int) -> DataFrame:
    """The nearest neighbours of each node; a link that was known before is not fresh."""
    once = links.repartition("node").groupBy("node", "near").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
    return written(_nearest(once, "node", neighbours, "distance", "near"), "lists")


def _members(lists: DataFrame, neighbours: int) -> DataFrame:
    """(hub, node, fresh): each node with its neighbours and as many of those that name it, where any link is fresh."""
    named = lists.select(F.col("near").alias("hub"), "node", "fresh")
    back = _nearest(named, "hub", neighbours, F.desc("fresh"), F.xxhash64("node", "hub"))
    own = lists.select("node").distinct().select(F.col("node").alias("hub"), "node", F.lit(False).alias("fresh"))
    links = lists.select(F.col("node").alias("hub"), F.col("near").alias("node"), "fresh").unionByName(back).unionByName(own)
    once = links.repartition("hub").groupBy("hub", "node").agg(F.max("fresh").alias("fresh"))
    return once.withColumn("news", F.max("fresh").over(Window.partitionBy("hub"))).where("news").drop("news")


def build_graph(vectors: DataFrame, k: int = 10, neighbours: int = NEIGHBOURS) -> NeighbourGraph:
    """Index ``vectors`` (vec_id, vector as from ``usable``) for searches of up to ``k`` neighbours.

    Equal vectors share a node, which keeps its ``k + 1`` smallest ids: no search
    can return more of them. Cell centres are fitted to a sample of at most
    ``MOST_CELLS * SAMPLE_PER_CELL`` vectors; every vector is indexed. The graph is
    built on squared distances in double precision. All vectors need the same length.
    """
    copies = _nearest(vectors.distinct(), "vector", k + 1, "vec_id")
    nodes = written(
        copies.groupBy("vector").agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("ids")), "nodes"
    )
    total = nodes.count()
    centres = _first_cells(nodes, min(MOST_CELLS, total // CELL_ROWS + 1))
    points = nodes.select("node", "vector")
    kind = points.schema["vector"].dataType.simpleString()
    celled = written(points.mapInArrow(lambda it: _cells(it, centres, 3), f"node long, vector {kind}, cells array<long>"), "cells")
    placed = celled.select("node", "vector", F.explode("cells").alias("cell"))
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("node", "cell"), "parts")
    blocks = placed.join(F.broadcast(parts), "cell").select(
        F.xxhash64("cell", part).alias("hub"), "node", "vector", F.lit(True).alias("fresh"), F.lit(float("inf")).alias("worst")
    )
    lists = _merged(_compared(blocks, F.col("hub"), neighbours), neighbours)
    for _ in range(MOST_ROUNDS):
        full = F.when(F.count("*") >= neighbours, F.max("distance")).otherwise(float("inf"))
        known = points.join(lists.groupBy("node").agg(full.alias("worst")), "node")
        members = _members(lists, neighbours).join(known, "node").select("hub", "node", "vector", "fresh", "worst")
        found = _compared(members, F.pmod(F.xxhash64("hub"), F.lit(total // HUBS + 1)), 5)
        lists = _merged(lists.withColumn("fresh", F.lit(False)).unionByName(found), neighbours)
        if lists.where("fresh").count() <= NEW_LINKS * neighbours * total:
            break
    return NeighbourGraph(nodes, lists.select("node", "near"))
