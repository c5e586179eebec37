"""Near-duplicate documents: Jaccard similarity of word n-gram sets.

The join runs in three steps.

1. Every text becomes its set of hashed word n-grams. Equal sets form one
   class, so any number of exact copies counts as a single member from here on.
2. Classes that could be similar enough are brought together. Each class has
   min-hash band keys; classes sharing a key belong to one family. The number of
   bands follows from the threshold: a pair exactly at it is missed with a
   probability below ``MISS``.
3. Families are searched for links in blocks of bounded size. Each block is an
   inverted index from n-gram to members, and a T-occurrence search finds the
   members that share at least T n-grams with a query: the query's short lists
   are merged and counted, its long lists are only probed by binary search, and
   a member is given up as soon as it can no longer reach T. Pairs that are
   already connected need no search, because only connections are returned.

A family larger than a block is searched as pairs of blocks, each pair its own
task, so no task ever holds a whole family.
"""

from __future__ import annotations

import math
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bitmaps import bitmap_of, lookup, slot
from ..operators.components import components
from ..session import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISS = 1e-7
BLOCK = 1000
_MIX = 0x9E3779B97F4A7C15


def ngram_hashes(text: str | None, width: int):
    """Sorted distinct 64-bit hashes of the text's word n-grams.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text of fewer than ``width`` words has its whole word
    sequence as one n-gram; a text without words, or null, has none.
    """
    import numpy as np
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    grams = np.full(count, width, np.uint64)
    for i in range(width):
        grams = (grams ^ hashes[i : i + count]) * np.uint64(_MIX)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def band_shape(threshold: float) -> tuple[int, int]:
    """(rows per band, bands) that miss a pair at ``threshold`` with a probability below MISS."""
    rows = max(1, round(math.log(0.35) / math.log(threshold))) if threshold < 1 else 8
    rows = min(rows, 8)
    hit = threshold**rows
    return rows, 1 if hit >= 1 else math.ceil(math.log(MISS) / math.log1p(-hit))


def _band_keys(grams, factors, rows: int):
    """One key per band: the minima of ``rows`` permutations of the hashes, combined."""
    import numpy as np

    small = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(small), 1024):
        lowest = np.minimum(lowest, (small[start : start + 1024, None] * factors).min(axis=0))
    keys = np.arange(len(factors) // rows, dtype=np.uint64)
    for column in lowest.reshape(-1, rows).T:
        keys = (keys ^ column) * np.uint64(_MIX)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _set_id(grams) -> int | None:
    """A 64-bit name for the set, equal for equal sets; null for the empty set."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None


def _signatures(batches, width: int, threshold: float):
    import numpy as np
    import pyarrow as pa

    rows, bands = band_shape(threshold)
    factors = np.random.default_rng(7).integers(0, 1 << 31, rows * bands, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in batches:
        sizes, set_ids, keys = [], [], []
        for text in batch.column("text"):
            grams = ngram_hashes(text.as_py(), width)
            sizes.append(len(grams))
            set_ids.append(_set_id(grams))
            keys.append(_band_keys(grams, factors, rows) if len(grams) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            names=["id", "n_ngrams", "set_id", "bands"],
        )


def _sets(batches, width: int, bitmap):
    """(set_id, grams) of the texts whose ``slot`` is set in the bitmap."""
    import pyarrow as pa

    for batch in batches:
        chosen = pa.array(lookup(bitmap, batch.column("slot").to_numpy()))
        grams = [ngram_hashes(t.as_py(), width) for t in batch.column("text").filter(chosen)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(_set_id, grams), pa.int64()), pa.array([g.tobytes() for g in grams], pa.binary())],
            names=["set_id", "grams"],
        )


class BlockIndex:
    """Inverted lists from n-gram to the members of one block."""

    def __init__(self, sets):
        import numpy as np

        self.sizes = np.array([len(s) for s in sets])
        grams = np.concatenate(sets)
        members = np.repeat(np.arange(len(sets)), self.sizes)
        self.grams, ranks = np.unique(grams, return_inverse=True)
        # One sorted array holds every list: list number times members, plus member.
        self.postings = np.sort(ranks * len(sets) + members)
        self.starts = np.searchsorted(self.postings, np.arange(len(self.grams) + 1) * len(sets))

    def search(self, grams, threshold: float, skip):
        """Members whose Jaccard similarity to ``grams`` is at least ``threshold``.

        ``skip`` marks members that need not be found.
        """
        import numpy as np

        percent = round(threshold * 10_000)
        count = len(self.sizes)
        lists = np.searchsorted(self.grams, grams)
        lists = lists[self.grams[np.minimum(lists, len(self.grams) - 1)] == grams]
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        # The least overlap any similar member can have with this query.
        least = -(-percent * len(grams) // 10_000)
        short = len(lists) - least + 1
        if short <= 0:
            return np.empty(0, np.int64)
        merged = np.concatenate([self.postings[self.starts[i] : self.starts[i + 1]] - i * count for i in lists[:short]])
        overlap = np.bincount(merged, minlength=count)
        # 10000 * overlap >= percent * union, solved for the overlap with each member.
        needed = -(-percent * (len(grams) + self.sizes) // (10_000 + percent))
        found = np.flatnonzero((overlap > 0) & ~skip & (needed <= np.minimum(len(grams), self.sizes)))
        overlap = overlap[found]
        for start in range(short, len(lists), 32):
            probes = lists[start : start + 32]
            open_ = overlap + (len(lists) - start) >= needed[found]
            found, overlap = found[open_], overlap[open_]
            if not len(found):
                return found
            wanted = probes[:, None] * count + found
            at = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            overlap = overlap + (self.postings[at] == wanted).sum(axis=0)
        return found[overlap >= needed[found]]


def _links_in_block(block, threshold: float):
    """Links that connect all similar members of one pair of blocks."""
    import numpy as np
    import pandas as pd

    ids = block["set_id"].to_numpy()
    left = block["side"].to_numpy() <= 0
    right = block["side"].to_numpy() >= 0
    sets = [np.frombuffer(g, np.uint64) for g in block["grams"]]
    indexed = np.flatnonzero(left)
    links = []
    if len(indexed) and right.any():
        index = BlockIndex([sets[i] for i in indexed])
        label = np.arange(len(ids))
        for query in np.flatnonzero(right):
            for other in indexed[index.search(sets[query], threshold, label[indexed] == label[query])]:
                if label[other] != label[query]:
                    links.append((ids[query], ids[other]))
                    label[label == label[other]] = label[query]
    return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])


def _family_links(docs: DataFrame, families: DataFrame, width: int, threshold: float, block: int) -> DataFrame:
    """Links between the classes of each family; ``families``: (id, set_id, family)."""
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = families.join(sizes, "family").select(
        "set_id", "blocks",
        F.when(F.col("blocks") == 1, 0).otherwise(F.col("family")).alias("family"),
        F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("own"),
        F.col("family").alias("spread"),
    )
    bitmap = bitmap_of(families.select(slot("id").alias("slot")))
    sets = docs.select("text", slot("id").alias("slot")).mapInArrow(
        lambda it: _sets(it, width, bitmap), "set_id long, grams binary"
    )
    sets = written(sets.join(placed, "set_id").dropDuplicates(["set_id"]), "ngram-sets")
    # Small families share blocks; there are as many as their members fill.
    shared = max(1, sets.where("blocks = 1").count() // block)
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "set_id", "grams", "family",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("spread"), F.lit(shared)).cast("int"))
        .otherwise(F.least("own", "other")).alias("first"),
        F.when(F.col("blocks") == 1, 0).otherwise(F.greatest("own", "other")).alias("second"),
        F.when(F.col("blocks") == 1, 0).otherwise(F.signum(F.col("own") - F.col("other"))).cast("int").alias("side"),
    )
    return pairs.groupBy("family", "first", "second").applyInPandas(
        lambda block: _links_in_block(block, threshold), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    block: int = BLOCK,
) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: the id, ``n_ngrams`` (size of its set) and
    ``component_id``, the smallest id that can be reached over links, its own
    included. Texts that are null or have no words link with nothing and keep
    their own id. Rows that repeat an id are separate members. Rows with a null
    id take part, but never name a group that has another id. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = written(
        docs.mapInArrow(
            lambda it: _signatures(it, width, threshold), "id long, n_ngrams long, set_id long, bands array<long>"
        ),
        "ngram-signatures",
    )
    classes = signed.where("set_id is not null").groupBy("set_id", "bands").agg(F.min("id").alias("id"))
    keyed = classes.select("set_id", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub != last")
    related = keyed.join(hubs, "band").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    families = components(related).withColumnsRenamed({"node": "set_id", "component": "family"})
    members = written(classes.select("id", "set_id").join(families, "set_id").select("id", "set_id", "family"), "families")
    joined = components(_family_links(docs, members, width, threshold, block))
    labelled = signed.select("id", "n_ngrams", "set_id").join(
        joined.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), "n_ngrams", F.coalesce("component_id", "id").alias("component_id")
    )


def one_per_group(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without near copies: of each group only the document with the
    smallest ``doc_id`` stays. Rows repeating that id stay together; documents
    without words all stay. The columns are those of ``docs``."""
    groups = near_duplicates(docs, width=width, threshold=threshold)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
