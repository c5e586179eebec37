"""Passages that stand earlier in the corpus, found byte by byte.

Every string of ``length`` bytes that has an earlier copy is removed. The texts
can't be compared as a whole, so each string is sent to where its copies are:

1. Each string has an anchor: of the short strings inside it, the one with the
   lowest hash. Copies have the same anchor, and neighbouring strings mostly
   share it, so a text has one anchor for about forty strings.
2. Anchors that occur once are ruled out by a bitmap of the others.
3. The stretches of text around repeated anchors are grouped by anchor, and all
   strings in them are compared by their hash. The first copy stays.
4. A very frequent anchor is spread over many groups. What is first in each of
   them is compared once more among the groups.

Hashes have 64 bits: of 10**12 compared strings, one has a false copy with a
probability of about 10**-7.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bitmaps import SLOTS, bitmap_of, lookup
from ..session import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR = 24
GROUP_STRETCHES = 20_000
# An anchor is very frequent from this many occurrences on, and ten more per group it is spread over.
MANY = 1000
_BASE = 0x9E3779B97F4A7C15


class Hashes:
    """Hashes of all strings of one length in a text, from sums over its start."""

    def __init__(self):
        import numpy as np

        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        import numpy as np

        def longer(known, base):
            while len(known) < size:
                known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
            return known

        self.powers = longer(self.powers, _BASE)
        self.inverse = longer(self.inverse, pow(_BASE, -1, 1 << 64))

    def of(self, data, length: int):
        """``data``: bytes as an array of at least ``length``."""
        import numpy as np

        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        found = (sums[length:] - sums[:-length]) * self.inverse[: len(data) - length + 1]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(32)


def anchored(data, length: int, hashes: Hashes):
    """Runs of strings with the same anchor: (first string, number of strings, hash of the anchor)."""
    import numpy as np

    small = hashes.of(data, ANCHOR)
    lowest = (small & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(small), dtype=np.uint64)
    span, width = 1, length - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    return first, np.diff(first, append=len(place)), small[place[first]]


def _texts(batch):
    import numpy as np

    for text in batch.column("text"):
        yield np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)


def _anchors(batches, length: int):
    import numpy as np
    import pyarrow as pa

    hashes = Hashes()
    for batch in batches:
        found = [anchored(t, length, hashes)[2] for t in _texts(batch) if len(t) >= length]
        anchors, counts = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], names=["anchor", "n"])


def _stretches(batches, length: int, repeated, frequent, groups: int, spread: int):
    """Text around repeated anchors: (group, shared, row, doc_id, start, stretch)."""
    import numpy as np
    import pyarrow as pa

    hashes = Hashes()
    for batch in batches:
        columns: list[list] = [[], [], [], [], [], []]
        for text, row, doc_id in zip(_texts(batch), batch.column("row").to_pylist(), batch.column("doc_id").to_pylist()):
            if len(text) < length:
                continue
            first, count, anchor = anchored(text, length, hashes)
            slots = (anchor % np.uint64(SLOTS)).astype(np.int64)
            chosen = np.flatnonzero(lookup(repeated, slots))
            shared = lookup(frequent, slots[chosen])
            # One text can repeat an anchor very often, so its place counts as well.
            salt = np.where(shared, (row % spread + first[chosen]) % spread, 0).astype(np.uint64) * np.uint64(_BASE)
            data = text.tobytes()
            columns[0] += (((anchor[chosen] ^ salt) >> np.uint64(20)) % np.uint64(groups)).tolist()
            columns[1] += shared.tolist()
            columns[2] += [row] * len(chosen)
            columns[3] += [doc_id] * len(chosen)
            columns[4] += first[chosen].tolist()
            columns[5] += [data[s : s + n + length - 1] for s, n in zip(first[chosen].tolist(), count[chosen].tolist())]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["group", "shared", "row", "doc_id", "start", "stretch"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _copies(block, length: int):
    """Spans of all strings with an earlier copy in the group, and the first copies of shared ones with their hash."""
    import numpy as np
    import pandas as pd

    block = block.sort_values(["doc_id", "start"], kind="stable", ignore_index=True)
    sizes = block["stretch"].str.len().to_numpy()
    text = np.frombuffer(b"".join(block["stretch"]), np.uint8)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(block)), sizes)[: len(text) - length + 1]
    inside = np.arange(len(owner)) + length <= ends[owner]
    found, owner = Hashes().of(text, length)[inside], owner[inside]
    start = (np.arange(len(text))[: len(inside)][inside] - (ends - sizes)[owner]) + block["start"].to_numpy()[owner]
    doc_id, row = block["doc_id"].to_numpy()[owner], block["row"].to_numpy()[owner]
    # Strings are in order of document and start; the first with a hash is the earliest.
    _, first, same = np.unique(found, return_index=True, return_inverse=True)
    # Rows that repeat an id are one document: equal places are no earlier copy.
    later = (doc_id != doc_id[first[same]]) | (start != start[first[same]])
    copies = np.flatnonzero(later)
    new = np.ones(len(copies), bool)
    new[1:] = (np.diff(copies) != 1) | (np.diff(start[copies]) != 1) | (np.diff(owner[copies]) != 0)
    begin = copies[new]
    last = copies[np.append(new[1:], True)] if len(copies) else copies
    spans = pd.DataFrame({"hash": pd.array([None] * len(begin), "Int64"), "row": row[begin], "doc_id": doc_id[begin],
                          "start": start[begin], "end": start[last] + length})
    open_ = np.flatnonzero(~later & block["shared"].to_numpy()[owner])
    firsts = pd.DataFrame({"hash": pd.array(found[open_].view(np.int64), "Int64"), "row": row[open_], "doc_id": doc_id[open_],
                           "start": start[open_], "end": start[open_] + length})
    return pd.concat([spans, firsts]) if len(firsts) else spans


def _cut(batches):
    """Remove the spans from the texts."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        columns: list[list] = [[], [], []]
        for text, spans in zip(_texts(batch), batch.column("spans").to_pylist()):
            change = np.zeros(len(text) + 1, np.int64)
            for span in spans or ():
                change[span["start"]] += 1
                change[span["end"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            columns[0].append(len(text))
            columns[1].append([{"start": a, "end": b} for a, b in edges.tolist()])
            columns[2].append(text[~gone].tobytes())
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), span_type, pa.binary())))],
            names=["doc_id", "n_bytes", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut from ``docs`` (doc_id, text) every byte inside a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same one.
    Strings are judged on the texts as given, and copies may overlap. Returns one
    row per input row: ``n_bytes``, ``removed`` (spans of bytes, end exclusive)
    and ``kept``, the remaining bytes, which may cut a character in two. Null
    texts are empty. Documents without an id come first. Rows that repeat an id
    count as one document, so equal places in them are not copies of each other.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row")
    )
    counts = written(
        texts.select("text").mapInArrow(lambda it: _anchors(it, length), "anchor long, n long")
        .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"),
        "anchors",
    )
    # The hashes are unsigned in the tasks; the lowest bits are the same.
    slots = counts.select("n", F.col("anchor").bitwiseAND(SLOTS - 1).alias("slot"))
    total, most = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    groups, spread = total // GROUP_STRETCHES + 1, most // GROUP_STRETCHES + 1
    repeated, frequent = bitmap_of(slots), bitmap_of(slots.where(F.col("n") > MANY + 10 * spread))
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    stretches = texts.select("text", "row", order.alias("doc_id")).mapInArrow(
        lambda it: _stretches(it, length, repeated, frequent, groups, spread),
        "group long, shared boolean, row long, doc_id long, start long, stretch binary",
    )
    found = written(
        stretches.groupBy("group").applyInPandas(lambda b: _copies(b, length), "hash long, row long, doc_id long, start long, end long"),
        "copies",
    )
    shared = found.where("hash is not null").withColumn("place", F.struct("doc_id", "start"))
    firsts = shared.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = shared.join(firsts, "hash").where("place != first")
    spans = found.where("hash is null").select("row", "start", "end").union(later.select("row", "start", "end"))
    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(by_row, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
