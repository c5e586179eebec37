"""Benchmark passages in documents, found by a Wu-Manber search.

A benchmark item gives one pattern for each window of consecutive words. The
search looks at blocks of eight bytes. A table says how far each block is from
the end of the nearest pattern start that holds it; any other block lets the
search jump by nearly a whole pattern. Where the distance is nought, the block
leads to the few patterns that end in it, and those are compared directly.
"""

from __future__ import annotations

import hashlib
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 13
BLOCK = 8
# Benchmark text whose patterns are searched in one pass over the documents.
PASS_BYTES = 4_000_000

# Digits, a-z and all bytes above ASCII stay, A-Z become lower case, the rest separates words.
_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)

SEARCHED = {"doc_id": "long", "text": "string", "starts": "array<long>", "ends": "array<long>", "items": "array<string>"}
SUMMED = {
    "doc_id": "long", "n_words": "long", "n_hit": "long", "n_items": "long", "items_sha256": "string", "items": "array<string>"
}


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _joined(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


class PatternSearch:
    """All occurrences of the word windows of some items.

    ``items``: (item id as text, text) pairs. An item with fewer words than
    ``window`` is one pattern; one without words has none.
    """

    def __init__(self, items, window: int = WINDOW):
        self.items: dict[bytes, set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                self.items.setdefault(_joined(words[i : i + window]), set()).add(item)
        # Patterns too short for long jumps are looked up one by one.
        self.short = [p for p in self.items if len(p) < 3 * BLOCK]
        long = [p for p in self.items if len(p) >= 3 * BLOCK]
        self.reach = min(map(len, long), default=0)
        self.shift: dict[bytes, int] = {}
        self.ending: dict[bytes, list[bytes]] = {}
        for pattern in long:
            for end in range(BLOCK, self.reach + 1):
                block = pattern[end - BLOCK : end]
                self.shift[block] = min(self.reach - end, self.shift.get(block, self.reach))
            self.ending.setdefault(pattern[self.reach - BLOCK : self.reach], []).append(pattern)

    def find(self, text: bytes) -> list[tuple[int, int, bytes]]:
        """(start, end, pattern) of every occurrence in ``text``, joined words."""
        found = []
        for pattern in self.short:
            at = text.find(pattern)
            while at >= 0:
                found.append((at, at + len(pattern), pattern))
                at = text.find(pattern, at + 1)
        if self.reach:
            shift, reach, free = self.shift.get, self.reach, self.reach - BLOCK + 1
            end, size = reach, len(text)
            while end <= size:
                block = text[end - BLOCK : end]
                step = shift(block, free)
                if not step:
                    for pattern in self.ending[block]:
                        if text.startswith(pattern, end - reach):
                            found.append((end - reach, end - reach + len(pattern), pattern))
                    step = 1
                end += step
        return found


def _arrow(kind: str):
    import pyarrow as pa

    if kind.startswith("array"):
        return pa.list_(_arrow(kind[6:-1]))
    return {"long": pa.int64(), "string": pa.string()}[kind]


def _hit_words(text: bytes, spans) -> int:
    """Words of ``text`` (joined words) inside any of the (start, end) spans."""
    hit, upto = 0, 0
    for start, end in sorted(spans):
        # Each word has one space before it; the last space belongs to the next word.
        if end - 1 > upto:
            hit += text.count(b" ", max(start, upto), end - 1)
            upto = end - 1
    return hit


def _searched(batches, items, window: int, last: bool):
    """Add the occurrences of these items to those of earlier passes; the last pass sums up."""
    import pyarrow as pa

    search = PatternSearch(items, window)
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            words = words_of(row["text"])
            text = _joined(words)
            found = search.find(text) if words else []
            spans = [*zip(row["starts"], row["ends"]), *(x[:2] for x in found)]
            names = sorted({*row["items"], *(name for x in found for name in search.items[x[2]] if name is not None)})
            if last:
                digest = hashlib.sha256(",".join(names).encode()).hexdigest()
                out.append((row["doc_id"], len(words), _hit_words(text, spans), len(names), digest, names))
            else:
                out.append((row["doc_id"], row["text"], [x[0] for x in spans], [x[1] for x in spans], names))
        fields = SUMMED if last else SEARCHED
        columns = list(zip(*out)) or [()] * len(fields)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, _arrow(kind)) for c, kind in zip(columns, fields.values())], names=list(fields)
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Words of ``docs`` (doc_id, text) that lie in a window of words of ``benchmark`` (item_id, text).

    Returns one row per document: ``n_words``, ``n_hit`` (words inside any
    occurrence), ``n_items`` and ``items`` (the items with an occurrence, sorted
    as text), ``items_sha256`` (of their comma-joined ids) and ``contaminated``
    (some word is hit, and at least ``percent`` percent of them are).

    A null text has no words. Items without an id count for ``n_hit`` only; rows that repeat
    an item id count as one item. A benchmark of more than ``pass_bytes`` is
    searched in several passes, each with its own part of the items, so no task
    holds more than that. Other columns are not read.
    """
    items = benchmark.where("text is not null").select(
        F.col("item_id").cast("string").alias("item"), "text"
    )
    found = docs.select(F.col("doc_id").cast("long"), "text").withColumns(
        {"starts": F.array().cast("array<long>"), "ends": F.array().cast("array<long>"), "items": F.array().cast("array<string>")}
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(total) // pass_bytes + 1
    for i in range(passes):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).collect()]
        last = i == passes - 1
        schema = ", ".join(f"{name} {kind}" for name, kind in (SUMMED if last else SEARCHED).items())
        found = found.mapInArrow(lambda it, part=part, last=last: _searched(it, part, window, last), schema)
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {int(percent)} * n_words"))
