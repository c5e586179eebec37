"""Texts as numbered words, block by block.

A block holds some tens of MB of texts. Its distinct words are numbered, and
the texts become rows of numbers. What has to be known about a word in all of
the corpus is then asked once per block and distinct word instead of once per
occurrence: the words go to the tasks that look after them (their *buckets*),
and the answers come back to the block, in the order of its words. A word that
makes up a third of a corpus costs one question per block.

All tables are written to the session's shared folder, so a lost executor
costs only the tasks it was running.
"""

from __future__ import annotations

import sys
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text in one block, and in the part of it that is split at once.
BLOCK_BYTES = 48 << 20
PART_BYTES = 4 << 20
HASHED_WORDS = 50_000

SCHEMA = (
    "block long, key string, doc_ids array<long>, ends array<long>, numbers binary, breaks binary, "
    "bucket int, first long, words string, counts array<long>"
)


@dataclass(frozen=True)
class WordRule:
    """How texts fall into words: at the ASCII characters ``between``, line ends among them.

    Those of ``breaks`` (among them) also end a piece of text. With ``lower``,
    A-Z become a-z. Characters beyond ASCII always belong to words.
    """

    between: str
    breaks: str = ""
    lower: bool = False


def split_words(texts, rule: WordRule):
    """The words of an Arrow string array, one after the other.

    Returns (words, number of words up to the end of each text, whether each
    word is the first of a piece). Null has no words.
    """
    import numpy as np
    import pyarrow as pa

    if not len(texts):
        return pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, bool)
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]] if content else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.ones(256, bool)
    inside[list(rule.between.encode())] = False
    inside = inside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    ends = np.searchsorted(starts, offsets[1:])

    new_piece = np.zeros(len(starts), bool)
    if rule.breaks:
        breaks = np.zeros(256, bool)
        breaks[list(rule.breaks.encode())] = True
        behind = np.searchsorted(starts, np.flatnonzero(breaks[data]))
        new_piece[behind[behind < len(starts)]] = True
    begin = np.append(0, ends[:-1])
    new_piece[begin[begin < len(starts)]] = True

    kept = data[inside]
    if rule.lower:
        small = np.arange(256, dtype=np.uint8)
        small[65:91] += 32
        kept = small[kept]
    length = np.add.reduceat(inside, starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
    at = np.append(0, np.cumsum(length)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(kept)), ends, new_piece


def _block_rows(texts, doc_ids, key, rule: WordRule, buckets: int):
    """The rows of one block: one for its texts, one per bucket of its words."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    chunks, ends, breaks, done = [], [], [], 0
    for chunk in texts.chunks:
        parts = max(1, min(len(chunk), chunk.nbytes // PART_BYTES))
        for i in range(parts):
            start = i * len(chunk) // parts
            words, upto, new = split_words(chunk.slice(start, (i + 1) * len(chunk) // parts - start), rule)
            chunks.append(words)
            ends.append(upto + done)
            breaks.append(new)
            done += len(words)
    encoded = pa.chunked_array(chunks, pa.string()).dictionary_encode()
    numbers = np.concatenate([c.indices.to_numpy(zero_copy_only=False) for c in encoded.chunks] or [np.zeros(0, np.int32)])
    words = encoded.chunks[-1].dictionary if encoded.num_chunks else pa.array([], pa.string())
    # Words are numbered bucket by bucket, so that answers put in this order fit the numbers. Sorted words take less room.
    # Arrow makes Python values of a whole array much faster by way of numpy than by to_pylist.
    bucket = np.empty(len(words), np.int32)
    for start in range(0, len(words), HASHED_WORDS):
        part = words.slice(start, HASHED_WORDS).cast(pa.binary()).to_numpy(zero_copy_only=False)
        bucket[start : start + len(part)] = np.fromiter(map(zlib.crc32, part), np.int64, len(part)) % buckets
    order = pc.sort_indices(words).to_numpy()
    order = order[np.argsort(bucket[order], kind="stable")]
    number = np.empty(len(order), np.uint32)
    number[order] = np.arange(len(order), dtype=np.uint32)
    numbers = number[numbers]
    counts = np.bincount(numbers, minlength=len(order))
    words = words.take(pa.array(order))
    block = uuid.uuid4().int >> 65

    yield {
        "block": block, "key": key, "doc_ids": doc_ids, "ends": np.concatenate(ends or [np.zeros(0, np.int64)]),
        "numbers": numbers.tobytes(), "breaks": np.packbits(np.concatenate(breaks or [np.zeros(0, bool)])).tobytes(),
    }
    edges = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
    for start, end in zip(edges[:-1], edges[1:]):
        yield {
            "block": block, "key": key, "bucket": int(bucket[order[start]]), "first": int(start),
            "words": "\n".join(words.slice(start, end - start).to_numpy(zero_copy_only=False)), "counts": counts[start:end],
        }


def _as_batch(row: dict):
    import pyarrow as pa

    types = {
        "block": pa.int64(), "key": pa.string(), "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()),
        "numbers": pa.binary(), "breaks": pa.binary(), "bucket": pa.int32(), "first": pa.int64(), "words": pa.string(),
        "counts": pa.list_(pa.int64()),
    }
    columns = []
    for name, kind in types.items():
        value = row.get(name)
        if value is not None and pa.types.is_list(kind):
            values = value.combine_chunks() if isinstance(value, pa.ChunkedArray) else value
            values = values if isinstance(values, pa.Array) else pa.array(values, kind.value_type)
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
        else:
            columns.append(pa.array([value], kind))
    return pa.RecordBatch.from_arrays(columns, names=list(types))


def _blocks(batches, rule: WordRule, buckets: int):
    import pyarrow as pa
    import pyarrow.compute as pc

    def closed(held):
        table = pa.Table.from_batches(held)
        for key in pc.unique(table["key"]).to_pylist():
            same = pc.is_null(table["key"]) if key is None else pc.equal(table["key"], key)
            part = table.filter(pc.fill_null(same, False))
            for row in _block_rows(part["text"], part["doc_id"], key, rule, buckets):
                yield _as_batch(row)
        # Workers live on; what a block took goes back to the machine.
        pa.default_memory_pool().release_unused()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield from closed(held)
            held, size = [], 0
    if held:
        yield from closed(held)


@dataclass
class WordBlocks:
    """The blocks of a corpus, as a written table: per block one row for its
    texts (doc_ids, ends, numbers, breaks) and one per bucket of its words
    (bucket, number of its first word, words one a line, counts). ``key`` is equal for all texts of a block."""

    table: DataFrame

    @property
    def texts(self) -> DataFrame:
        return self.table.where("bucket is null").select("block", "key", "doc_ids", "ends", "numbers", "breaks")

    @property
    def words(self) -> DataFrame:
        return self.table.where("bucket is not null").select("block", "key", "bucket", "first", "words", "counts")


def word_blocks(docs: DataFrame, rule: WordRule, key: str | None = None) -> WordBlocks:
    """Split the texts of ``docs`` (doc_id, text and perhaps a column ``key``) into numbered words.

    Null texts have no words. Texts with different keys lie in different blocks.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", (F.col(key) if key else F.lit(None)).cast("string").alias("key")
    ).mapInArrow(lambda it: _blocks(it, rule, buckets), SCHEMA)
    path = f"{new_work_root(spark, 'word-blocks')}/table.parquet"
    # Small row groups, as one row may hold a whole block.
    rows.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)
    return WordBlocks(spark.read.schema(SCHEMA).parquet(path))


def word_lists(words):
    """The words of each row of the column ``words``, as an Arrow list array."""
    import pyarrow as pa
    import pyarrow.compute as pc

    return pc.split_pattern(words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words, "\n")


def answers_by_block(questions: DataFrame, answer: Callable, schema: str) -> str:
    """Put together the rows of each bucket, answer them, and sort the answers by block.

    ``questions`` has the columns block and bucket, ``answer`` takes an Arrow
    table with all rows of one bucket and returns one with block, bucket and
    the columns of ``schema``. Returns the folder for ``answers_of``.
    """
    found = questions.groupBy("bucket").applyInArrow(answer, f"block long, bucket int, {schema}")
    folder = f"{new_work_root(questions.sparkSession, 'word-answers')}/table.parquet"
    found.repartition("block").sortWithinPartitions("block", "bucket").write.partitionBy("block").option(
        "compression", "zstd"
    ).parquet(folder)
    return folder


def answers_of(folder: str, block: int, order: str = "bucket"):
    """The answers for one block as an Arrow table ordered by ``order``; None if there are none."""
    import pyarrow.dataset as ds
    from pyarrow.fs import FileSystem, FileType

    store, path = FileSystem.from_uri(f"{folder}/block={block}")
    if store.get_file_info(path).type == FileType.NotFound:
        return None
    return ds.dataset(path, filesystem=store, format="parquet").to_table(use_threads=False).sort_by(order)


def text_rows(batches) -> Iterator[dict]:
    """The text rows of blocks, one at a time, with numbers and ends as numpy arrays."""
    import numpy as np

    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield {
                "block": row["block"].as_py(), "key": row["key"].as_py(), "doc_ids": row["doc_ids"].values,
                "ends": row["ends"].values.to_numpy(), "numbers": np.frombuffer(row["numbers"].as_buffer(), "<u4"),
                "breaks": np.unpackbits(np.frombuffer(row["breaks"].as_buffer(), np.uint8)).view(bool),
            }
