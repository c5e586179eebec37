"""Token ids of a corpus in compact binary shards, and reading them back.

Ids are renumbered by how often they occur, so that the frequent ones fit in
one byte. A number takes one to four bytes; how many is kept apart, two bits
each, in control bytes. A reader turns the control bytes into offsets with a
lookup table and needs no loop over the numbers.

One shard file holds, one after the other and little-endian:

========== ======================= ==============================================
part       type                    content
========== ======================= ==============================================
magic      8 bytes                 ``TOKSHARD``
sizes      4 x int64               documents, distinct ids, control bytes, data bytes
doc_ids    int64 per document      -2**63 for null
n_tokens   int64 per document
ids        uint32 per distinct id  the id of rank 0, 1, ...
control    bytes                   four 2-bit lengths each; a document starts a new byte
data       bytes                   the ranks, low byte first
========== ======================= ==============================================
"""

from __future__ import annotations

import sys
import uuid
import zlib
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_root, written
from .word_encoding import encode_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"TOKSHARD"
NULL_ID = -(1 << 63)
SHARD_TOKENS = 8_000_000


def _lengths():
    """The lengths of the four numbers of each control byte."""
    import numpy as np

    return ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + np.uint8(1)


def pack(ranks) -> tuple[bytes, bytes]:
    """Control and data bytes of ranks (uint32), filled up with zeros to a multiple of four."""
    import numpy as np

    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[: len(ranks)] = ranks
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    fields = extra.reshape(-1, 4)
    control = (fields[:, 0] | fields[:, 1] << 2 | fields[:, 2] << 4 | fields[:, 3] << 6).astype(np.uint8)
    kept = (np.arange(4) < _lengths()[:, :, None]).reshape(256, 16)
    return control.tobytes(), padded.view(np.uint8)[kept[control].ravel()].tobytes()


def unpack(control, data):
    """The ranks of whole documents, with the zeros that fill their last control byte."""
    import numpy as np

    length = _lengths()[control].ravel()
    ends = np.cumsum(length, dtype=np.int64)
    starts = ends - length
    ranks = data[starts].astype(np.uint32)
    for i in (1, 2, 3):
        longer = np.flatnonzero(length > i)
        ranks[longer] |= data[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


def _packed(batches, ids_by_rank, end_id: int, bounds):
    """Each document's ids and ``end_id`` as the control and data bytes of their ranks.

    ``low`` and ``high`` are the first and last shard that the document's id may
    stand in: one, unless the id makes up several shards by itself.
    """
    import numpy as np
    import pyarrow as pa

    rank = np.zeros(int(ids_by_rank.max(initial=end_id)) + 1, np.uint32)
    rank[ids_by_rank] = np.arange(len(ids_by_rank), dtype=np.uint32)
    data_bytes = _lengths().sum(axis=1)
    for batch in batches:
        lists = batch.column("ids")
        n_tokens = np.diff(lists.offsets.to_numpy()).astype(np.int64) + 1
        # All documents are packed at once, each from a multiple of four on.
        borders = np.append(0, np.cumsum(-(-n_tokens // 4)))
        last = 4 * borders[:-1] + n_tokens - 1
        inside = np.ones(4 * borders[-1], bool)
        for i in range(4):
            inside[np.minimum(last + i, 4 * borders[1:] - 1)] = False
        ranks = np.zeros(len(inside), np.uint32)
        ranks[inside] = rank[lists.flatten().to_numpy()]
        ranks[last] = rank[end_id]
        control, data = pack(ranks)
        upto = np.append(0, np.cumsum(data_bytes[np.frombuffer(control, np.uint8)], dtype=np.int64))[borders]
        binary = lambda ends, content: pa.Array.from_buffers(
            pa.binary(), len(n_tokens), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)]
        )
        ids = batch.column("doc_id").fill_null(NULL_ID).to_numpy()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(n_tokens), binary(borders, control), binary(upto, data),
                pa.array(np.searchsorted(bounds, ids, "left")), pa.array(np.searchsorted(bounds, ids, "right")),
            ],
            names=["doc_id", "n_tokens", "control", "data", "low", "high"],
        )


def _shard_written(batches, folder: str, ids_by_rank):
    """Write one task's documents, already in order, as one shard."""
    import numpy as np
    import pyarrow as pa
    from pyarrow.fs import FileSystem
    from pyspark import TaskContext

    doc_ids, counts, control, data = [], [], bytearray(), bytearray()
    for batch in batches:
        doc_ids += batch.column("doc_id").fill_null(NULL_ID).to_pylist()
        counts += batch.column("n_tokens").to_pylist()
        for part, name in ((control, "control"), (data, "data")):
            for value in batch.column(name):
                part += value.as_buffer()
    if not doc_ids:
        return
    # A name of its own per attempt: only the files of finished tasks are listed.
    store, path = FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.tok")
    with store.open_output_stream(path) as out:
        out.write(MAGIC)
        out.write(np.array([len(doc_ids), len(ids_by_rank), len(control), len(data)], "<i8").tobytes())
        out.write(np.array([doc_ids, counts], "<i8").tobytes())
        out.write(ids_by_rank.astype("<u4").tobytes())
        out.write(control)
        out.write(data)
    yield pa.RecordBatch.from_pylist(
        [{"part": TaskContext.get().partitionId(), "file": path.rsplit("/", 1)[1], "n_docs": len(doc_ids), "n_tokens": sum(counts)}]
    )


def shard_documents(folder: str, file: str):
    """(doc_id, ids) of every document of one shard file, in order."""
    import numpy as np
    from pyarrow.fs import FileSystem

    store, path = FileSystem.from_uri(f"{folder}/{file}")
    with store.open_input_stream(path) as stream:
        content = stream.read()
    if content[:8] != MAGIC:
        raise ValueError(f"{folder}/{file} is no token shard")
    n_docs, n_ids, n_control, n_data = np.frombuffer(content, "<i8", 4, 8)
    doc_ids = np.frombuffer(content, "<i8", n_docs, 40)
    counts = np.frombuffer(content, "<i8", n_docs, 40 + 8 * n_docs)
    at = 40 + 16 * n_docs
    ids_by_rank = np.frombuffer(content, "<u4", n_ids, at)
    control = np.frombuffer(content, np.uint8, n_control, at + 4 * n_ids)
    data = np.frombuffer(content, np.uint8, n_data, at + 4 * n_ids + n_control)
    blocks = -(-counts // 4)
    first, read = 0, 0
    while first < n_docs:
        # About a million numbers at a time, whole documents only.
        last = max(first + 1, int(np.searchsorted(np.cumsum(blocks[first:]), 250_000)) + first)
        part = control[: int(blocks[first:last].sum())]
        ranks = unpack(part, data[read:])
        control = control[len(part) :]
        read += int((((part[:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3) + 1).sum())
        ids = ids_by_rank[ranks]
        start = 0
        for i in range(first, last):
            yield (None if doc_ids[i] == NULL_ID else int(doc_ids[i])), ids[start : start + counts[i]]
            start += 4 * blocks[i]
        first = last


@dataclass
class TokenFiles:
    """Shards in ``folder`` and their list: (part, file, n_docs, n_tokens, base)."""

    folder: str
    shards: DataFrame

    def _read(self, make_row, schema: str) -> DataFrame:
        folder = self.folder

        def rows(batches):
            import pyarrow as pa

            for batch in batches:
                for shard in batch.to_pylist():
                    start, out = shard["base"], []
                    for doc_id, ids in shard_documents(folder, shard["file"]):
                        out.append({"doc_id": doc_id, "start": start, "n_tokens": len(ids), **make_row(ids)})
                        start += len(ids)
                        if len(out) == 1000:
                            yield pa.RecordBatch.from_pylist(out)
                            out = []
                    if out:
                        yield pa.RecordBatch.from_pylist(out)

        spread = self.shards.repartition(max(1, self.shards.count()))
        return spread.mapInArrow(rows, f"doc_id long, start long, n_tokens long, {schema}")

    def documents(self) -> DataFrame:
        """(doc_id, start, n_tokens, ids) of every document, read from the shards."""
        return self._read(lambda ids: {"ids": ids.tolist()}, "ids array<long>")

    def checksums(self) -> DataFrame:
        """(doc_id, start, n_tokens, ids_crc32) of every document, read from the shards."""
        return self._read(lambda ids: {"ids_crc32": zlib.crc32(ids.tobytes())}, "ids_crc32 long")


def _bounds(ids: DataFrame, parts: int):
    """Ids that cut ``ids`` (doc_id) into ``parts`` ranges of about as many rows, null being the smallest.

    ``repartitionByRange`` would find them too, but encodes all texts once more for it.
    """
    import numpy as np

    if parts == 1:
        return np.zeros(0, np.int64)
    shares = [i / parts for i in range(1, parts)]
    row = ids.agg(F.percentile_approx(F.coalesce("doc_id", F.lit(NULL_ID)), shares, max(10_000, 20 * parts))).first()
    return np.array(row[0] or [], np.int64)


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenFiles:
    """Encode ``docs`` (doc_id, text) and write the ids in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text has only that.
    Documents without an id come first; rows that repeat an id follow each
    other, in an order fixed by their ids. ``folder`` is a new folder on shared
    storage (default: under the session's checkpoint folder). Other columns are
    not read. An empty table gives no shards.
    """
    spark = docs.sparkSession
    folder = folder or new_work_root(spark, "tokens")
    from pyarrow.fs import FileSystem

    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    encoded = encode_words(docs, tokenizer_file)
    texts = encoded.blocks.texts
    # One row per id of the vocabulary, so its size is bounded by that of the tokenizer.
    ends = texts.select(F.lit(end_id).cast("long").alias("token"), F.size("doc_ids").cast("long").alias("n"))
    counts = (
        encoded.id_counts().union(ends).groupBy("token").agg(F.sum("n").alias("n")).where("n > 0")
        .orderBy(F.desc("n"), "token").toPandas()
    )
    ids_by_rank = counts["token"].to_numpy("int64")
    parts = int(counts["n"].sum()) // shard_tokens + 1
    bounds = _bounds(texts.select(F.explode("doc_ids").alias("doc_id")), parts)
    packed = encoded.texts(
        lambda it: _packed(it, ids_by_rank, end_id, bounds),
        "doc_id long, n_tokens long, control binary, data binary, low long, high long",
    ).withColumn("tie", F.xxhash64("control", "data"))
    # Rows of an id that fills several shards are spread over them in the order of their hashes.
    spread = F.floor((F.col("high") - F.col("low") + 1) * (F.col("tie") / F.lit(2.0**64) + 0.5))
    ordered = packed.repartitionById(parts, F.least("high", F.col("low") + spread).cast("int"))
    shards = written(
        ordered.sortWithinPartitions("doc_id", "tie").drop("tie", "low", "high").mapInArrow(
            lambda it: _shard_written(it, folder, ids_by_rank), "part long, file string, n_docs long, n_tokens long"
        ),
        "token-shards",
    )
    # One row per file: few enough for one window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return TokenFiles(folder, shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))
