"""Token ids of whole texts, with each distinct word encoded once, and back.

The texts are split into words, each distinct word of the corpus is encoded by
one task, and its ids are joined back to every position of the word. Texts are
read from ids by joining each id to its piece of the vocabulary.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .word_blocks import WordBlocks, WordRule, answers_by_block, answers_of, text_rows, word_blocks, word_lists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = WordRule(between=" \t\n\v\f\r")
# Words encoded in one call, and words whose ids are joined back to texts at once.
CALL_WORDS = 10_000
JOINED_WORDS = 500_000


def _loaded(tokenizer_json: str):
    # Spark already has a task per core; threads of the tokenizer would only get in their way.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def _word_ids(questions, tokenizer, dtype: str):
    """Encode the words of one bucket, each distinct one once. The largest number of ``dtype`` ends a word."""
    import numpy as np
    import pyarrow as pa

    words = word_lists(questions["words"])
    encoded = words.flatten().dictionary_encode()
    distinct, ids, sizes, end = encoded.dictionary, [], [], [np.iinfo(dtype).max]
    for start in range(0, len(distinct), CALL_WORDS):
        part = distinct.slice(start, CALL_WORDS).to_numpy(zero_copy_only=False).tolist()
        found = [word.ids + end for word in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        sizes += map(len, found)
        ids.append(np.fromiter(chain.from_iterable(found), dtype))
    ends = np.append(0, np.cumsum(sizes, dtype=np.int64)).astype(np.int32)
    per_word = pa.ListArray.from_arrays(ends, np.concatenate(ids)).take(encoded.indices)
    at = words.offsets.to_numpy() - words.offsets[0].as_py()
    rows = [per_word.slice(a, b - a).flatten().to_numpy().tobytes() for a, b in zip(at[:-1], at[1:])]
    return pa.table({"block": questions["block"], "bucket": questions["bucket"], "ids": pa.array(rows, pa.binary())})


def _encoder(tokenizer_json: str, dtype: str):
    """A function for ``_word_ids`` that loads the tokenizer once per task."""
    loaded = []

    def encode(questions):
        if not loaded:
            loaded.append(_loaded(tokenizer_json))
        return _word_ids(questions, loaded[0], dtype)

    return encode


def _joined(batches, answers: str, dtype: str):
    """Join the ids of the words back to their positions in the texts."""
    import numpy as np
    import pyarrow as pa

    for row in text_rows(batches):
        found = answers_of(answers, row["block"])
        ids = np.frombuffer(b"".join(found["ids"].to_pylist()) if found else b"", dtype)
        last_of_word = ids == np.iinfo(dtype).max
        borders = np.flatnonzero(last_of_word)
        offsets = np.append(0, borders - np.arange(len(borders))).astype(np.int32)
        per_word = pa.ListArray.from_arrays(offsets, ids[~last_of_word].astype(np.int32))
        ends, first = row["ends"], 0
        while first < len(ends):
            # Some hundred thousand words at a time, whole texts only.
            begin = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begin + JOINED_WORDS, side="right")))
            here = per_word.take(pa.array(row["numbers"][begin : ends[last - 1]]))
            upto = np.append(0, np.cumsum(here.value_lengths().to_numpy(), dtype=np.int64))
            offsets = np.append(0, upto[ends[first:last] - begin]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].slice(first, last - first), pa.ListArray.from_arrays(offsets, here.flatten())], names=["doc_id", "ids"]
            )
            first = last
        del found, ids, per_word, here
        pa.default_memory_pool().release_unused()


def _counted(batches, answers: str, dtype: str):
    """How often each id occurs, from the ids of each word and the number of times it stands in its block."""
    import numpy as np
    import pyarrow as pa

    total, block, found = np.zeros(0, np.int64), None, {}
    for batch in batches:
        for i in range(batch.num_rows):
            if batch.column("block")[i].as_py() != block:
                block = batch.column("block")[i].as_py()
                table = answers_of(answers, block)
                found = dict(zip(table["bucket"].to_pylist(), table["ids"].to_pylist()))
            ids = np.frombuffer(found[batch.column("bucket")[i].as_py()], dtype)
            last_of_word = ids == np.iinfo(dtype).max
            sizes = np.diff(np.flatnonzero(last_of_word), prepend=-1) - 1
            times = np.repeat(batch.column("counts")[i].values.to_numpy(), sizes)
            count = np.bincount(ids[~last_of_word], times, minlength=len(total)).astype(np.int64)
            count[: len(total)] += total
            total = count
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])


@dataclass
class EncodedWords:
    """The texts of a corpus as numbered words, and the folder with the ids of these words."""

    blocks: WordBlocks
    answers: str
    dtype: str

    def id_counts(self) -> DataFrame:
        """(token, n): how often each id occurs in the texts, perhaps in several rows. Reads words, not texts."""
        answers, dtype = self.answers, self.dtype
        words = self.blocks.words.select("block", "bucket", "counts")
        return words.mapInArrow(lambda it: _counted(it, answers, dtype), "token long, n long")

    def texts(self, change: Callable, schema: str) -> DataFrame:
        """The rows that ``change`` makes of the record batches (doc_id, ids) of the texts, within the task that joins the ids."""
        answers, dtype = self.answers, self.dtype
        return self.blocks.texts.mapInArrow(lambda it: change(_joined(it, answers, dtype)), schema)


def encode_words(docs: DataFrame, tokenizer_file: str) -> EncodedWords:
    """Split the texts of ``docs`` (doc_id, text) into words and encode each distinct one.

    The ids of a word must not depend on the words around it, as holds for
    tokenizers that drop white space; others raise a ValueError.
    """
    tokenizer_json = _read(tokenizer_file)
    encode = lambda text: _loaded(tokenizer_json).encode(text, add_special_tokens=False).ids
    if encode(" one\ttwo\r\n ") != encode("one") + encode("two"):
        raise ValueError(f"{tokenizer_file} doesn't encode word by word")
    known = _loaded(tokenizer_json).get_vocab(with_added_tokens=True).values()
    dtype = "<u2" if max(known) < (1 << 16) - 1 else "<u4"
    blocks = word_blocks(docs, WORDS)
    questions = blocks.words.select("block", "bucket", "words")
    answers = answers_by_block(questions, _encoder(tokenizer_json, dtype), "ids binary")
    return EncodedWords(blocks, answers, dtype)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids array<int>) of every text of ``docs`` (doc_id, text), as the
    tokenizer encodes it without adding special tokens, truncation or padding.

    Null and empty texts give no ids. Repeated rows and rows without an id give
    a row each; other columns are not read; an empty table gives an empty
    result. Tokenizers that don't encode word by word raise a ValueError.
    """
    return encode_words(docs, tokenizer_file).texts(lambda batches: batches, "doc_id long, ids array<int>")


def _with_text(batches, pieces, known):
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        lists = batch.column("ids")
        ids = lists.flatten()
        position = pc.index_in(ids, known)
        offsets = pa.array(lists.offsets.to_numpy() - lists.offsets[0].as_py())
        # Ids that the vocabulary lacks are left out, as the tokenizer does.
        found = pc.is_valid(position)
        if not pc.all(found, min_count=0).as_py():
            import numpy as np

            upto = np.append(0, np.cumsum(found.to_numpy(zero_copy_only=False)))
            offsets = pa.array(upto[offsets.to_numpy()].astype(np.int32))
            position = position.drop_null()
        text = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces.take(position)), " ")
        yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, "decoded"])


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (with a column ids array<int>) and the text ``decoded`` from the ids.

    Each id is joined to its piece of the vocabulary, which every task holds
    (its size is that of the tokenizer); special tokens are kept. No or null ids give an
    empty text. Tokenizers with a decoding step of their own raise a ValueError.
    """
    import json

    import pyarrow as pa

    tokenizer_json = _read(tokenizer_file)
    if json.loads(tokenizer_json).get("decoder"):
        raise ValueError(f"{tokenizer_file} does more than join its pieces")
    vocabulary = sorted((i, piece) for piece, i in _loaded(tokenizer_json).get_vocab(with_added_tokens=True).items())
    known, pieces = pa.array([i for i, _ in vocabulary], pa.int32()), pa.array([p for _, p in vocabulary])
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(lambda it: _with_text(it, pieces, known), schema)
