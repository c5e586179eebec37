"""Ranked full-text search over lists sorted by impact, read without random access.

The index holds, for each block of documents, the documents of every term, those
to which the term adds most first. A search reads the lists of its terms side
by side. What it has read gives each document a lower bound of its score, the
last values read give an upper one. It stops when no document outside the best
ones can reach them, and their scores and ties are settled.

A term's weight is floor(1000 * ln((2N + 2) / (2 df + 1))); it adds that times
1e9 tf div (1000 tf + 20 m), where m = 50 + 50 n N div L grows with the length
of the document.
"""

from __future__ import annotations

import math
import string
import sys
from dataclasses import dataclass
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_root, written
from .word_blocks import WordBlocks, WordRule, answers_of, split_words, text_rows, word_blocks, word_lists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERMS = WordRule(between="".join(c for c in map(chr, range(128)) if c not in string.ascii_letters + string.digits), lower=True)
# Text of the queries that are searched in one pass over the index.
PASS_BYTES = 8 << 20
# Entries read from each list before the first look at the bounds; four times as many before each next one.
FIRST_READ = 256
NO_ID = -(1 << 63)


def _lists(batches, documents: int, terms: int):
    """Per block, the documents and impacts of each term, highest impact first."""
    import numpy as np
    import pyarrow as pa

    for row in text_rows(batches):
        ends, numbers = row["ends"], row["numbers"].astype(np.int64)
        length = np.diff(ends, prepend=0)
        doc = np.repeat(np.arange(len(ends), dtype=np.int64), length)
        pairs, tf = np.unique(numbers << 32 | doc, return_counts=True)
        term, doc = pairs >> 32, pairs & 0xFFFFFFFF
        m = 50 + 50 * length * documents // max(terms, 1)
        impact = 1_000_000_000 * tf // (1000 * tf + 20 * m[doc])
        order = np.lexsort((-impact, term))
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": row["block"], "doc_ids": row["doc_ids"].fill_null(NO_ID).to_numpy().tobytes(),
                    "starts": np.append(0, np.cumsum(np.bincount(term))).astype("<i8").tobytes(),
                    "docs": doc[order].astype("<u4").tobytes(), "impacts": impact[order].astype("<u4").tobytes(),
                }
            ],
            schema=pa.schema([("block", pa.int64())] + [(c, pa.binary()) for c in ("doc_ids", "starts", "docs", "impacts")]),
        )


def _places(batches, terms):
    """Where the words of each block hold one of ``terms``: (block, number, term)."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        words = word_lists(batch.column("words"))
        at = pc.index_in(words.flatten(), terms)
        found = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        row = np.searchsorted(offsets, found, side="right") - 1
        number = batch.column("first").to_numpy()[row] + found - offsets[row]
        yield pa.RecordBatch.from_arrays(
            [batch.column("block").take(pa.array(row)), pa.array(number), at.drop_null().cast(pa.int64())], names=["block", "number", "term"]
        )


def _found_in(places: str, block: int):
    """(numbers, terms) of the sought terms that a block holds."""
    import numpy as np

    found = answers_of(places, block, order="number")
    return (found["number"].to_numpy(), found["term"].to_numpy()) if found else (np.zeros(0, np.int64),) * 2


def _frequencies(batches, places: str):
    """(term, df): how many documents of each block hold the sought terms."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        for block, starts in zip(batch.column("block").to_pylist(), batch.column("starts")):
            numbers, terms = _found_in(places, block)
            df = np.diff(np.frombuffer(starts.as_buffer(), "<i8"))[numbers]
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(df)], names=["term", "df"])


def best_documents(lists: list[tuple], doc_ids, k: int):
    """(positions, scores) of the ``k`` best documents, equal scores by ascending id.

    ``lists`` has (documents, contributions) of each term, largest contribution first.
    """
    import numpy as np

    lower = np.zeros(len(doc_ids), np.int64)
    read, upto = 0, FIRST_READ
    while True:
        last = [int(values[upto - 1]) if upto < len(values) else 0 for _, values in lists]
        upper = np.full(len(doc_ids), sum(last), np.int64)
        for (docs, values), value in zip(lists, last):
            lower[docs[read:upto]] += values[read:upto]
            if value:
                upper[docs[:upto]] -= value
        upper += lower
        least = np.partition(lower, -k)[-k] if len(lower) > k else 0
        able = np.flatnonzero(upper >= max(least, 1))
        if np.array_equal(lower[able], upper[able]):
            best = able[np.lexsort((doc_ids[able], -lower[able]))[:k]]
            return best, lower[best]
        read, upto = upto, 4 * upto


def _searched(batches, places: str, queries: list, weights, k: int):
    """The ``k`` best documents of each block for each of ``queries`` (number, terms)."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        for row in range(batch.num_rows):
            part = {c: batch.column(c)[row] for c in ("doc_ids", "starts", "docs", "impacts")}
            doc_ids, starts = (np.frombuffer(part[c].as_buffer(), "<i8") for c in ("doc_ids", "starts"))
            docs, impacts = (np.frombuffer(part[c].as_buffer(), "<u4") for c in ("docs", "impacts"))
            number = np.full(len(weights), -1, np.int64)
            numbers, terms = _found_in(places, batch.column("block")[row].as_py())
            number[terms] = numbers
            for query, wanted in queries:
                lists = []
                for term in wanted:
                    if number[term] >= 0 and weights[term]:
                        here = slice(starts[number[term]], starts[number[term] + 1])
                        lists.append((docs[here], impacts[here] * weights[term]))
                if lists:
                    best, scores = best_documents(lists, doc_ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), query)), pa.array(doc_ids[best]), pa.array(scores)], names=["query", "doc_id", "score"]
                    )


@dataclass
class LexicalIndex:
    """Impact-sorted lists of a corpus, one written row per block of documents."""

    blocks: WordBlocks
    lists: DataFrame
    documents: int

    def search(self, queries: DataFrame, text: str = "text", k: int = 50) -> DataFrame:
        """The ``k`` best documents for each row of ``queries``, by the terms of its column ``text``.

        Returns the other columns of ``queries`` with rank (from 1), doc_id and
        score; a document scores above 0 or is left out. Each term of a query
        counts once. Repeated rows are searched once; rows without terms find nothing.
        """
        spark = queries.sparkSession
        queries = queries.distinct()
        size = queries.agg(F.sum(F.octet_length(text))).first()[0] or 0
        passes = size // PASS_BYTES + 1
        part = F.pmod(F.xxhash64(text), F.lit(passes))
        return reduce(DataFrame.unionByName, [self._pass(spark, queries.where(part == i), text, k) for i in range(passes)])

    def _pass(self, spark, queries: DataFrame, text: str, k: int) -> DataFrame:
        import numpy as np
        import pyarrow as pa

        # Bounded by PASS_BYTES.
        rows = queries.toArrow()
        words, ends, _ = split_words(rows[text].combine_chunks().cast(pa.string()), TERMS)
        encoded = words.dictionary_encode()
        terms = encoded.dictionary
        wanted = [(i, np.unique(t).tolist()) for i, t in enumerate(np.split(encoded.indices.to_numpy(), ends[:-1]))] if len(ends) else []

        places = f"{new_work_root(spark, 'term-places')}/table.parquet"
        self.blocks.words.select("block", "first", "words").mapInArrow(
            lambda it: _places(it, terms), "block long, number long, term long"
        ).repartition("block").write.partitionBy("block").parquet(places)
        found = self.lists.select("block", "starts").mapInArrow(lambda it: _frequencies(it, places), "term long, df long")
        weights = np.zeros(len(terms), np.int64)
        for term, df in found.groupBy("term").agg(F.sum("df")).collect():
            weights[term] = math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))

        best = self.lists.mapInArrow(
            lambda it: _searched(it, places, wanted, weights, k), "query long, doc_id long, score long"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = written(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "ranked")
        names = [c for c in rows.column_names if c != text]
        labels = spark.createDataFrame(rows.select(names).append_column("_query", pa.array(range(len(rows)), pa.int64())))
        return labels.join(best, F.col("_query") == best["query"]).select(
            *(labels[c] for c in names), best["rank"], F.nullif(best["doc_id"], F.lit(NO_ID)).alias("doc_id"), best["score"]
        )


def build_index(docs: DataFrame) -> LexicalIndex:
    """Index the whole texts of ``docs`` (doc_id, text).

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z. Null and empty texts have none. Repeated rows count each; documents
    without an id are found with a null one; other columns are not read.
    """
    blocks = word_blocks(docs, TERMS)
    lengths = F.transform("ends", lambda end, i: end - F.when(i > 0, F.get("ends", i - 1)).otherwise(0))
    documents, terms = blocks.texts.agg(
        F.coalesce(F.sum(F.size(F.filter(lengths, lambda n: n > 0))), F.lit(0)),
        F.coalesce(F.sum(F.coalesce(F.element_at(F.filter("ends", lambda n: n > 0), -1), F.lit(0))), F.lit(0)),
    ).first()
    lists = blocks.texts.mapInArrow(
        lambda it: _lists(it, documents, terms), "block long, doc_ids binary, starts binary, docs binary, impacts binary"
    )
    path = f"{new_work_root(docs.sparkSession, 'lexical-index')}/table.parquet"
    # Small row groups, as a row holds a whole block.
    lists.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)
    return LexicalIndex(blocks, docs.sparkSession.read.schema(lists.schema).parquet(path), documents)
