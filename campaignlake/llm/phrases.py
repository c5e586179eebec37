"""Phrases that stand together more often than their parts would by chance.

Set-oriented mining: the occurrences of words are kept as a relation sorted by
text and position. A phrase of k words occurs where two frequent phrases of k-1
words start at neighbouring positions of one piece of text, so each level is a
merge join of the relation with itself, moved by one position. The phrases are
counted per block, then over the corpus; only frequent ones go back to the
blocks and are extended. Every language is mined on its own.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .word_blocks import WordRule, answers_by_block, answers_of, text_rows, word_blocks, word_lists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = WordRule(between=" \t.,;:!?\n\v\f\r", breaks=".,;:!?\n\v\f\r", lower=True)
# Language of texts without one.
UNKNOWN = "und"
# A phrase goes if a longer one around it has this share of its occurrences.
COVERED_PERCENT = 50

GROUPS = "groups array<struct<id:long,left:long,right:long,n:long,word:string,lang:string>>"


def _answer(questions, ids, groups: list[dict]):
    """The rows of one bucket with the ids of what they asked for; the first carries the bucket's frequent groups."""
    import pyarrow as pa

    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("id", "left", "right", "n")] + [("word", pa.string()), ("lang", pa.string())]))
    rest = [None] * (questions.num_rows - 1)
    return pa.table(
        {
            "block": questions["block"], "bucket": questions["bucket"],
            "ids": pa.array([i.tobytes() for i in ids], pa.binary()), "groups": pa.array([groups, *rest], kind),
        }
    )


def _frequent_words(questions, least: int):
    """Number the frequent words of one bucket; -1 for the others."""
    import numpy as np

    bucket = questions["bucket"][0].as_py() << 32
    ids, groups = [None] * questions.num_rows, []
    langs = questions["key"].to_pylist()
    for lang in dict.fromkeys(langs):
        rows = [i for i, other in enumerate(langs) if other == lang]
        part = questions.take(rows)
        words = word_lists(part["words"])
        encoded = words.flatten().dictionary_encode()
        at = encoded.indices.to_numpy()
        total = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(total, at, part["counts"].combine_chunks().flatten().to_numpy())
        often = np.flatnonzero(total >= least)
        number = np.full(len(total), -1, np.int64)
        number[often] = bucket + len(groups) + np.arange(len(often))
        groups += [
            {"id": int(number[i]), "n": int(total[i]), "word": encoded.dictionary[int(i)].as_py(), "lang": lang} for i in often
        ]
        ends = np.cumsum(words.value_lengths().to_numpy())
        for row, found in zip(rows, np.split(number[at], ends[:-1])):
            ids[row] = found
    return _answer(questions, ids, groups)


def _frequent_groups(questions, least: int):
    """Number the frequent pairs (left, right) of one bucket; -1 for the others."""
    import numpy as np

    left, right, counts = (np.frombuffer(b"".join(questions[c].to_pylist()), "<i8") for c in ("left", "right", "counts"))
    order = np.lexsort((right, left))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(left[order]) != 0) | (np.diff(right[order]) != 0)
    first = np.flatnonzero(new)
    total = np.add.reduceat(counts[order], first)
    often = total >= least
    number = np.where(often, np.cumsum(often) - 1 + (questions["bucket"][0].as_py() << 32), -1)
    ids = np.empty(len(order), np.int64)
    ids[order] = number[np.cumsum(new) - 1]
    groups = [
        {"id": int(i), "left": int(a), "right": int(b), "n": int(n)}
        for i, a, b, n in zip(number[often], left[order][first[often]], right[order][first[often]], total[often])
    ]
    ends = np.cumsum([len(c.as_py()) // 8 for c in questions["left"]])
    return _answer(questions, np.split(ids, ends[:-1]), groups)


def _neighbours(local, ids, breaks, buckets: int):
    """Distinct pairs of groups that start one word apart in one piece, ordered by bucket.

    ``local`` numbers the group that starts at each word (-1: none), ``ids``
    has the global id of each number. Returns (left, right, counts, bucket,
    and per word the number of its pair or -1).
    """
    import numpy as np

    joined = np.full(len(local), -1, np.int64)
    fits = np.flatnonzero((local[:-1] >= 0) & (local[1:] >= 0) & ~breaks[1 : len(local)])
    pairs, where, counts = np.unique(local[fits] << 32 | local[fits + 1], return_inverse=True, return_counts=True)
    left, right = ids[pairs >> 32], ids[pairs & 0xFFFFFFFF]
    mixed = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    bucket = ((mixed >> np.uint64(31)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    joined[fits] = place[where]
    return left[order], right[order], counts[order].astype(np.int64), bucket[order], joined


def _extended(batches, levels: list[str], buckets: int):
    """Count the groups one word longer than the last of the answered ``levels``, per block."""
    import numpy as np
    import pyarrow as pa

    for row in text_rows(batches):
        local = row["numbers"].astype(np.int64)
        for level, folder in enumerate(levels):
            if level:
                *_, local = _neighbours(local, ids, row["breaks"], buckets)
            answers = answers_of(folder, row["block"])
            found = np.frombuffer(b"".join(answers["ids"].to_pylist()) if answers else b"", "<i8")
            if not len(found):
                local = np.full(len(local), -1, np.int64)
                ids = found
                break
            # Frequent groups are numbered afresh; the others can't be extended.
            number = np.where(found >= 0, np.cumsum(found >= 0) - 1, -1)
            local = np.where(local >= 0, number[local], -1)
            ids = found[found >= 0]
        left, right, counts, bucket, _ = _neighbours(local, ids, row["breaks"], buckets)
        edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        yield pa.RecordBatch.from_pylist(
            [
                {"block": row["block"], "bucket": int(bucket[a])} | {
                    name: values[a:b].tobytes() for name, values in (("left", left), ("right", right), ("counts", counts))
                }
                for a, b in zip(edges[:-1], edges[1:])
            ],
            schema=pa.schema(
                [("block", pa.int64()), ("bucket", pa.int32())] + [(c, pa.binary()) for c in ("left", "right", "counts")]
            ),
        )


def _groups(spark, folder: str) -> DataFrame:
    return spark.read.schema(GROUPS).parquet(folder).select(F.inline("groups"))


def _lowest_cut(words: int) -> Column:
    """(score, k, l, r) of the cut of a phrase with the lowest score, the first of equal ones."""
    cuts = [
        F.struct(
            F.expr(
                "cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) "
                f"div (cast(heads[{k - 1}] as decimal(18,0)) * cast(tails[{words - k - 1}] as decimal(18,0)))"
            ).alias("score"),
            F.lit(k).alias("k"), F.col("heads")[k - 1].alias("l"), F.col("tails")[words - k - 1].alias("r"),
        )
        for k in range(1, words)
    ]
    return F.array_min(F.array(*cuts))


def find_phrases(docs: DataFrame, max_words: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language of ``docs`` (doc_id, text, lang).

    Words are cut at spaces and tabs, pieces also at ``. , ; : ! ?`` and line
    ends; phrases don't cross pieces; A-Z count as a-z. A phrase has to occur
    ``least`` times. Its score is a*a/(l*r) in millionths, with ``a`` its occurrences and
    ``l`` and ``r`` those of the two parts of its lowest-scoring cut. Phrases
    with half of their occurrences inside one longer frequent phrase go.

    Returns (lang, rank, phrase, a, l, r, n, score); n counts the words of the
    language. Equal scores are ordered by a, then by phrase. Texts without a
    language count as ``und``; null and empty texts have no words; repeated
    rows count each; other columns are not read. Without frequent phrases the result is
    empty.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The text and language go first by their own names, so that other columns can't clash.
    blocks = word_blocks(docs.select("doc_id", "text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")), WORDS, key="lang")
    sizes = blocks.words.groupBy(F.col("key").alias("lang")).agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n")
    )
    levels = [answers_by_block(blocks.words, lambda table: _frequent_words(table, least), f"ids binary, {GROUPS}")]
    phrases = _groups(spark, levels[0]).select(
        "id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.col("n").alias("a"),
        F.array("n").alias("heads"), F.array("n").alias("tails"),
    )
    candidates = None
    for words in range(2, max_words + 1):
        answered = list(levels)
        pairs = blocks.texts.mapInArrow(
            lambda it, answered=answered: _extended(it, answered, buckets),
            "block long, bucket int, left binary, right binary, counts binary",
        )
        levels.append(answers_by_block(pairs, lambda table: _frequent_groups(table, least), f"ids binary, {GROUPS}"))
        longer = _groups(spark, levels[-1]).select("id", "left", "right", F.col("n").alias("longer_n"))
        if candidates is not None:
            around = longer.select(F.explode(F.array("left", "right")).alias("id"), "longer_n").groupBy("id").agg(
                F.max("longer_n").alias("around")
            )
            kept = phrases.join(around, "id", "left").where(
                F.coalesce(100 * F.col("around") < COVERED_PERCENT * F.col("a"), F.lit(True))
            )
            candidates.append(kept.select("lang", "phrase", "a", _lowest_cut(words - 1).alias("cut")))
        else:
            candidates = []
        head = phrases.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"), F.col("heads").alias("h"))
        tail = phrases.select(F.col("id").alias("right"), "last", F.col("tails").alias("t"))
        phrases = written(
            longer.join(head, "left").join(tail, "right").select(
                "id", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", F.col("longer_n").alias("a"),
                F.concat("h", F.array("longer_n")).alias("heads"), F.concat("t", F.array("longer_n")).alias("tails"),
            ),
            "phrases",
        )
    candidates.append(phrases.select("lang", "phrase", "a", _lowest_cut(max_words).alias("cut")))
    found = candidates[0]
    for more in candidates[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
