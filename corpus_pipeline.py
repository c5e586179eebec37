"""From raw documents to token shards, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame. It
is written as Parquet and read again for the next stage, so a lost executor or a
stopped run costs one stage at most. All stages but the last return documents in
the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.llm import decontaminate, jobs, language_id, ngram_join, source_mixing, token_files
from campaignlake.session import written
from campaignlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those without letters or between two languages go."""
    # Columns named like those of the prediction step aside meanwhile.
    names = [f"document's {c}" if c.lower() in ("lang_pred", "score", "accepted") else c for c in docs.columns]
    carried = docs.withColumnsRenamed(dict(zip(docs.columns, names)))
    found = language_id.predict_language(carried, language_id.fit_dictionaries(docs), carry=names).where("accepted")
    return found.select(*(F.col(f"`{name}`").alias(c) for name, c in zip(names, docs.columns)))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word sequences."""
    return ngram_join.one_per_group(docs, width=5, threshold=0.8)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than 5% stands in a benchmark item."""
    # The text alone decides, so its hash stands for the document, which may lack an id.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontaminate.find_contamination(texts, read_table(spark, root, "benchmark"))
    dropped = found.where("contaminated").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, F.xxhash64(docs["text"]) == dropped["dropped"], "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn to the target shares of source, language and topic, rare ones more than once where needed."""
    drawn = source_mixing.mix(docs, jobs.MIXTURE, jobs.DRAWN, whole=True)
    return drawn.select(F.explode(F.expr("array_repeat(row, cast(copies as int))")).alias("row")).select("row.*")


def token_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the documents in binary shards; returns each document's place and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    return token_files.write_token_files(docs, tokenizer, jobs.END_ID).checksums()


STAGES = [
    ("known language", known_language),
    ("without near copies", without_near_copies),
    ("without benchmarks", without_benchmarks),
    ("mixed", mixed),
    ("token shards", token_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
