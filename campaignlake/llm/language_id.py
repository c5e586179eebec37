"""Language identification by compression.

Each language has a dictionary of its own text. A text is compressed with every
dictionary; the language whose dictionary makes it smallest is the prediction.
Where the best two are nearly as good, the prediction is marked as rejected.
"""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
SAMPLE_DOCS = 40
SAMPLE_CHARS = 1000
LEVEL = 6
# Long texts are compressed in pieces, so that the dictionary counts for all of them.
PIECE = 4096
MIN_MARGIN = 0.01


def fit_dictionaries(
    labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS
) -> dict[str, bytes]:
    """Dictionary text per language, from ``labelled`` (doc_id, text, lang).

    Each language gives the first ``sample_chars`` characters of at most about
    ``sample_docs`` documents, chosen by a hash of their id. That bounds the
    model, whatever the size of the table. Rows without a text or a language are
    left out. Languages come with the most frequent first, which decides between
    dictionaries that compress a text equally well.
    """
    rows = labelled.where("text is not null and lang is not null and lang != ''").withColumn("draw", F.xxhash64("doc_id"))
    first = Window.partitionBy("lang").orderBy("draw")
    limits = (
        rows.select("lang", "draw").withColumn("n", F.row_number().over(first)).where(F.col("n") <= sample_docs)
        .groupBy("lang").agg(F.max("draw").alias("limit"))
    )
    chosen = (
        rows.join(F.broadcast(limits), "lang").where("draw <= limit")
        .withColumn("n", F.row_number().over(first)).where(F.col("n") <= sample_docs)
        .select("lang", "draw", F.left("text", F.lit(sample_chars)).alias("text")).orderBy("lang", "draw", "text")
    )
    texts: dict[str, list[str]] = {r.lang: [] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    for row in chosen.collect():
        texts[row.lang].append(row.text)
    return {lang: "\n".join(parts).lower().encode("utf-8", "surrogatepass") for lang, parts in texts.items()}


def _predictions(batches, dictionaries: dict[str, bytes]):
    import pyarrow as pa
    import zstandard

    # Also finds numbers such as ½, so each find is looked at again.
    letter = re.compile(r"[^\W\d_]")
    compressors = []
    for text in dictionaries.values():
        content = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False))
    names = list(dictionaries)

    def predict(text: str | None) -> tuple[str, float]:
        if not names or not text or not any(m[0].isalpha() for m in letter.finditer(text)):
            return UNKNOWN, 0.0
        data = text.lower().encode("utf-8", "surrogatepass")
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), i) for i, c in enumerate(compressors))
        return names[sizes[0][1]], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    for batch in batches:
        found = [predict(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=[*batch.schema.names, "lang_pred", "score"],
        )


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], carry: list[str], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Predict the language of ``docs.text`` from the whole text alone.

    Returns the columns ``carry`` with ``lang_pred``, ``score`` (by which share
    the best dictionary beats the second, 0 to 1) and ``accepted``. A text that
    is null or has no letter is ``und`` with score 0 and not accepted; without
    any dictionary all texts are. ``carry`` may not hold a column of those names.
    """
    rows = docs.select(*(f"`{c}`" for c in carry), *([] if "text" in carry else ["text"]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    found = rows.mapInArrow(lambda it: _predictions(it, dictionaries), f"{schema}, lang_pred string, score double")
    accepted = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_margin)
    return found.select(*(f"`{c}`" for c in carry), "lang_pred", "score", accepted.alias("accepted"))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of the fit, to measure accuracy: a third of all ids."""
    text = F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % 3 == 1, F.lit(False))
