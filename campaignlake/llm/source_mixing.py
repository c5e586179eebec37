"""Mixing documents to target shares of source, language and topic.

The tokens of the corpus are summed per combination of the three. Iterative
proportional fitting scales these sums to the target shares of one column after
the other until all hold at once, with grouped sums and joins, so every category
has a target of its own however many there are. The ratio of fitted to present
tokens is the weight of a combination. Documents are drawn in proportion to it,
those of rare categories more than once where the targets need more of them than
there is.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from ..session import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPICS = 8
BUCKETS = 1024
# Numbers that sum up a text's use of words.
FEATURES = 32
# Fitting ends when a round moves less than this share of all tokens.
TOLERANCE = 1e-3
ROUNDS = 100


def _with_profiles(batches):
    """Replace each whole text by the number of its words and a short vector of how it uses them."""
    import numpy as np
    import pyarrow as pa
    from xxhash import xxh32_intdigest

    signs = np.random.default_rng(0).choice([-1.0, 1.0], (BUCKETS, FEATURES)) / np.sqrt(FEATURES)
    for batch in batches:
        profiles, tokens = np.zeros((batch.num_rows, FEATURES), np.float32), []
        for i, text in enumerate(batch.column("text")):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            hashes = np.fromiter(map(xxh32_intdigest, words), np.int64, len(words))
            shares = np.bincount(hashes % BUCKETS, minlength=BUCKETS) / max(1, len(words))
            profiles[i] = np.sqrt(shares) @ signs
            tokens.append(len(words))
        ends = pa.array(np.arange(0, profiles.size + 1, FEATURES), pa.int32())
        keep = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in keep), pa.array(tokens, pa.int64()), pa.ListArray.from_arrays(ends, profiles.ravel())],
            names=[*keep, "n_tokens", "profile"],
        )


def describe(docs: DataFrame, whole: bool = False) -> DataFrame:
    """(doc_id, draw, source, lang, n_tokens, topic) of every document, written to the work folder.

    ``draw`` is a number from 0 to 1 fixed by id and text, so a repeated run
    draws the same documents. Tokens are counted as words. Topics are groups of
    documents that use words alike, by k-means over all documents; texts without
    words have none. With ``whole``, a column ``row`` holds all columns of the
    document as they are.
    """
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    row = [F.struct(*docs.columns).alias("row")] if whole else []
    rows = docs.select(F.col("doc_id").cast("long"), draw.alias("draw"), "source", "lang", *row, "text")
    schema = StructType(rows.drop("text").schema.fields).add("n_tokens", "long").add("profile", ArrayType(FloatType()))
    profiled = written(rows.mapInArrow(_with_profiles, schema), "profiles")
    vectors = profiled.withColumn("features", array_to_vector("profile")).drop("profile")
    with_words = vectors.where("n_tokens > 0").select("features")
    if with_words.isEmpty():
        return vectors.drop("features").withColumn("topic", F.lit(None).cast("string"))
    # The row-wise solver also takes fewer different texts than topics.
    found = KMeans(k=TOPICS, seed=1, solver="row").fit(with_words).transform(vectors)
    topic = F.when(F.col("n_tokens") > 0, F.concat(F.lit("topic"), F.col("prediction")))
    return found.withColumn("topic", topic).drop("features", "prediction")


def combinations(described: DataFrame, columns: list[str]) -> DataFrame:
    """Tokens of every combination of categories that occurs: the columns and n_tokens."""
    return written(described.groupBy(*columns).agg(F.sum("n_tokens").alias("n_tokens")), "combinations")


def flattened_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Targets that lift rare categories, (category, share): the present tokens to the power ``exponent``.

    Missing categories (null) are one category. Shares needn't add up to 1.
    """
    sums = cells.groupBy(F.col(column).alias("category")).agg(F.sum("n_tokens").alias("n"))
    return sums.select("category", F.pow("n", F.lit(exponent)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Scale the tokens of ``cells`` until those of each column have the target shares; adds ``weight``.

    ``cells`` has one row per combination, ``targets`` names (category, share) per
    column. Only the ratios of shares count. Categories without tokens can't get
    any; their share goes to the others of the column. Categories without a target
    get none. Where targets contradict each other, those of the last column hold.
    ``weight`` is the fitted share of a combination over its present one; without
    tokens it is 1.
    """
    fitted = cells.withColumn("fitted", F.col("n_tokens").cast("double"))
    for column, shares in targets.items():
        own = shares.select(F.col("category").alias("_category"), F.col("share").cast("double").alias(f"_{column}"))
        fitted = fitted.join(own, fitted[column].eqNullSafe(own["_category"]), "left").drop("_category").fillna(0.0, [f"_{column}"])
    fitted = written(fitted, "raked")
    present = fitted.agg(F.sum("n_tokens")).first()[0]
    if not present:
        return cells.withColumn("weight", F.lit(1.0))
    for _ in range(ROUNDS):
        fitted = fitted.withColumn("_before", F.col("fitted"))
        for column in targets:
            factor = F.when(F.sum("fitted") > 0, F.max(f"_{column}") / F.sum("fitted")).otherwise(0.0)
            factors = fitted.groupBy(F.col(column).alias("_category")).agg(factor.alias("_factor"))
            scaled = fitted.join(factors, fitted[column].eqNullSafe(factors["_category"]))
            fitted = written(scaled.withColumn("fitted", F.col("fitted") * F.col("_factor")).drop("_category", "_factor"), "raked")
        # The first round starts from tokens, later ones from shares; only their proportions matter.
        total, before = fitted.agg(F.sum("fitted"), F.sum("_before")).first()
        if not total:
            raise ValueError("no combination has a target in every column")
        moved = fitted.agg(F.sum(F.abs(F.col("fitted") / total - F.col("_before") / before))).first()[0]
        if moved < tolerance:
            break
    weight = F.when(F.col("n_tokens") > 0, F.col("fitted") / total * present / F.col("n_tokens")).otherwise(1.0)
    return fitted.select(*cells.columns, weight.alias("weight"))


def sample(described: DataFrame, weights: DataFrame, columns: list[str], drawn: float) -> DataFrame:
    """Add weight, probability, ``copies`` and ``selected`` to the described documents.

    About the share ``drawn`` of all tokens is drawn. A document whose weight asks
    for more than one copy gets them. Texts without words stay, once.
    """
    # The table of weights is read from files, so it is broadcast only if they are small.
    keys = weights.select(*(F.col(c).alias(f"_{c}") for c in columns), "weight")
    same = [described[c].eqNullSafe(keys[f"_{c}"]) for c in columns]
    found = described.join(keys, same, "left")
    expected = F.when(F.col("n_tokens") > 0, F.col("weight") * drawn).otherwise(1.0)
    copies = F.floor(expected) + (F.col("draw") < expected - F.floor(expected)).cast("long")
    return found.select(
        *described.columns, F.when(F.col("n_tokens") > 0, F.col("weight")).otherwise(1.0).alias("weight"),
        F.least(expected, F.lit(1.0)).alias("probability"), copies.alias("copies"), (copies > 0).alias("selected"),
    )


def mix(docs: DataFrame, exponents: dict[str, float], drawn: float, whole: bool = False) -> DataFrame:
    """Draw from ``docs`` (doc_id, text, source, lang) so that rare sources, languages and topics weigh more.

    ``exponents`` names the columns and how strongly each is flattened (1: as it
    is, 0: all alike), ``drawn`` the tokens to draw as a share of all. Returns one
    row per document: doc_id, source, lang, topic, n_tokens, weight, probability
    (of being drawn at all), ``copies`` (how often it is drawn) and ``selected``;
    with ``whole`` also ``row``, the document itself. Rows without a category form
    one of their own. Rows that repeat id and text share their fate.
    """
    described = describe(docs, whole)
    cells = combinations(described, list(exponents))
    weights = rake(cells, {c: flattened_shares(cells, c, e) for c, e in exponents.items()})
    return sample(described, written(weights, "weights"), list(exponents), drawn)
