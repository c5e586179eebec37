"""Categories of operating expenditures that were filed without one."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are hashed to this many places, which bounds the model per category.
PLACES = 1 << 15
OTHER = "Other"


def _words() -> Column:
    """The words of the purpose, and the payee's name as one word of its own."""
    purpose = F.split(F.upper(F.coalesce("purpose", F.lit(""))), r"[^\p{L}\p{N}]+")
    payee = F.regexp_replace(F.upper(F.trim(F.coalesce("name", F.lit("")))), r"\s+", " ")
    payee = F.when(payee != "", F.array(F.concat(F.lit("payee "), payee))).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array_remove(purpose, ""), payee)


def categorize_expenditures(expenditures: DataFrame) -> DataFrame:
    """Each expenditure with its category; one that has none gets the likeliest.

    What purposes and payees go with which category is learned from all rows that
    have one, by naive Bayes. ``Other`` is kept where it was filed but never
    given, as it does not say what the money was for. ``inferred`` marks the given
    categories and ``confidence`` is the model's probability for them, NULL for filed ones.
    A row with neither purpose nor payee gets the most frequent category. Without
    any row to learn from, missing categories stay NULL. Repeated rows of a
    ``sub_id`` count once.
    """
    rows = expenditures.select(
        "sub_id", "cmte_id", "year", "name", "purpose", "transaction_amt",
        F.nullif(F.trim("category_desc"), F.lit("")).alias("filed"),
    ).dropDuplicates(["sub_id"])
    vectors = HashingTF(numFeatures=PLACES, inputCol="words", outputCol="features")
    known = rows.where(F.col("filed") != OTHER).groupBy("filed", _words().alias("words")).agg(F.count("*").cast("double").alias("n"))
    index = StringIndexer(inputCol="filed", outputCol="label").fit(known)
    kept = ["sub_id", "cmte_id", "year", "name", "purpose", "transaction_amt"]
    if not index.labels:
        nothing = F.lit(None).cast("double").alias("confidence")
        return rows.select(*kept, F.col("filed").alias("category_desc"), F.lit(False).alias("inferred"), nothing)
    model = NaiveBayes(weightCol="n").fit(vectors.transform(index.transform(known)))
    judged = model.transform(vectors.transform(rows.withColumn("words", _words())))
    labels = F.array(*(F.lit(label) for label in index.labels))
    likeliest = F.get(labels, F.col("prediction").cast("int"))
    missing = F.col("filed").isNull()
    return judged.select(
        *kept,
        F.coalesce("filed", likeliest).alias("category_desc"),
        missing.alias("inferred"),
        F.when(missing, F.array_max(vector_to_array("probability"))).alias("confidence"),
    )
