"""The operators applied to the tables of one folder.

Each job takes the session and the folder, reads the whole table it is meant
for, and returns one row per document, page or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import decontaminate, language_id, neighbour_graph, ngram_join, personal_data, phrases, ranked_search, repeated_text, secret_scan, source_mixing, token_files, url_filter, word_encoding

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# How far the mixture moves from the present shares of each column towards equal ones.
MIXTURE = {"source": 0.9, "lang": 0.9, "topic": 0.9}
DRAWN = 0.85

URL_RULES = [
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
]


def token_shards(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token shards; return where each one lies and its checksum, read from the shards."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_files.write_token_files(read_table(spark, root, "documents"), tokenizer, END_ID).checksums()


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word sequences."""
    found = ngram_join.near_duplicates(read_table(spark, root, "documents"), width=3, threshold=0.9)
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document in a mixture that lifts rare sources, languages and topics, and whether it is drawn."""
    return source_mixing.mix(read_table(spark, root, "documents"), MIXTURE, DRAWN).drop("draw")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes and more that stand earlier in the corpus."""
    found = repeated_text.remove_repeats(read_table(spark, root, "documents"), length=100)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out third of the ids."""
    docs = read_table(spark, root, "documents")
    dictionaries = language_id.fit_dictionaries(docs.where(~language_id.held_out("doc_id")))
    found = language_id.predict_language(docs, dictionaries, carry=["doc_id"])
    return found.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, 13 or more in a row."""
    found = decontaminate.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", F.col("contaminated"), "items")


def _span_report(found: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    base = F.filter("found", lambda s: s["kind"].isin(base_kinds))
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in base_kinds),
        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("found")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents hold e-mail and network addresses, card, phone, account and identity numbers."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return _span_report(found, [k.name for k in personal_data.BASE_KINDS])


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents hold passwords, keys and tokens."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    return _span_report(found, [r.kind for r in secret_scan.BASE_RULES])


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, found over the neighbour graph of all."""
    vectors = neighbour_graph.usable(read_table(spark, root, "embeddings"))
    return neighbour_graph.build_graph(vectors, k=10).search(vectors.where("vec_id % 100 = 0"), k=10)


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of two and three words that stand out most in each language."""
    return phrases.find_phrases(read_table(spark, root, "documents"), max_words=3, least=10, top=2000)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents closest to each benchmark item by their words."""
    index = ranked_search.build_index(read_table(spark, root, "documents"))
    return index.search(read_table(spark, root, "benchmark").select("item_id", "text"), k=50)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and digest of the text decoded from them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoded = word_encoding.encode_documents(read_table(spark, root, "documents"), tokenizer)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return word_encoding.decode_documents(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
