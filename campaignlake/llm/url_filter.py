"""Which pages to crawl or keep, judged by their URL alone.

Host and path rules decide first. They also label URLs for gradient-boosted
trees on lexical features, which judge every URL that no rule fits.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_URLS = 20_000
TREES, DEPTH = 10, 4
# Smoothing of a suffix's share of blocked URLs: as many URLs of average share.
PRIOR_URLS = 20

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "other_ratio", "entropy",
    "parameters", "fragment", "secure", "suffix_share", "suffix_urls",
]


@dataclass(frozen=True)
class Rule:
    """``site`` is a host followed by a path, such as ``example.org/news/``."""

    site: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.site.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for a null or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (page_id, url) with host, path and the longest rule that fits, with its verdict."""
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda r: (-len(r.site), r.site))
    fitting = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.site).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ranked]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return rows.withColumn("by_rule", F.coalesce(*fitting, none)).select("page_id", "url", "host", "path", "by_rule.*")


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def lexical_features(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the feature columns to ``pages`` (url, host, path); ``suffixes``: (suffix, suffix_share, suffix_urls)."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    shares = F.transform(letters, lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return (
        pages.withColumns({
            "suffix": _suffix(F.col("host")),
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "depth": count(F.col("path"), "/"),
            "labels": count(F.col("host"), "."),
            "digit_ratio": count(url, string.digits) / size,
            "other_ratio": 1 - count(url, string.ascii_letters + string.digits) / size,
            "entropy": entropy,
            "parameters": count(url, "=&"),
            "fragment": F.contains(url, F.lit("#")).cast("int"),
            "secure": url.startswith("https").cast("int"),
        })
        .join(suffixes, "suffix", "left")
        .fillna(0.5, ["suffix_share"])
        .fillna(0, ["suffix_urls"])
    )


@dataclass
class UrlModel:
    """Trees and suffix statistics; ``trees`` is None if all labels were the same, which is then ``only``."""

    suffixes: DataFrame
    trees: Transformer | None
    only: str

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add ``judged`` (allow or block) to ``pages`` (url, host, path)."""
        if self.trees is None:
            return pages.withColumn("judged", F.lit(self.only))
        found = self.trees.transform(lexical_features(pages, self.suffixes))
        return found.select(*pages.columns, F.when(F.col("prediction") > 0.5, "block").otherwise("allow").alias("judged"))


def fit_url_model(labelled: DataFrame, sample_urls: int = SAMPLE_URLS) -> UrlModel:
    """Learn from ``labelled`` (page_id, url, host, path, verdict).

    Suffix statistics cover all rows. The trees learn from about ``sample_urls``
    of them, chosen by a hash of the URL. Without both verdicts there is nothing
    to tell apart: the only one found, or else ``allow``, is given to every URL.
    """
    blocked = F.col("verdict") == "block"
    total, n_blocked = labelled.agg(F.count("*"), F.count_if(blocked)).first()
    share = n_blocked / max(total, 1)
    suffixes = labelled.groupBy(_suffix(F.col("host")).alias("suffix")).agg(
        ((F.count_if(blocked) + share * PRIOR_URLS) / (F.count("*") + PRIOR_URLS)).alias("suffix_share"),
        F.log1p(F.count("*")).alias("suffix_urls"),
    )
    if n_blocked in (0, total):
        return UrlModel(suffixes, None, "block" if n_blocked else "allow")
    per_million = min(1_000_000, sample_urls * 1_000_000 // total + 1)
    sample = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < per_million)
    rows = lexical_features(sample, suffixes).select(*FEATURES, blocked.cast("double").alias("label"))
    together = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(together.transform(rows))
    return UrlModel(suffixes, PipelineModel([together, trees]), "")


def judge_urls(pages: DataFrame, rules: list[Rule], sample_urls: int = SAMPLE_URLS) -> DataFrame:
    """Judge ``pages`` (page_id, url): returns page_id, host, path, rule and verdict.

    The longest fitting rule decides. Where none fits, ``rule`` is null and the
    trees decide, trained on the URLs that rules label. A null URL or one without
    ``://`` has an empty host and path and is judged by the trees. Other columns
    are not read.
    """
    ruled = with_rule(pages, rules)
    model = fit_url_model(ruled.where("rule is not null"), sample_urls)
    return model.judge(ruled).select("page_id", "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict"))
