"""Rules for hosts and paths, and the trees that judge the other URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from campaignlake.llm.jobs import URL_RULES
from campaignlake.llm.url_filter import fit_url_model, judge_urls, with_rule

CASES = [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/1#a", "example.net", "/de/1", "net/", "block"),
    ("http://example.net", "example.net", "", None, None),
    ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
    ("x://www.example.com/de/", "www.example.com", "/de/", "example.com/de/", "block"),
    ("https://some.org/fr/?", "some.org", "/fr/", "org/fr/", "allow"),
    ("https://some.org?u=http://a.net/", "some.org", "", None, None),
    ("no scheme.net/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "h") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    found = with_rule(pages, URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [c[1:] for c in CASES]
    judged = judge_urls(pages, URL_RULES).orderBy("page_id").collect()
    assert [r.page_id for r in judged] == list(range(len(CASES)))
    assert all(r.verdict in ("allow", "block") for r in judged)


def test_trees_learn_held_out_urls(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("page_id"),
        F.when(F.col("id") % 2 == 0, F.format_string("http://a%d.example.com/news/%d", "id", "id"))
        .otherwise(F.format_string("http://x.example.com/?id=%d&session=%s&ref=%d", "id", F.md5(F.col("id").cast("string")), "id")).alias("url"),
    )
    pages = with_rule(rows, []).withColumn("verdict", F.when(F.col("page_id") % 2 == 0, "allow").otherwise("block"))
    model = fit_url_model(pages.where("page_id % 3 != 0"))
    right = model.judge(pages.where("page_id % 3 = 0")).agg(F.avg((F.col("judged") == F.col("verdict")).cast("int"))).first()[0]
    assert right > 0.99


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, URL_RULES).collect() == []
    one = spark.createDataFrame([(1, "http://a.com/"), (1, "http://b.net/")], "page_id long, url string")
    assert {(r.host, r.verdict) for r in judge_urls(one, URL_RULES).collect()} == {("a.com", "block"), ("b.net", "block")}
