"""Column helpers: decodes, the optional name filter and ranked ordering."""

from __future__ import annotations

from pyspark.sql import functions as F

from campaignlake.codes import AMNDT_IND_LABELS
from campaignlake.functions.columns import decode, decode_keep, names_filter, top_order
from campaignlake.functions.parsing import names_where


def test_decodes(spark):
    df = spark.createDataFrame([("N",), ("A",), ("T",), ("X",), (None,)], "c string")
    strict = [r[0] for r in df.select(decode("c", AMNDT_IND_LABELS)).collect()]
    keep = [r[0] for r in df.select(decode_keep("c", AMNDT_IND_LABELS)).collect()]
    assert strict == ["New", "Amendment", "Termination", None, None]
    assert keep == ["New", "Amendment", "Termination", "X", None]


def test_names_filter(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "n string")
    assert df.where(names_filter("n", None)).count() == 3
    assert [r[0] for r in df.where(names_filter("n", "B")).collect()] == ["B"]
    assert sorted(r[0] for r in df.where(names_filter("n", ["A", "B"])).collect()) == ["A", "B"]
    assert df.where(names_filter("n", [])).count() == 0


def test_top_order_breaks_ties_and_puts_nulls_last(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", None), ("d", 9)], "k string, t int")
    assert [tuple(r) for r in df.orderBy(*top_order("t", "k")).collect()] == [
        ("d", 9), ("a", 5), ("b", 5), (None, 5), ("c", None)
    ]


def test_names_where_keeps_order_and_gives_empty_arrays(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 1)], "a int, b int")
    got = [list(r[0]) for r in df.select(names_where([("a", F.col("a") == 1), ("b", F.col("b") == 1)])).collect()]
    assert got == [["a"], [], ["a", "b"]]
