"""Line cleaning on arbitrary bytes against Python's UTF-8 decoding."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaignlake.functions.text import decode_line

# Fragments that exercise the rules: invalid and truncated UTF-8 sequences,
# surrogates, a genuine U+FFFD, quotes, commas and pipes.
FRAGMENTS = [
    b"a", b"Z", b" ", b"|", b",", b",|", b'"', b"'", b"\xe9", b"\xc3", b"\xc3\xa9", b"\xe2\x82",
    b"\xe2\x82\xac", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf0\x9f\x98\x80", b"\xf0\x9f", b"\xef\xbf\xbd", b"\xff",
]


def python_clean(raw: bytes) -> str:
    return raw.decode("utf-8", "ignore").replace(",|", "|").replace('"', "").replace("'", "")


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(b"".join), min_size=1, max_size=40))
def test_decode_line_matches_python(spark, lines):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(lines)], "i int, line binary")
    got = {r["i"]: r["text"] for r in df.select("i", decode_line(F.col("line")).alias("text")).collect()}
    assert [got[i] for i in range(len(lines))] == [python_clean(b) for b in lines]
