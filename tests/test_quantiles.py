"""Exact discrete quantiles against sorting in Python."""

from __future__ import annotations

import decimal
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from campaignlake.functions.quantiles import discrete_quantile


def python_quantile(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[max(1, math.ceil(q * len(vals))) - 1]


def test_lower_middle_for_even_count(spark):
    df = spark.createDataFrame([(decimal.Decimal(v),) for v in (1, 2, 3, 10)], "v decimal(24,2)")
    assert discrete_quantile(df, "v", 0.5) == decimal.Decimal("2.00")


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=50)), max_size=60),
    st.sampled_from([0.5, 0.1, 0.9, 1.0]),
)
def test_matches_sorting(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(3)
    # A small accuracy forces wide brackets and the widening path.
    assert discrete_quantile(df, "v", q, accuracy=4) == python_quantile(values, q)
    assert discrete_quantile(df, "v", q) == python_quantile(values, q)
