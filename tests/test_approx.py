"""Approximate cards checked against their stated error bounds."""

from __future__ import annotations

import decimal
import math

import pytest

from campaignlake.operators import dashboards_sql, models_sql
from campaignlake.operators.approx import approx_top_donors
from campaignlake.plans import jobs

from .helpers import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_approx_median_within_rank_bound(spark, folder):
    con = duck(folder)
    values = sorted(
        r[0] for r in con.execute(models_sql.with_models(
            "SELECT total_contributions FROM agg_indiv_contr_by_cand WHERE total_contributions IS NOT NULL"
        )).fetchall()
    )
    got = jobs.approx_median_indiv_contr_tot(spark, folder).collect()[0][0]
    n = len(values)
    target = math.ceil(n / 2)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks and min(abs(r - target) for r in ranks) <= n / 100


def check_top_bounds(exact: dict, got: list[tuple], total_abs, n=10, error=1 / 1000):
    slack = decimal.Decimal(str(error)) * total_abs
    ranked = sorted(exact.values(), key=lambda v: (v is None, -(v or 0)))
    tn = ranked[min(n, len(ranked)) - 1]
    names = [g[0] for g in got]
    assert len(names) == len(set(names)) == min(n, len(exact))
    for name, approx_total in got:
        assert exact[name] is not None and exact[name] >= tn - slack
        assert abs(approx_total - exact[name]) <= slack
    for name, value in exact.items():
        if value is not None and value > tn + slack:
            assert name in names


def test_approx_top_donors_bounds(spark, folder):
    con = duck(folder)
    rows = con.execute(models_sql.with_models(
        "SELECT name, SUM(transaction_amt), SUM(abs(transaction_amt)) FROM stg_individual_contributions GROUP BY name"
    )).fetchall()
    exact = {r[0]: r[1] for r in rows}
    total_abs = sum((r[2] or 0) for r in rows)
    got = [tuple(r) for r in jobs.approx_top_donors(spark, folder).collect()]
    check_top_bounds(exact, got, total_abs)
    # With ample error the exact top ten is also acceptable, and vice versa.
    exact_top = con.execute(dashboards_sql.TOP_TEN_DONORS).fetchall()
    check_top_bounds(exact, [tuple(r) for r in exact_top], total_abs)


def test_approx_top_donors_tiny_error_is_exact(spark):
    # Made-up donors, spread over several tasks, with a heavy name and ties.
    rows = [(f"D{i % 37}", decimal.Decimal(i % 11) - 3) for i in range(2000)] + [("BIG", decimal.Decimal(900))] * 5
    rows += [(None, decimal.Decimal(50))] * 3
    df = spark.createDataFrame(rows, "name string, transaction_amt decimal(14,2)").repartition(7)
    exact = {}
    for name, amt in rows:
        exact[name] = exact.get(name, 0) + amt
    got = [tuple(r) for r in approx_top_donors(df, n=10, error=1e-12).collect()]
    want = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
    assert got == [(k, decimal.Decimal(v).quantize(decimal.Decimal("0.01"))) for k, v in want]
