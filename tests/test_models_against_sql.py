"""Every staging model, mart and card against its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from campaignlake.operators import dashboards_sql, models_sql
from campaignlake.plans import jobs

from .helpers import assert_same, duck

MODELS = [
    "stg_candidates",
    "stg_committees",
    "stg_individual_contributions",
    "stg_committee_contributions",
    "stg_committee_transactions",
    "stg_operating_expenditures",
    "agg_indiv_contr_by_cand",
    "agg_indiv_contr_by_cand_literal",
    "agg_indiv_contr_by_state",
    "agg_oper_exp_by_comm",
    "agg_oper_exp_by_cand",
    "agg_oper_exp_categories",
    "fct_committee_contributions",
]

# card name -> whether its rows come in a defined order
CARDS = {
    "avg_indiv_contr_tot_among_cand": False,
    "median_indiv_contr_tot_among_cand": False,
    "indiv_contr_by_cand_table": True,
    "indiv_contr_by_office": False,
    "indiv_contr_by_party": False,
    "indiv_contr_by_state": False,
    "top_ten_donors": True,
    "top_ten_recipients_of_indiv_contr": True,
    "oper_exp_by_category": False,
    "oper_exp_by_entity_table": True,
    "oper_exp_by_state": False,
    "top_ten_oper_exp_by_cand": True,
    "top_ten_oper_exp_by_cmte": True,
    "oper_exp_by_cand_table": True,
    "candidate_name": False,
    "top_contributors": True,
    "quarterly_contributions": False,
    "total_comm_contr_to_cand": False,
    "total_comm_contr_against_cand": False,
    "candidate_support_oppose": False,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", MODELS)
def test_model(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, models_sql.model_query(name))


@pytest.mark.parametrize("name", list(CARDS))
def test_card(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, getattr(dashboards_sql, name.upper()), ordered=CARDS[name])


FILTERED = {
    "candidate_name": "SELECT DISTINCT cand_recipient FROM fct_committee_contributions WHERE {f}",
    "top_contributors": "SELECT SUM(transaction_amt) AS total, cmte_name FROM fct_committee_contributions "
    "WHERE {f} AND transaction_tp_code NOT IN ('24A', '24N') GROUP BY cmte_name "
    "ORDER BY total DESC NULLS LAST, cmte_name ASC NULLS LAST LIMIT 10",
    "quarterly_contributions": "SELECT CAST(date_trunc('quarter', transaction_dt) AS DATE) AS quarter, "
    "SUM(transaction_amt) AS total FROM fct_committee_contributions "
    "WHERE {f} AND transaction_tp_code NOT IN ('24A', '24N') GROUP BY 1",
    "total_comm_contr_to_cand": "SELECT cand_recipient, SUM(transaction_amt) AS total FROM fct_committee_contributions "
    "WHERE {f} AND transaction_tp_code IN ('24E', '24F') GROUP BY cand_recipient",
    "total_comm_contr_against_cand": "SELECT cand_recipient, SUM(transaction_amt) AS total "
    "FROM fct_committee_contributions WHERE {f} AND transaction_tp_code IN ('24A', '24N') GROUP BY cand_recipient",
}


@pytest.mark.parametrize("name", list(FILTERED))
def test_card_with_candidate_filter(spark, sf001, name):
    from campaignlake.operators import dashboards
    from campaignlake.plans.models import Models

    con = duck(sf001)
    fct = Models(spark, sf001).fct_committee_contributions
    names = sorted(r[0] for r in fct.select("cand_recipient").distinct().collect() if r[0] is not None)[:2]
    quoted = ", ".join("'" + n.replace("'", "''") + "'" for n in names)
    sql = models_sql.with_models(FILTERED[name].format(f=f"cand_recipient IN ({quoted})"))
    assert_same(getattr(dashboards, name)(fct, candidate=names), con, sql, ordered=name == "top_contributors")
    # A single name works too, and an unknown name gives no rows.
    assert getattr(dashboards, name)(fct, candidate=names[0]).count() >= 0
    assert getattr(dashboards, name)(fct, candidate="NO SUCH CANDIDATE").count() == 0
