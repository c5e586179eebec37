"""Laws that tie the jobs together, checked on the test tables."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from campaignlake.operators import dashboards, marts, staging
from campaignlake.operators.ingest import find_rejects, parse_dataset_lines, top_level_lines
from campaignlake.plans import jobs
from campaignlake.plans.models import Models
from campaignlake.schemas import DATASETS
from campaignlake.sources.tables import read_codebooks, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def rows(df):
    return sorted(tuple("" if v is None else repr(v) for v in r) for r in df.collect())


def test_accepted_plus_rejected_equals_lines(spark, folder):
    lines = read_table(spark, folder, "bulk_lines")
    kept = lines.transform(top_level_lines).groupBy("file_code").count()
    expected = {r["file_code"]: r["count"] for r in kept.collect() if r["file_code"] is not None}
    rejects = {r["dataset"]: r["count"] for r in find_rejects(lines).groupBy("dataset").count().collect()}
    for code, n in expected.items():
        dataset = next(d for d in DATASETS.values() if d.file_code == code)
        parsed = parse_dataset_lines(lines, dataset)
        accepted = parsed.where(F.size("bad_columns") == 0).count()
        assert accepted + rejects.get(dataset.name, 0) == n == parsed.count()


def test_categories_sum_to_their_input(spark, folder):
    m = Models(spark, folder)
    total = m.agg_oper_exp_by_comm.agg(F.sum("transaction_amt")).first()[0]
    assert m.agg_oper_exp_categories.agg(F.sum("transaction_amt")).first()[0] == total


def test_multi_cycle_totals_equal_sum_of_single_cycles(spark, folder):
    m = Models(spark, folder)
    whole = {tuple(r[:5]): r[5] for r in m.agg_indiv_contr_by_cand.collect()}
    cycles = [r[0] for r in m.raw.individual_contributions.select("year").distinct().collect()]
    summed: dict = {}
    for cycle in cycles:
        one = marts.agg_indiv_contr_by_cand(
            m.stg_candidates.where(F.col("year") == cycle),
            m.raw.cand_comm_linkage.where(F.col("year") == cycle),
            m.stg_individual_contributions.where(F.col("year") == cycle),
        )
        for r in one.collect():
            key, value = tuple(r[:5]), r[5]
            # SUM semantics: NULLs are ignored; NULL only when every part is NULL.
            if summed.get(key) is None:
                summed[key] = value
            elif value is not None:
                summed[key] += value
    assert whole == summed


def test_literal_totals_equal_cycle_aware_on_one_cycle(spark, folder):
    m = Models(spark, folder)
    one = {name: getattr(m.raw, name).where(F.col("year") == 2024) for name in
           ("candidate_master", "cand_comm_linkage", "individual_contributions")}
    cand = staging.stg_candidates(one["candidate_master"], m.codebooks)
    indiv = staging.stg_individual_contributions(one["individual_contributions"], m.codebooks)
    aware = marts.agg_indiv_contr_by_cand(cand, one["cand_comm_linkage"], indiv)
    literal = marts.agg_indiv_contr_by_cand(cand, one["cand_comm_linkage"], indiv, join_on_cycle=False)
    assert rows(aware) == rows(literal)


def test_results_do_not_depend_on_partitioning(spark, folder):
    codebooks = read_codebooks(spark, folder)

    def build(parts):
        def raw(name):
            return read_table(spark, folder, name).repartition(parts)

        return marts.agg_indiv_contr_by_cand(
            staging.stg_candidates(raw("candidate_master"), codebooks),
            raw("cand_comm_linkage"),
            staging.stg_individual_contributions(raw("individual_contributions"), codebooks),
        )

    assert rows(build(1)) == rows(build(7))


def test_card_laws(spark, folder):
    m = Models(spark, folder)
    table = [tuple(r) for r in dashboards.oper_exp_by_cand_table(m.agg_oper_exp_by_cand).collect()]
    top = [(r["cand_name"], r["total"]) for r in dashboards.top_ten_oper_exp_by_cand(m.agg_oper_exp_by_cand).collect()]
    assert table[:10] == top
    both = {r["cand_recipient"]: (r["support"], r["oppose"]) for r in
            dashboards.candidate_support_oppose(m.fct_committee_contributions).collect()}
    for r in dashboards.total_comm_contr_to_cand(m.fct_committee_contributions).collect():
        assert both[r["cand_recipient"]][0] == r["total"]
    for r in dashboards.total_comm_contr_against_cand(m.fct_committee_contributions).collect():
        assert both[r["cand_recipient"]][1] == r["total"]
    by_state = {r["state"]: r["sum_indiv_contr"] for r in m.agg_indiv_contr_by_state.collect()}
    card = {r["state"]: r["total"] for r in dashboards.indiv_contr_by_state(m.agg_indiv_contr_by_state).collect()}
    assert card == by_state


def test_cycle_totals_add_up_to_table_counts(spark, folder):
    totals = jobs.cycle_totals_by_dataset(spark, folder).groupBy("dataset").agg(F.sum("n_rows")).collect()
    for dataset, n in totals:
        assert n == read_table(spark, folder, dataset).count()


def test_exact_median_is_a_mart_value(spark, folder):
    mart = Models(spark, folder).agg_indiv_contr_by_cand
    values = sorted(r[0] for r in mart.select("total_contributions").collect() if r[0] is not None)
    got = dashboards.median_indiv_contr_tot_among_cand(mart).first()[0]
    assert got == values[(len(values) + 1) // 2 - 1]
    assert isinstance(got, decimal.Decimal)


def test_cycle_scope_equals_filtering_the_inputs(spark, folder):
    scoped = Models(spark, folder, cycles=[2024]).agg_indiv_contr_by_cand
    m = Models(spark, folder)
    by_hand = marts.agg_indiv_contr_by_cand(
        m.stg_candidates.where(F.col("year") == 2024),
        m.raw.cand_comm_linkage.where(F.col("year") == 2024),
        m.stg_individual_contributions.where(F.col("year") == 2024),
    )
    assert rows(scoped) == rows(by_hand)


def test_cards_read_built_marts(spark, folder):
    from campaignlake.plans.build import build_marts
    from campaignlake.session import new_work_root

    warehouse = new_work_root(spark, "test-built")
    summary = {r["model"]: r["rows"] for r in build_marts(spark, folder, warehouse).collect()}
    built = Models(spark, folder, built_marts=warehouse)
    fresh = Models(spark, folder)
    for name, n in summary.items():
        assert getattr(built, name).count() == n
    assert rows(dashboards.top_contributors(built.fct_committee_contributions)) == rows(
        dashboards.top_contributors(fresh.fct_committee_contributions)
    )
    assert rows(built.agg_indiv_contr_by_cand) == rows(fresh.agg_indiv_contr_by_cand)


def test_candidate_filter_reaches_the_clustered_mart(spark, sf001):
    import contextlib
    import io

    from campaignlake.plans.build import build_marts
    from campaignlake.session import new_work_root

    warehouse = new_work_root(spark, "test-clustered")
    build_marts(spark, sf001, warehouse).collect()
    fct = Models(spark, sf001, built_marts=warehouse).fct_committee_contributions
    name = fct.select("cand_recipient").where("cand_recipient IS NOT NULL").first()[0]
    card = dashboards.total_comm_contr_to_cand(fct, candidate=name)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        card.explain(mode="formatted")
    assert "In(cand_recipient" in out.getvalue() or "EqualTo(cand_recipient" in out.getvalue()
    # Within each written file the rows are sorted by candidate name.
    import glob

    import pyarrow.parquet as pq

    folder = f"{warehouse}/marts/fct_committee_contributions".removeprefix("file:")
    files = glob.glob(f"{folder}/*.parquet")
    total = 0
    for path in files:
        names = pq.read_table(path, columns=["cand_recipient"]).column(0).to_pylist()
        present = [n for n in names if n is not None]
        assert present == sorted(present)
        total += len(names)
    assert files and total == fct.count()
