"""Jobs over a folder of raw tables: one function per model, mart and card.

Every job takes the session and the folder holding the raw tables
(``<root>/<table>.parquet``) and returns a DataFrame. Staging jobs and cards
return lazy plans. Mart jobs rebuild their mart as a Parquet table in a fresh
folder under the session's checkpoint folder and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    amendments, approx, blocs, categories, dashboards, donors, flows, giving_waves, influence, money_origin,
    quality, races, reconcile, totals,
)
from ..operators import spending_breaks as breaks
from ..operators.ingest import union_cycles as select_cycles
from ..schemas import DATASETS, TRANSACTION_TABLES
from ..session import ensure_checkpoint_dir, new_work_root
from ..sources import archives, metadata
from ..sources.tables import read_codebooks, read_table, try_read_table
from . import build, dictionary_load, ingest, publish, refresh
from .models import Models
from .store import write_table

# Run parameters used when the jobs below are run without a scheduler.
AS_OF = dt.date(2024, 6, 1)
RUN_DATE = "2024-06-01"


def _mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = getattr(Models(spark, root), name)
    return write_table(df, f"{new_work_root(spark, 'marts')}/{name}")


# Staging views ------------------------------------------------------------


def stg_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_candidates


def stg_committees(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_committees


def stg_individual_contributions(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_individual_contributions


def stg_committee_contributions(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_committee_contributions


def stg_committee_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_committee_transactions


def stg_operating_expenditures(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stg_operating_expenditures


# Marts (written as fully rebuilt tables) ----------------------------------


def agg_indiv_contr_by_cand(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "agg_indiv_contr_by_cand")


def agg_indiv_contr_by_cand_literal(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "agg_indiv_contr_by_cand_literal")


def agg_indiv_contr_by_state(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "agg_indiv_contr_by_state")


def agg_oper_exp_by_comm(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "agg_oper_exp_by_comm")


def agg_oper_exp_by_cand(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "agg_oper_exp_by_cand")


def agg_oper_exp_categories(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "agg_oper_exp_categories")


def fct_committee_contributions(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "fct_committee_contributions")


# Individual-contribution cards --------------------------------------------


def avg_indiv_contr_tot_among_cand(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.avg_indiv_contr_tot_among_cand(Models(spark, root).agg_indiv_contr_by_cand)


def median_indiv_contr_tot_among_cand(spark: SparkSession, root: str) -> DataFrame:
    # Two passes over the mart: checkpoint it so the joins run once.
    ensure_checkpoint_dir(spark)
    mart = Models(spark, root).agg_indiv_contr_by_cand.checkpoint()
    return dashboards.median_indiv_contr_tot_among_cand(mart)


def indiv_contr_by_cand_table(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.indiv_contr_by_cand_table(Models(spark, root).agg_indiv_contr_by_cand)


def indiv_contr_by_office(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.indiv_contr_by_office(Models(spark, root).agg_indiv_contr_by_cand)


def indiv_contr_by_party(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.indiv_contr_by_party(Models(spark, root).agg_indiv_contr_by_cand)


def indiv_contr_by_state(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.indiv_contr_by_state(Models(spark, root).agg_indiv_contr_by_state)


def top_ten_donors(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.top_ten_donors(Models(spark, root).stg_individual_contributions)


def top_ten_recipients_of_indiv_contr(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.top_ten_recipients_of_indiv_contr(Models(spark, root).agg_indiv_contr_by_cand)


# Operating-expenditure cards ----------------------------------------------


def oper_exp_by_category(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.oper_exp_by_category(Models(spark, root).agg_oper_exp_categories)


def oper_exp_by_entity_table(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.oper_exp_by_entity_table(Models(spark, root).agg_oper_exp_by_cand)


def oper_exp_by_state(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.oper_exp_by_state(Models(spark, root).agg_oper_exp_by_cand)


def top_ten_oper_exp_by_cand(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.top_ten_oper_exp_by_cand(Models(spark, root).agg_oper_exp_by_cand)


def top_ten_oper_exp_by_cmte(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.top_ten_oper_exp_by_cmte(Models(spark, root).agg_oper_exp_by_comm)


def oper_exp_by_cand_table(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.oper_exp_by_cand_table(Models(spark, root).agg_oper_exp_by_cand)


# Committee-contribution cards ---------------------------------------------


def candidate_name(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.candidate_name(Models(spark, root).fct_committee_contributions)


def top_contributors(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.top_contributors(Models(spark, root).fct_committee_contributions)


def quarterly_contributions(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.quarterly_contributions(Models(spark, root).fct_committee_contributions)


def total_comm_contr_to_cand(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.total_comm_contr_to_cand(Models(spark, root).fct_committee_contributions)


def total_comm_contr_against_cand(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.total_comm_contr_against_cand(Models(spark, root).fct_committee_contributions)


def candidate_support_oppose(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.candidate_support_oppose(Models(spark, root).fct_committee_contributions)


def publish_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Every card of the dashboards, computed from one build of the marts and published together."""
    return publish.publish_dashboards(spark, root, new_work_root(spark, "dashboards"))


# Ingest ------------------------------------------------------------------


def _ingest(spark: SparkSession, root: str, dataset: str, landed: str = "bulk_lines") -> DataFrame:
    lines = read_table(spark, root, landed)
    return ingest.ingest_dataset(lines, dataset, new_work_root(spark, "warehouse"))


def ingest_individual_contributions(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "individual_contributions")


def ingest_committee_contributions(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "committee_contributions")


def ingest_operating_expenditures(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "operating_expenditures")


def ingest_candidate_master(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "candidate_master")


def ingest_committee_master(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "committee_master")


def ingest_cand_comm_linkage(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "cand_comm_linkage")


def ingest_candidate_summary(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "candidate_summary", "release_lines")


def ingest_congressional_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "congressional_campaigns", "release_lines")


def ingest_pac_summary(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "pac_summary", "release_lines")


def ingest_committee_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "committee_transactions", "release_lines")


# The datasets whose archives land together as ``bulk_lines``.
BULK_DATASETS = (
    "individual_contributions",
    "committee_contributions",
    "operating_expenditures",
    "candidate_master",
    "committee_master",
    "cand_comm_linkage",
)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "bulk_lines")
    datasets = [DATASETS[name] for name in BULK_DATASETS]
    quarantine = ingest.quarantine_rejects(lines, new_work_root(spark, "warehouse"), datasets)
    return quarantine.select("archive", "member", "line_no", "bad_columns")


def load_archives_by_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Load the archives of every dataset that the dictionaries declare; counts per column."""
    lines = read_table(spark, root, "bulk_lines").unionByName(read_table(spark, root, "release_lines"))
    return dictionary_load.load_by_dictionary(
        lines, read_table(spark, root, "dictionaries"), new_work_root(spark, "warehouse"), AS_OF, RUN_DATE
    )


def discover_archives(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "bulk_lines")
    return archives.discover_archives(lines, AS_OF, RUN_DATE)


# Raw-table operations ------------------------------------------------------


def union_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Cycles 2022 and 2024 of individual contributions, every row kept."""
    return select_cycles(read_table(spark, root, "individual_contributions"), [2022, 2024])


def cycle_totals_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    return totals.cycle_totals_by_dataset({name: read_table(spark, root, name) for name in TRANSACTION_TABLES})


def late_filings_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed in a cycle but dated in an earlier one, per table and cycle."""
    return totals.late_filings_by_cycle({name: read_table(spark, root, name) for name in TRANSACTION_TABLES})


# Help pages ------------------------------------------------------------------


def extract_codebook_rows(spark: SparkSession, root: str) -> DataFrame:
    return metadata.extract_codebook_rows(read_table(spark, root, "meta_pages"))


def extract_dictionary_rows(spark: SparkSession, root: str) -> DataFrame:
    return metadata.extract_dictionary_rows(read_table(spark, root, "meta_pages"))


def derive_dataset_schemas(spark: SparkSession, root: str) -> DataFrame:
    return metadata.derive_dataset_schemas(metadata.extract_dictionary_rows(read_table(spark, root, "meta_pages")))


# Data quality ----------------------------------------------------------------


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(read_table(spark, root, "candidate_master"), ["cand_id"])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    mart = Models(spark, root).agg_indiv_contr_by_cand
    return quality.check_not_null(mart, ["cand_name", "party", "total_contributions"])


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    models = Models(spark, root)
    return quality.check_relationships(
        models.raw.individual_contributions, "rpt_tp", models.codebooks.lookup("report_types"), "rpt_tp_code"
    )


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    mart = Models(spark, root).agg_indiv_contr_by_cand
    return quality.check_accepted_values(mart, "cand_office", quality.ACCEPTED_OFFICES)


def check_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_duplicate_candidates(Models(spark, root).agg_indiv_contr_by_cand)


def check_unknown_candidates(spark: SparkSession, root: str) -> DataFrame:
    models = Models(spark, root)
    return quality.check_unknown_candidates(models.agg_indiv_contr_by_cand, models.raw.candidate_master)


def check_negative_totals(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_negative_totals(Models(spark, root).agg_indiv_contr_by_cand)


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    found = {spec.table: try_read_table(spark, root, spec.table) for spec in quality.SOURCE_CHECKS}
    tables = {name: df for name, df in found.items() if df is not None}
    return quality.source_quality_report(tables, read_table(spark, root, "codebooks"))


def mart_quality_report(spark: SparkSession, root: str) -> DataFrame:
    models = Models(spark, root)
    marts = new_work_root(spark, "marts")
    by_cand = write_table(models.agg_indiv_contr_by_cand, f"{marts}/agg_indiv_contr_by_cand")
    categories = write_table(models.agg_oper_exp_categories, f"{marts}/agg_oper_exp_categories")
    return quality.mart_quality_report(by_cand, categories, models.raw.candidate_master)


# Approximate cards ------------------------------------------------------------


def approx_median_indiv_contr_tot(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_median_indiv_contr_tot(Models(spark, root).agg_indiv_contr_by_cand)


def approx_top_donors(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_donors(Models(spark, root).stg_individual_contributions)


# Daily rebuild -------------------------------------------------------------------


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    return build.build_marts(spark, root, new_work_root(spark, "warehouse"))


def refresh_from_archives(spark: SparkSession, root: str) -> DataFrame:
    """The daily run from the landed archive lines on; one summary row per mart."""
    return refresh.refresh_from_archives(
        read_table(spark, root, "bulk_lines"),
        BULK_DATASETS,
        [*BULK_DATASETS, "committee_transactions"],
        read_codebooks(spark, root),
        new_work_root(spark, "warehouse"),
    )


# Amendments --------------------------------------------------------------------


def amendment_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of each amended individual contribution, in filing order."""
    return amendments.amendment_history(read_table(spark, root, "individual_contributions"))


def latest_amendment_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Individual contributions with each transaction reduced to its latest version."""
    return amendments.latest_amendments(read_table(spark, root, "individual_contributions"))


def committee_indiv_receipts_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported versus itemized individual receipts per committee and cycle."""
    return reconcile.committee_indiv_receipts_reconciliation(
        read_table(spark, root, "pac_summary"), read_table(spark, root, "individual_contributions")
    )


def candidate_indiv_receipts_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported versus itemized individual receipts per candidate and cycle."""
    return reconcile.candidate_indiv_receipts_reconciliation(
        read_table(spark, root, "candidate_summary"),
        read_table(spark, root, "cand_comm_linkage"),
        read_table(spark, root, "individual_contributions"),
    )


def committee_disbursement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported total disbursements versus itemized operating expenditures."""
    return reconcile.committee_disbursement_reconciliation(
        read_table(spark, root, "pac_summary"), read_table(spark, root, "operating_expenditures")
    )


# Money flows ---------------------------------------------------------------------


def _counted(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    return amendments.counted_transactions(read_table(spark, root, table), *columns)


def payee_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each committee's operating expenditures that goes to its top payee."""
    return flows.payee_concentration(
        _counted(spark, root, "operating_expenditures", "cmte_id", "year", "name", "transaction_amt")
    )


def donor_totals_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Donor profiles per cycle, one row per transaction counted."""
    return flows.donor_totals_by_cycle(
        _counted(spark, root, "individual_contributions", "name", "year", "cmte_id", "transaction_amt", "transaction_dt")
    )


def conduit_earmark_flows(spark: SparkSession, root: str) -> DataFrame:
    """Earmarked money per conduit and recipient committee."""
    return flows.conduit_earmark_flows(
        _counted(spark, root, "individual_contributions", "other_id", "cmte_id", "year", "transaction_amt"),
        read_table(spark, root, "committee_master"),
    )


def conduit_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each state's individual contributions that came through a conduit."""
    return flows.conduit_share_by_state(
        _counted(spark, root, "individual_contributions", "state", "year", "other_id", "transaction_amt")
    )


def refund_rates_by_committee(spark: SparkSession, root: str) -> DataFrame:
    """Refunds to individuals as a share of individual receipts, per committee."""
    return flows.refund_rates_by_committee(
        _counted(spark, root, "individual_contributions", "cmte_id", "year", "transaction_tp", "transaction_amt")
    )


def employer_totals_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Individual contributions per employer and cycle, one row per transaction counted."""
    return flows.employer_totals_by_cycle(
        _counted(spark, root, "individual_contributions", "employer", "year", "name", "transaction_amt")
    )


def occupation_totals_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Individual contributions per occupation and cycle, one row per transaction counted."""
    return flows.occupation_totals_by_cycle(
        _counted(spark, root, "individual_contributions", "occupation", "year", "name", "transaction_amt")
    )


def committee_to_committee_flows(spark: SparkSession, root: str) -> DataFrame:
    """Transfers between committees per pair, cycle and type."""
    return flows.committee_to_committee_flows(
        _counted(spark, root, "committee_transactions", "cmte_id", "other_id", "year", "transaction_tp", "transaction_amt"),
        read_table(spark, root, "committee_master"),
    )


# People, committees, races and spending ----------------------------------------------------


def resolve_donors(spark: SparkSession, root: str) -> DataFrame:
    """Which individual contributions come from the same person."""
    return donors.resolve_donors(read_table(spark, root, "individual_contributions"))


def committee_money_rank(spark: SparkSession, root: str) -> DataFrame:
    """Committees by their place in the network of transfers."""
    return influence.committee_money_rank(
        _counted(spark, root, "committee_transactions", "year", "cmte_id", "other_id", "transaction_tp", "transaction_amt")
    )


def trace_committee_money(spark: SparkSession, root: str) -> DataFrame:
    """The states from which each committee's money first came."""
    return money_origin.trace_committee_money(
        _counted(spark, root, "individual_contributions", "year", "cmte_id", "state", "transaction_tp", "transaction_amt"),
        _counted(spark, root, "committee_transactions", "year", "cmte_id", "other_id", "transaction_tp", "transaction_amt"),
    )


def committee_blocs(spark: SparkSession, root: str) -> DataFrame:
    """Groups of committees that back the same candidates."""
    return blocs.committee_blocs(
        _counted(spark, root, "committee_contributions", "year", "cmte_id", "cand_id", "transaction_tp", "transaction_amt")
    )


def employer_giving_waves(spark: SparkSession, root: str) -> DataFrame:
    """Waves in which several employees of one employer give to the same committee."""
    return giving_waves.employer_giving_waves(
        _counted(
            spark, root, "individual_contributions",
            "year", "cmte_id", "employer", "name", "transaction_tp", "transaction_dt", "transaction_amt",
        )
    )


def race_fundraising(spark: SparkSession, root: str) -> DataFrame:
    """Money raised by the candidates of each House and Senate race, compared."""
    return races.race_fundraising(read_table(spark, root, "congressional_campaigns"))


def categorize_expenditures(spark: SparkSession, root: str) -> DataFrame:
    """Operating expenditures with the likeliest category where none was filed."""
    return categories.categorize_expenditures(read_table(spark, root, "operating_expenditures"))


def spending_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a committee's spending changes level for good."""
    return breaks.spending_breaks(_counted(spark, root, "operating_expenditures", "cmte_id", "transaction_dt", "transaction_amt"))
