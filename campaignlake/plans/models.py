"""The model graph: raw tables -> staging views -> marts, built lazily.

``Models`` holds one lazy DataFrame per staging model and mart. Nothing runs
until an action or a sink; a dashboard card asked of ``Models`` compiles, with
the mart and staging steps it needs, into one Catalyst plan, so only the
columns and rows it uses are read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import marts, staging
from ..sources.tables import Codebooks, RawTables
from .store import mart_path


class Models:
    """Staging views and marts over the raw tables under ``raw_root``.

    ``cycles`` limits every raw table to those election cycles (the models'
    scope); by default all cycles are modelled, each joined within itself.
    ``built_marts`` names a warehouse whose marts were already rebuilt (see
    ``plans.build``): the marts are then read from there instead of being
    recomputed, which is how the dashboards run day to day.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str,
        codebooks: Codebooks | None = None,
        cycles: list[int] | None = None,
        built_marts: str | None = None,
    ):
        self.spark = spark
        self.built_marts = built_marts
        self.raw = RawTables(spark, raw_root, tuple(int(c) for c in cycles) if cycles is not None else None)
        self.codebooks = codebooks if codebooks is not None else self.raw.codebooks

    # staging views
    @cached_property
    def stg_candidates(self) -> DataFrame:
        return staging.stg_candidates(self.raw.candidate_master, self.codebooks)

    @cached_property
    def stg_committees(self) -> DataFrame:
        return staging.stg_committees(self.raw.committee_master, self.codebooks)

    @cached_property
    def stg_individual_contributions(self) -> DataFrame:
        return staging.stg_individual_contributions(self.raw.individual_contributions, self.codebooks)

    @cached_property
    def stg_committee_contributions(self) -> DataFrame:
        return staging.stg_committee_contributions(self.raw.committee_contributions, self.codebooks)

    @cached_property
    def stg_committee_transactions(self) -> DataFrame:
        return staging.stg_committee_transactions(self.raw.committee_transactions, self.codebooks)

    @cached_property
    def stg_operating_expenditures(self) -> DataFrame:
        return staging.stg_operating_expenditures(self.raw.operating_expenditures, self.codebooks)

    # marts
    def _read_mart(self, name: str) -> DataFrame:
        return self.spark.read.parquet(mart_path(self.built_marts, name))

    @cached_property
    def agg_indiv_contr_by_cand(self) -> DataFrame:
        if self.built_marts:
            return self._read_mart("agg_indiv_contr_by_cand")
        return marts.agg_indiv_contr_by_cand(
            self.stg_candidates, self.raw.cand_comm_linkage, self.stg_individual_contributions
        )

    @cached_property
    def agg_indiv_contr_by_cand_literal(self) -> DataFrame:
        return marts.agg_indiv_contr_by_cand(
            self.stg_candidates,
            self.raw.cand_comm_linkage,
            self.stg_individual_contributions,
            join_on_cycle=False,
        )

    @cached_property
    def agg_indiv_contr_by_state(self) -> DataFrame:
        if self.built_marts:
            return self._read_mart("agg_indiv_contr_by_state")
        return marts.agg_indiv_contr_by_state(self.stg_individual_contributions)

    @cached_property
    def agg_oper_exp_by_comm(self) -> DataFrame:
        if self.built_marts:
            return self._read_mart("agg_oper_exp_by_comm")
        return marts.agg_oper_exp_by_comm(self.stg_operating_expenditures, self.stg_committees)

    @cached_property
    def agg_oper_exp_by_cand(self) -> DataFrame:
        if self.built_marts:
            return self._read_mart("agg_oper_exp_by_cand")
        return marts.agg_oper_exp_by_cand(
            self.stg_operating_expenditures, self.stg_committees, self.stg_candidates
        )

    @cached_property
    def agg_oper_exp_categories(self) -> DataFrame:
        if self.built_marts:
            return self._read_mart("agg_oper_exp_categories")
        return marts.agg_oper_exp_categories(self.agg_oper_exp_by_comm)

    @cached_property
    def fct_committee_contributions(self) -> DataFrame:
        if self.built_marts:
            return self._read_mart("fct_committee_contributions")
        return marts.fct_committee_contributions(
            self.stg_committee_contributions, self.stg_candidates, self.stg_committees
        )


STAGING_MODELS = (
    "stg_candidates",
    "stg_committees",
    "stg_individual_contributions",
    "stg_committee_contributions",
    "stg_committee_transactions",
    "stg_operating_expenditures",
)

MARTS = (
    "agg_indiv_contr_by_cand",
    "agg_indiv_contr_by_state",
    "agg_oper_exp_by_comm",
    "agg_oper_exp_by_cand",
    "agg_oper_exp_categories",
    "fct_committee_contributions",
)
