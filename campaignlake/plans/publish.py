"""Publishing the cards of all dashboards together, from one build of the marts.

Each run writes its cards to a folder of its own, ``<warehouse>/served/<edition>/<card>``.
Once all are written, one row appended to ``<warehouse>/served/editions`` makes them
the current ones. Viewers who look up the current edition therefore see
either all earlier cards or all new ones; a run that fails changes nothing for them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dashboards
from ..session import ensure_checkpoint_dir
from ..sources.tables import Codebooks
from .build import build_marts
from .models import Models

# The model that each card reads, and the column with its amount.
CARDS = {
    "avg_indiv_contr_tot_among_cand": ("agg_indiv_contr_by_cand", "avg_total"),
    "median_indiv_contr_tot_among_cand": ("agg_indiv_contr_by_cand", "median_total"),
    "indiv_contr_by_cand_table": ("agg_indiv_contr_by_cand", "total"),
    "indiv_contr_by_office": ("agg_indiv_contr_by_cand", "total"),
    "indiv_contr_by_party": ("agg_indiv_contr_by_cand", "total"),
    "indiv_contr_by_state": ("agg_indiv_contr_by_state", "total"),
    "top_ten_donors": ("stg_individual_contributions", "total_amt"),
    "top_ten_recipients_of_indiv_contr": ("agg_indiv_contr_by_cand", "total"),
    "oper_exp_by_category": ("agg_oper_exp_categories", "total"),
    "oper_exp_by_entity_table": ("agg_oper_exp_by_cand", "total"),
    "oper_exp_by_state": ("agg_oper_exp_by_cand", "total"),
    "top_ten_oper_exp_by_cand": ("agg_oper_exp_by_cand", "total"),
    "top_ten_oper_exp_by_cmte": ("agg_oper_exp_by_comm", "total"),
    "oper_exp_by_cand_table": ("agg_oper_exp_by_cand", "total"),
    "candidate_name": ("fct_committee_contributions", None),
    "top_contributors": ("fct_committee_contributions", "total"),
    "quarterly_contributions": ("fct_committee_contributions", "total"),
    "total_comm_contr_to_cand": ("fct_committee_contributions", "total"),
    "total_comm_contr_against_cand": ("fct_committee_contributions", "total"),
}

EDITION = "number long, edition string"


def _served(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/served"


def current_edition(spark: SparkSession, warehouse: str) -> tuple[int, str] | None:
    """Number and folder name of the cards that viewers see; None before the first."""
    try:
        editions = spark.read.schema(EDITION).parquet(f"{_served(warehouse)}/editions")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    # A single row.
    latest = editions.agg(F.max(F.struct("number", "edition")).alias("latest")).first().latest
    return latest and (latest.number, latest.edition)


def publish_dashboards(spark: SparkSession, raw_root: str, warehouse: str, codebooks: Codebooks | None = None) -> DataFrame:
    """Rebuild the marts, write every card from them and show all at once; returns ``published_cards``."""
    ensure_checkpoint_dir(spark)
    build_marts(spark, raw_root, warehouse, codebooks=codebooks)
    models = Models(spark, raw_root, codebooks=codebooks, built_marts=warehouse)
    edition = uuid.uuid4().hex
    for card, (model, _) in CARDS.items():
        getattr(dashboards, card)(getattr(models, model)).write.parquet(f"{_served(warehouse)}/{edition}/{card}")
    number = (current_edition(spark, warehouse) or (0, ""))[0] + 1
    shown = spark.createDataFrame([(number, edition)], EDITION).coalesce(1)
    shown.write.mode("append").parquet(f"{_served(warehouse)}/editions")
    return published_cards(spark, warehouse)


def published_cards(spark: SparkSession, warehouse: str) -> DataFrame:
    """(card, labels, amount) of all rows of the current cards.

    ``labels`` are the row's other columns as text, in their order.
    """
    current = current_edition(spark, warehouse)
    if current is None:
        raise ValueError(f"nothing has been published in {warehouse}")
    parts = []
    for card, (_, amount) in CARDS.items():
        rows = spark.read.parquet(f"{_served(warehouse)}/{current[1]}/{card}")
        labels = F.array(*(F.col(c).cast("string") for c in rows.columns if c != amount)).cast("array<string>")
        value = F.col(amount) if amount else F.lit(None)
        parts.append(rows.select(F.lit(card).alias("card"), labels.alias("labels"), value.cast("double").alias("amount")))
    return reduce(DataFrame.unionAll, parts)
