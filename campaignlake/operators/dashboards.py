"""Dashboard cards over the marts.

Each card is a grouped sum, optionally filtered and ranked. Ranked cards order
by the total descending, then by their keys ascending, NULLs last, so ties
come out the same on every run; ``orderBy().limit(n)`` plans as a per-task
top-n followed by a merge of those small lists. Cards about a candidate take
an optional ``candidate`` name or list of names; ``None`` means everyone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..codes import OPPOSE_CODES, STATES_51, SUPPORT_CODES
from ..functions.columns import names_filter, top_order
from ..functions.quantiles import discrete_quantile

Candidates = str | Iterable[str] | None


# Individual contributions -------------------------------------------------


def avg_indiv_contr_tot_among_cand(by_cand: DataFrame) -> DataFrame:
    """Mean of the candidate totals."""
    return by_cand.agg(F.avg("total_contributions").cast("double").alias("avg_total"))


def median_indiv_contr_tot_among_cand(by_cand: DataFrame) -> DataFrame:
    """Discrete median of the candidate totals: for an even count, the lower of
    the two middle values. Computed exactly in two distributed passes."""
    spark = by_cand.sparkSession
    value = discrete_quantile(by_cand, "total_contributions", 0.5)
    return spark.createDataFrame([(value,)], "median_total decimal(24,2)")


def indiv_contr_by_cand_table(by_cand: DataFrame, n: int = 100) -> DataFrame:
    """The n candidates with the largest totals, with office, office state and party."""
    keys = ["cand_name", "cand_office", "cand_office_st", "party"]
    return (
        by_cand.groupBy(*keys)
        .agg(F.sum("total_contributions").alias("total"))
        .orderBy(*top_order("total", *keys))
        .limit(n)
    )


def indiv_contr_by_office(by_cand: DataFrame) -> DataFrame:
    return by_cand.groupBy("cand_office").agg(F.sum("total_contributions").alias("total"))


def indiv_contr_by_party(by_cand: DataFrame) -> DataFrame:
    return by_cand.groupBy("party").agg(F.sum("total_contributions").alias("total"))


def indiv_contr_by_state(by_state: DataFrame) -> DataFrame:
    """Map card: totals for the 50 states and DC."""
    return (
        by_state.where(F.col("state").isin(list(STATES_51)))
        .groupBy("state")
        .agg(F.sum("sum_indiv_contr").alias("total"))
    )


def top_ten_donors(stg_indiv: DataFrame, n: int = 10) -> DataFrame:
    """Donor names, exactly as written, with the largest totals."""
    return (
        stg_indiv.groupBy("name")
        .agg(F.sum("transaction_amt").alias("total_amt"))
        .orderBy(*top_order("total_amt", "name"))
        .limit(n)
    )


def top_ten_recipients_of_indiv_contr(by_cand: DataFrame, n: int = 10) -> DataFrame:
    """Recipients with the largest totals, grouping names by their first 20 characters."""
    return (
        by_cand.groupBy(F.substring("cand_name", 1, 20).alias("name"))
        .agg(F.sum("total_contributions").alias("total"))
        .orderBy(*top_order("total", "name"))
        .limit(n)
        .select("total", "name")
    )


# Operating expenditures ---------------------------------------------------


def oper_exp_by_category(categories: DataFrame) -> DataFrame:
    """Category totals without the Other bucket (which holds missing descriptions)."""
    return (
        categories.where(F.col("category") != "Other")
        .groupBy("category")
        .agg(F.sum("transaction_amt").alias("total"))
    )


def oper_exp_by_entity_table(by_cand: DataFrame) -> DataFrame:
    """Spending by payee and purpose, largest first, every group."""
    return (
        by_cand.groupBy("entity_name", "purpose")
        .agg(F.sum("transaction_amt").alias("total"))
        .orderBy(*top_order("total", "entity_name", "purpose"))
        .select("entity_name", "purpose", "total")
    )


def oper_exp_by_state(by_cand: DataFrame) -> DataFrame:
    """Spending by payee state for the 50 states and DC (US rows dropped)."""
    return (
        by_cand.where(F.col("state").isin(list(STATES_51)))
        .groupBy("state")
        .agg(F.sum("transaction_amt").alias("total"))
    )


def _spend_by(df: DataFrame, key: str, n: int) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.sum("transaction_amt").alias("total"))
        .orderBy(*top_order("total", key))
        .limit(n)
    )


def top_ten_oper_exp_by_cand(by_cand: DataFrame, n: int = 10) -> DataFrame:
    return _spend_by(by_cand, "cand_name", n).select("total", "cand_name")


def top_ten_oper_exp_by_cmte(by_comm: DataFrame, n: int = 10) -> DataFrame:
    return _spend_by(by_comm, "cmte_name", n).select("total", "cmte_name")


def oper_exp_by_cand_table(by_cand: DataFrame, n: int = 100) -> DataFrame:
    """Table card: the n candidates whose committees spent the most."""
    return _spend_by(by_cand, "cand_name", n).select("cand_name", "total")


# Committee contributions --------------------------------------------------


def _for_candidate(fct: DataFrame, candidate: Candidates) -> DataFrame:
    return fct.where(names_filter("cand_recipient", candidate))


def candidate_name(fct: DataFrame, candidate: Candidates = None) -> DataFrame:
    """Distinct recipient names, feeding the candidate filter."""
    return _for_candidate(fct, candidate).select("cand_recipient").distinct()


def _not_opposing(fct: DataFrame, candidate: Candidates) -> DataFrame:
    return _for_candidate(fct, candidate).where(~F.col("transaction_tp_code").isin(list(OPPOSE_CODES)))


def top_contributors(fct: DataFrame, candidate: Candidates = None, n: int = 10) -> DataFrame:
    """Committees giving or spending the most for a candidate, without opposing spend."""
    return _spend_by(_not_opposing(fct, candidate), "cmte_name", n).select("total", "cmte_name")


def quarterly_contributions(fct: DataFrame, candidate: Candidates = None) -> DataFrame:
    """The rows of ``top_contributors`` summed by calendar quarter."""
    return (
        _not_opposing(fct, candidate)
        .groupBy(F.trunc("transaction_dt", "quarter").alias("quarter"))
        .agg(F.sum("transaction_amt").alias("total"))
    )


def _spend_on(fct: DataFrame, codes: tuple[str, ...], candidate: Candidates) -> DataFrame:
    return (
        _for_candidate(fct, candidate)
        .where(F.col("transaction_tp_code").isin(list(codes)))
        .groupBy("cand_recipient")
        .agg(F.sum("transaction_amt").alias("total"))
    )


def total_comm_contr_to_cand(fct: DataFrame, candidate: Candidates = None) -> DataFrame:
    """Supporting independent expenditures and communication costs (24E, 24F)."""
    return _spend_on(fct, SUPPORT_CODES, candidate)


def total_comm_contr_against_cand(fct: DataFrame, candidate: Candidates = None) -> DataFrame:
    """Opposing independent expenditures and communication costs (24A, 24N)."""
    return _spend_on(fct, OPPOSE_CODES, candidate)


def candidate_support_oppose(fct: DataFrame, candidate: Candidates = None) -> DataFrame:
    """Support and opposition side by side, in one pass over the fact table.
    A side without rows shows 0.00."""
    tp = F.col("transaction_tp_code")
    is_support = tp.isin(list(SUPPORT_CODES))
    is_oppose = tp.isin(list(OPPOSE_CODES))
    zero = F.lit(0).cast("decimal(24,2)")

    def side(flag):
        return F.when(F.count_if(flag) == 0, zero).otherwise(
            F.sum(F.when(flag, F.col("transaction_amt")))
        )

    return (
        _for_candidate(fct, candidate)
        .where(is_support | is_oppose)
        .groupBy("cand_recipient")
        .agg(side(is_support).alias("support"), side(is_oppose).alias("oppose"))
    )
