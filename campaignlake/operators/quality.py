"""Data-quality checks over the raw tables and the marts.

Single checks return the offending rows or keys. The two reports return one
row per check, ``(table, check, column, failures, passed)``, where a check
passes when it has no failures.

Plan notes: a uniqueness check groups by the key (partial aggregation keeps
the shuffle to one row per key and task); a relationship check first groups
the child by the code it tests, so the anti-join against the parent only sees
distinct codes; a report computes all counts of one table from at most two
aggregations and unpivots them with ``stack``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import names_where

ACCEPTED_OFFICES = ("House", "Senate", "President")


# Single checks -------------------------------------------------------------


def check_unique(df: DataFrame, cols: Sequence[str], per: Sequence[str] = ("year",)) -> DataFrame:
    """Keys (within each ``per`` group, e.g. a cycle) that occur on more than
    one row; NULL keys are not checked. Columns: per, cols, n_rows."""
    keyed = df
    for c in cols:
        keyed = keyed.where(F.col(c).isNotNull())
    return (
        keyed.groupBy(*cols, *per)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL, with ``null_columns`` naming them."""
    any_null = None
    for c in cols:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return df.where(any_null).withColumn(
        "null_columns", names_where([(c, F.col(c).isNull()) for c in cols])
    )


def check_relationships(
    child: DataFrame,
    col: str,
    parent: DataFrame,
    field_name: str,
    per: Sequence[str] = ("year",),
    match_per: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Non-NULL child values without a parent, counted per ``per`` group.

    With ``match_per=True`` the parent must exist within the same group (for
    example an id must exist in the master of the same cycle). ``weight``
    names a row-count column when ``child`` is already grouped. Columns: col,
    per, n_rows.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counts = (
        child.where(F.col(col).isNotNull())
        .groupBy(col, *per)
        .agg(rows.cast("bigint").alias("n_rows"))
    )
    keys = [field_name, *per] if match_per else [field_name]
    parents = parent.select(*keys).where(F.col(field_name).isNotNull()).distinct()
    parents = parents.withColumnRenamed(field_name, col)
    on = [col, *per] if match_per else [col]
    return counts.join(parents, on, "left_anti").select(col, *per, "n_rows")


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_duplicate_candidates(by_cand: DataFrame) -> DataFrame:
    """Candidate names on more than one mart row; NULL names form one group."""
    return (
        by_cand.groupBy("cand_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_unknown_candidates(by_cand: DataFrame, candidate_master: DataFrame, null_aware: bool = False) -> DataFrame:
    """Mart rows whose name is not a candidate-master name.

    By default NULL master names are ignored. With ``null_aware=True`` the
    check follows SQL ``NOT IN``: one NULL master name hides every failure.
    """
    names = candidate_master.select("cand_name")
    if null_aware and names.where(F.col("cand_name").isNull()).limit(1).count() > 0:
        return by_cand.limit(0)
    known = names.where(F.col("cand_name").isNotNull()).distinct()
    return by_cand.where(F.col("cand_name").isNotNull()).join(known, "cand_name", "left_anti").select(*by_cand.columns)


def check_negative_totals(by_cand: DataFrame) -> DataFrame:
    return by_cand.where(F.col("total_contributions") < 0)


# Reports -------------------------------------------------------------------


def _report_rows(agg_row: DataFrame, entries: list[tuple[str, str, str, str]]) -> DataFrame:
    """Unpivot one aggregate row into report rows: entries are (table, check,
    column, name of the count column in ``agg_row``)."""
    args = [F.lit(len(entries))]
    for table, check, column, value in entries:
        args += [F.lit(table), F.lit(check), F.lit(column), F.col(value).cast("bigint")]
    return agg_row.select(F.stack(*args).alias("table", "check", "column", "failures")).select(
        "table", "check", "column", "failures", (F.col("failures") == 0).alias("passed")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_quality_report(by_cand: DataFrame, categories: DataFrame, candidate_master: DataFrame) -> DataFrame:
    """The ten mart checks on the categories and candidate totals marts.

    ``by_cand`` is read several times; pass a materialized mart.
    """
    m5 = categories.agg(
        F.count_if(F.col("category").isNull()).alias("category"),
        F.count_if(F.col("transaction_amt").isNull()).alias("transaction_amt"),
    )
    office = F.col("cand_office")
    m1 = by_cand.agg(
        F.count_if(F.col("cand_name").isNull()).alias("cand_name"),
        F.count_if(F.col("party").isNull()).alias("party"),
        F.count_if(F.col("total_contributions").isNull()).alias("total_contributions"),
        F.count_distinct(F.when(office.isNotNull() & ~office.isin(list(ACCEPTED_OFFICES)), office)).alias("offices"),
        F.count_if(F.col("total_contributions") < 0).alias("negative"),
    )
    names = (
        by_cand.groupBy("cand_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.count_if(F.col("cand_name").isNotNull() & (F.col("n") > 1)).alias("unique"),
            F.count_if(F.col("n") > 1).alias("duplicates"),
        )
    )
    unknown = check_unknown_candidates(by_cand, candidate_master).agg(F.count(F.lit(1)).alias("unknown"))
    cats, cand = "agg_oper_exp_categories", "agg_indiv_contr_by_cand"
    return _union(
        [
            _report_rows(
                m5,
                [
                    (cats, "not_null", "category", "category"),
                    (cats, "not_null", "transaction_amt", "transaction_amt"),
                ],
            ),
            _report_rows(
                m1,
                [
                    (cand, "not_null", "cand_name", "cand_name"),
                    (cand, "not_null", "party", "party"),
                    (cand, "not_null", "total_contributions", "total_contributions"),
                    (cand, "accepted_values", "cand_office", "offices"),
                    (cand, "valid_contr", "total_contributions", "negative"),
                ],
            ),
            _report_rows(
                names,
                [
                    (cand, "unique", "cand_name", "unique"),
                    (cand, "duplicates", "cand_name", "duplicates"),
                ],
            ),
            _report_rows(unknown, [(cand, "valid_cand", "cand_name", "unknown")]),
        ]
    )


@dataclass(frozen=True)
class Relationship:
    column: str
    parent: str  # a codebook name, or a raw table name
    parent_column: str = "code"
    same_cycle: bool = False


@dataclass(frozen=True)
class SourceChecks:
    table: str
    key: tuple[str, ...]  # unique within a cycle
    not_null: str
    relationships: tuple[Relationship, ...] = field(default_factory=tuple)


_TX_CODES = (Relationship("rpt_tp", "report_types"), Relationship("transaction_tp", "transaction_types"))

# The declared checks of the raw tables: keys unique within a cycle and
# present, codes resolving to their code lists and ids to their masters.
SOURCE_CHECKS = (
    SourceChecks("candidate_master", ("cand_id",), "cand_id", (Relationship("cand_pty_affiliation", "parties"),)),
    SourceChecks("candidate_summary", ("cand_id",), "cand_id", (Relationship("cand_pty_affiliation", "parties"),)),
    SourceChecks(
        "congressional_campaigns", ("cand_id",), "cand_id", (Relationship("cand_pty_affiliation", "parties"),)
    ),
    SourceChecks(
        "committee_master",
        ("cmte_id",),
        "cmte_id",
        (Relationship("cmte_tp", "committee_types"), Relationship("cmte_pty_affiliation", "parties")),
    ),
    SourceChecks("pac_summary", ("cmte_id",), "cmte_id", (Relationship("cmte_tp", "committee_types"),)),
    SourceChecks(
        "cand_comm_linkage",
        ("cand_id", "cmte_id", "cand_election_yr"),
        "cmte_id",
        (
            Relationship("cmte_tp", "committee_types"),
            Relationship("cand_id", "candidate_master", "cand_id", same_cycle=True),
            Relationship("cmte_id", "committee_master", "cmte_id", same_cycle=True),
        ),
    ),
    SourceChecks("individual_contributions", ("sub_id",), "sub_id", _TX_CODES),
    SourceChecks("committee_contributions", ("sub_id",), "sub_id", _TX_CODES),
    SourceChecks("committee_transactions", ("sub_id",), "sub_id", _TX_CODES),
    SourceChecks("operating_expenditures", ("sub_id",), "sub_id", (Relationship("rpt_tp", "report_types"),)),
)

CODEBOOK_NAMES = ("parties", "committee_types", "report_types", "transaction_types")


def _codebook_checks(codebooks: DataFrame) -> DataFrame:
    per_code = codebooks.groupBy("codebook", "code").agg(F.count(F.lit(1)).alias("n"))
    per_book = per_code.groupBy("codebook").agg(
        F.count_if(F.col("code").isNotNull() & (F.col("n") > 1)).alias("unique"),
        F.sum(F.when(F.col("code").isNull(), F.col("n")).otherwise(0)).alias("not_null"),
    )
    books = per_book.sparkSession.createDataFrame([(b,) for b in CODEBOOK_NAMES], "codebook string")
    # Every declared code list reports; one absent from the table has no counts.
    full = books.join(per_book, "codebook", "left")
    return full.select(
        F.stack(
            F.lit(2),
            F.col("codebook"), F.lit("unique"), F.lit("code"), F.col("unique").cast("bigint"),
            F.col("codebook"), F.lit("not_null"), F.lit("code"), F.col("not_null").cast("bigint"),
        ).alias("table", "check", "column", "failures")
    )


def _key_checks(tables: dict[str, DataFrame], specs: list[SourceChecks]) -> DataFrame:
    """Uniqueness within a cycle and presence of each table's key.

    Every table is grouped by its key and cycle (partial aggregation keeps
    each shuffle to one row per key and task); the per-key results of all
    tables are stacked and reduced by one final aggregation."""
    parts = []
    for spec in specs:
        present = None
        for k in spec.key:
            present = F.col(k).isNotNull() if present is None else present & F.col(k).isNotNull()
        parts.append(
            tables[spec.table]
            .groupBy(*spec.key, "year")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(spec.not_null).isNull()).alias("nulls"))
            .select(F.lit(spec.table).alias("table"), (present & (F.col("n") > 1)).alias("dup"), "nulls")
        )
    counts = _union(parts).groupBy("table").agg(
        F.count_if("dup").alias("unique"), F.sum("nulls").cast("bigint").alias("not_null")
    )
    declared = counts.sparkSession.createDataFrame(
        [(s.table, ",".join(s.key), s.not_null) for s in specs], "table string, key_col string, null_col string"
    )
    full = declared.join(counts, "table", "left").na.fill(0, ["unique", "not_null"])
    return full.select(
        F.stack(
            F.lit(2),
            F.col("table"), F.lit("unique"), F.col("key_col"), F.col("unique").cast("bigint"),
            F.col("table"), F.lit("not_null"), F.col("null_col"), F.col("not_null").cast("bigint"),
        ).alias("table", "check", "column", "failures")
    )


def _relationship_checks(
    tables: dict[str, DataFrame], specs: list[SourceChecks], codebooks: DataFrame
) -> DataFrame:
    """Codes without an entry in their code list, and ids without a master row
    in the same cycle. Each child is first grouped by the value it tests; the
    code checks of all tables then share one anti-join against the codebooks."""
    declared, code_parts, id_parts = [], [], []
    lists = {r.codebook for r in codebooks.where(F.col("codebook").isin(*CODEBOOK_NAMES)).select("codebook").distinct().collect()}
    for spec in specs:
        for r in spec.relationships:
            declared.append((spec.table, r.column, r.parent in tables or r.parent in lists))
            child = tables[spec.table].where(F.col(r.column).isNotNull())
            if r.parent in CODEBOOK_NAMES:
                code_parts.append(
                    child.groupBy(r.column)
                    .agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(
                        F.lit(spec.table).alias("table"),
                        F.lit(r.column).alias("column"),
                        F.lit(r.parent).alias("codebook"),
                        F.col(r.column).alias("code"),
                        "n_rows",
                    )
                )
            elif r.parent in tables:
                orphans = check_relationships(
                    child, r.column, tables[r.parent], r.parent_column, match_per=r.same_cycle
                )
                id_parts.append(
                    orphans.select(F.lit(spec.table).alias("table"), F.lit(r.column).alias("column"), "n_rows")
                )
    parts = list(id_parts)
    if code_parts:
        known = codebooks.select("codebook", "code").where(F.col("code").isNotNull()).distinct()
        parts.append(
            _union(code_parts).join(known, ["codebook", "code"], "left_anti").select("table", "column", "n_rows")
        )
    spark = codebooks.sparkSession
    all_checks = spark.createDataFrame(declared, "table string, column string, can_run boolean")
    if parts:
        orphans = _union(parts).groupBy("table", "column").agg(F.sum("n_rows").cast("bigint").alias("failures"))
        all_checks = all_checks.join(orphans, ["table", "column"], "left")
    else:
        all_checks = all_checks.withColumn("failures", F.lit(None).cast("bigint"))
    return all_checks.select(
        "table",
        F.lit("relationships").alias("check"),
        "column",
        F.when(F.col("can_run"), F.coalesce("failures", F.lit(0))).cast("bigint").alias("failures"),
    )


def source_quality_report(tables: dict[str, DataFrame], codebooks: DataFrame) -> DataFrame:
    """One row per declared source check over the raw tables (name -> DataFrame)
    and the codebooks table.

    A check that can't run, because its table, its parent table or its code list
    is absent, has NULL failures and has not passed."""
    specs = [spec for spec in SOURCE_CHECKS if spec.table in tables]
    parts = [_codebook_checks(codebooks)]
    if specs:
        parts += [_key_checks(tables, specs), _relationship_checks(tables, specs, codebooks)]
    columns = ["table", "check", "column", "failures"]
    found = _union([part.select(*columns) for part in parts])
    not_run = [
        (spec.table, check, column)
        for spec in SOURCE_CHECKS
        if spec.table not in tables
        for check, column in (
            ("unique", ",".join(spec.key)),
            ("not_null", spec.not_null),
            *(("relationships", r.column) for r in spec.relationships),
        )
    ]
    if not_run:
        absent = codebooks.sparkSession.createDataFrame(not_run, "table string, check string, column string")
        found = found.unionByName(absent.withColumn("failures", F.lit(None).cast("bigint")))
    return found.withColumn("passed", F.coalesce(F.col("failures") == 0, F.lit(False)))
