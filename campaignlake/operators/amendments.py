"""Amendment handling: keep the latest filed version of each transaction.

Filers correct a transaction by filing it again with the same committee and
transaction id and a new record id (``sub_id``); the raw tables keep every
version, so totals over them count superseded amounts. This reduces each
(cycle, committee, transaction id) to its latest version: the highest
``file_num``, then the highest ``sub_id``. Rows without a transaction id
cannot be matched to their versions and are kept, one per ``sub_id`` (rows that
share a ``sub_id`` are copies).

``max_by`` is an ordinary aggregate, so Spark combines versions inside each
task before the shuffle; a transaction key with many versions costs no more
than one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_amendments(raw: DataFrame) -> DataFrame:
    """One row per transaction, with the columns of ``raw``. Select the needed
    ones first: rows are carried whole, so Spark can't leave any out."""
    cols = raw.columns
    keyed = (
        raw.where(F.col("tran_id").isNotNull())
        .groupBy("year", "cmte_id", "tran_id")
        .agg(F.max_by(F.struct(*cols), F.struct("file_num", "sub_id")).alias("latest"))
        .select("latest.*")
    )
    loose = raw.where(F.col("tran_id").isNull()).dropDuplicates(["sub_id"])
    return keyed.unionByName(loose).select(*cols)


TRANSACTION_KEY = ["year", "cmte_id", "tran_id"]

# Marks rows that explain others and whose money another row reports.
MEMO = "X"


def counted_transactions(raw: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the rows whose amounts add up: the latest version of each
    transaction, unless that is a memo row. Reads no other columns than these
    and the ones that tell versions apart."""
    needed = dict.fromkeys([*TRANSACTION_KEY, "file_num", "sub_id", "memo_cd", *columns])
    latest = latest_amendments(raw.select(*needed))
    return latest.where(~F.col("memo_cd").eqNullSafe(MEMO)).select(*columns)


def amendment_history(raw: DataFrame) -> DataFrame:
    """Every version of each amended transaction, in filing order, with the
    change in amount from the previous version.

    Copies of one record (same ``sub_id``) count once. Only transactions with
    more than one version are kept. The rows are shuffled once, by transaction;
    dropping copies, counting versions and ordering them all happen there.
    """
    rows = raw.where(F.col("tran_id").isNotNull()).select(
        *TRANSACTION_KEY, "sub_id", "file_num", "amndt_ind", "transaction_dt", "transaction_amt"
    )
    versions = rows.repartition(*TRANSACTION_KEY).groupBy(*TRANSACTION_KEY, "sub_id").agg(
        *(F.max(c).alias(c) for c in ("file_num", "amndt_ind", "transaction_dt", "transaction_amt"))
    )
    transaction = Window.partitionBy(*TRANSACTION_KEY)
    order = transaction.orderBy("file_num", "sub_id")
    numbered = versions.select(
        *TRANSACTION_KEY,
        F.row_number().over(order).alias("version"),
        "sub_id",
        "file_num",
        "amndt_ind",
        "transaction_dt",
        "transaction_amt",
        (F.col("transaction_amt") - F.lag("transaction_amt").over(order)).alias("amount_change"),
        F.count("*").over(transaction).alias("versions"),
    )
    return numbered.where("versions > 1").drop("versions")
