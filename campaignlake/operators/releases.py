"""What a new release of a dataset changes in the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def release_changes(stored: DataFrame, release: DataFrame, key: str = "sub_id", amount: str = "transaction_amt") -> DataFrame:
    """One row per record that the release adds, withdraws or changes.

    Records are matched by ``key``; rows that share it are copies and count once, and
    rows without it are left out. Both tables have the columns of ``stored``, among them
    ``year``; further ones of the release are not compared. Text is compared
    exactly, and two NULLs are equal. ``changed_columns`` keeps the order of the
    table. ``amount_change`` takes a missing record or amount as 0.
    """
    columns = [c for c in stored.columns if c != key]

    def records(table: DataFrame) -> DataFrame:
        # Both sides are shuffled by the key here, which the join then reuses.
        return table.where(F.col(key).isNotNull()).groupBy(key).agg(F.first(F.struct(*columns)).alias("record"))

    old, new = (records(t).withColumnRenamed("record", side) for t, side in ((stored, "old"), (release, "new")))
    differing = F.array_compact(
        F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns))
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    zero = F.lit(0).cast("decimal(14,2)")
    return (
        old.join(new, key, "full")
        .withColumns({"change": change, "differing": differing})
        .where("change != 'changed' or size(differing) > 0")
        .select(
            key,
            F.coalesce("new.year", "old.year").alias("year"),
            "change",
            F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            (F.coalesce(F.col("new")[amount], zero) - F.coalesce(F.col("old")[amount], zero)).cast("decimal(15,2)").alias("amount_change"),
        )
    )
