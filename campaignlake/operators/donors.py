"""Contributions of the same person, told by name together with ZIP or employer.

Contributions alike in name, ZIP and employer are first merged into one profile.
Profiles with the same name and ZIP form one circle, those with the same name and
employer another; a profile in two circles links them. Each circle is named by
its smallest record id, so the connected circles also name the donor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components

# Entries in the employer field that many people share without a common employer.
NO_EMPLOYER = ("RETIRED", "NONE", "N A", "SELF", "SELF EMPLOYED", "NOT EMPLOYED", "INFORMATION REQUESTED")


def plain_text(text: Column) -> Column:
    """Upper case, with everything between letters and digits as one space; '' for NULL."""
    return F.coalesce(F.trim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{Nd}]+", " ")), F.lit(""))


def resolve_donors(
    contributions: DataFrame, more_links: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """(sub_id, donor_id): the smallest record id among the contributions of the same donor.

    Two contributions have the same donor if their names are equal and they share
    the ZIP or the employer, directly or over other contributions. Without a name
    a contribution is left out; with neither ZIP nor employer it is its own donor.
    Copies of a record give one row.

    ``more_links`` may link further circles: it takes the profiles (name, zip,
    employer, n contributions, by_zip, by_employer) and returns pairs of the ids in their last two columns.
    """
    employer = plain_text(F.col("employer"))
    rows = contributions.select(
        F.col("sub_id").cast("long").alias("sub_id"),
        plain_text(F.col("name")).alias("name"),
        plain_text(F.substring("zip_code", 1, 5)).alias("zip"),
        F.when(employer.isin(*NO_EMPLOYER), "").otherwise(employer).alias("employer"),
    ).where("name != ''").dropDuplicates(["sub_id"])
    linked = (F.col("zip") != "") | (F.col("employer") != "")
    profiles = rows.where(linked).groupBy("name", "zip", "employer").agg(
        F.min("sub_id").alias("first"), F.count("*").alias("n")
    )

    def circle(column: str) -> Column:
        return F.when(F.col(column) != "", F.min("first").over(Window.partitionBy("name", column)))

    profiles = profiles.withColumns({"by_zip": circle("zip"), "by_employer": circle("employer")})
    links = profiles.select(F.col("by_zip").alias("a"), F.col("by_employer").alias("b"))
    donors = components(links if more_links is None else links.union(more_links(profiles)))
    named = (
        profiles.withColumn("node", F.coalesce("by_zip", "by_employer"))
        .join(donors, "node", "left")
        .select("name", "zip", "employer", F.coalesce("component", "node").alias("donor"))
    )
    return rows.join(named, ["name", "zip", "employer"], "left").select(
        "sub_id", F.coalesce("donor", "sub_id").alias("donor_id")
    )
