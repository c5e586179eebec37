"""Transfers that both the giving and the receiving committee report, matched one to one.

Reports of one day, amount and pair of committees are alike, so they are handled
as one *cell* with a count. Cells of receipts and gifts that fit are joined by
bins of date and amount, which also splits a pair of committees that holds a
large share of all reports. Then the closest cells are matched in steps: two
cells that are each other's closest can be settled at once, wherever they lie,
and give the same result as going through all pairs from the closest on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

MAX_DAYS = 30
# A gift may differ from the receipt by one part in so many.
AMOUNT_PARTS = 50
# Amounts that differ by no more than a fiftieth lie in the same or in neighbouring bins of this width (of the logarithm).
BIN = 0.0205

PAIR = ["giver", "receiver"]


def _amount_bin(amount: Column) -> Column:
    size = F.floor(F.log(F.abs(amount).cast("double")) / BIN)
    return F.when(amount == 0, F.lit(0)).otherwise(F.signum(amount.cast("double")) * (size + 1_000_000)).cast("long")


def _elements(reports: DataFrame) -> DataFrame:
    """(pair, date, amount, cell, place, id): reports of a cell are placed by id; the first one names the cell."""
    cell = [*PAIR, "date", "amount"]
    known = reports.dropna(subset=cell)
    names = known.groupBy(*cell).agg(F.min("id").alias("cell"), F.count("*").alias("size"))
    placed = known.withColumn("place", F.row_number().over(Window.partitionBy(*cell).orderBy("id")).cast("long"))
    return placed.join(names, cell)


def _fitting_cells(receipts: DataFrame, gifts: DataFrame) -> DataFrame:
    """Pairs of cells that fit: (receipt_cell, gift_cell, difference, days, and what each has left)."""

    def cells(elements, side):
        return elements.where("place = 1").select(
            *PAIR, F.col("date").alias(f"{side}_date"), F.col("amount").alias(f"{side}_amount"), F.col("cell").alias(f"{side}_cell"),
            F.col("size").alias(f"{side}_left"), F.floor(F.unix_date("date") / MAX_DAYS).alias("month"), _amount_bin(F.col("amount")).alias("bin"),
        )

    near = F.array(F.lit(-1), F.lit(0), F.lit(1))
    wanted = cells(receipts, "receipt").withColumn("month", F.explode(F.transform(near, lambda i: F.col("month") + i)))
    wanted = wanted.withColumn("bin", F.explode(F.transform(near, lambda i: F.col("bin") + i)))
    difference = F.abs(F.col("receipt_amount") - F.col("gift_amount"))
    return (
        wanted.join(cells(gifts, "gift"), [*PAIR, "month", "bin"])
        .withColumns({"difference": difference, "days": F.abs(F.datediff("receipt_date", "gift_date"))})
        .where((F.col("days") <= MAX_DAYS) & (F.col("difference") * AMOUNT_PARTS <= F.abs("receipt_amount")))
        .select(
            "receipt_cell", "gift_cell", "difference", "days", "receipt_left", "gift_left",
            F.lit(0).cast("long").alias("receipt_used"), F.lit(0).cast("long").alias("gift_used"),
            F.col("receipt_cell").alias("receipt_next"), F.col("gift_cell").alias("gift_next"),
        )
    )


def _closest(open_cells: DataFrame) -> DataFrame:
    """The pairs of cells that come first for both, and how many of their reports can be matched now."""
    closeness = ["difference", "days"]
    order = [*closeness, "receipt_next", "gift_next"]
    ranked = open_cells
    for side in ("receipt", "gift"):
        window = Window.partitionBy(f"{side}_cell").orderBy(*order)
        ranked = ranked.withColumns(
            {
                f"{side}_place": F.row_number().over(window),
                f"{side}_tied": F.coalesce(F.lead(F.struct(*closeness)).over(window) == F.struct(*closeness), F.lit(False)),
            }
        )
    # Where another cell is just as close, the next ids decide after every single match.
    several = F.when(F.col("receipt_tied") | F.col("gift_tied"), F.lit(1)).otherwise(F.least("receipt_left", "gift_left"))
    return ranked.where("receipt_place = 1 and gift_place = 1").select(
        "receipt_cell", "gift_cell", "receipt_used", "gift_used", several.cast("long").alias("n")
    )


def _without(open_cells: DataFrame, settled: DataFrame, elements: dict[str, DataFrame]) -> DataFrame:
    """What is still open after ``settled``, with the next report of each cell."""
    for side, reports in elements.items():
        left, used = f"{side}_left", f"{side}_used"
        # The next report, for cells that have one left.
        following = settled.select(f"{side}_cell", (F.col(used) + F.col("n") + 1).alias("place"), F.col("n").alias("taken")).join(
            reports.select(F.col("cell").alias(f"{side}_cell"), "place", F.col("id").alias("following")), [f"{side}_cell", "place"], "left"
        )
        taken = F.coalesce("taken", F.lit(0))
        open_cells = open_cells.join(following.drop("place"), f"{side}_cell", "left").withColumns(
            {left: F.col(left) - taken, used: F.col(used) + taken, f"{side}_next": F.coalesce("following", f"{side}_next")}
        ).where(F.col(left) > 0).drop("taken", "following")
    return open_cells


def match_transfers(receipts: DataFrame, gifts: DataFrame) -> DataFrame:
    """Match reports of received and given transfers (giver, receiver, id, date, amount).

    A gift fits a receipt of the same two committees dated at most 30 days
    apart, with an amount within 2% of the receipt's. The fitting pair with the smallest difference
    in amount is matched first, then the fewest days apart, then the lowest
    ids; each report is used once. Ids tell the reports of a side apart.

    Returns (giver, receiver, receipt_id, gift_id, receipt_amt, gift_amt): one
    row per match, and one per report left over, with NULLs for the other side.
    Reports with a NULL committee, date or amount are left over.
    """
    sides = {"receipt": written(receipts.select(*PAIR, "id", "date", "amount"), "receipts"), "gift": written(gifts.select(*PAIR, "id", "date", "amount"), "gifts")}
    elements = {side: written(_elements(reports), f"{side}-cells") for side, reports in sides.items()}
    open_cells = written(_fitting_cells(elements["receipt"], elements["gift"]), "open-cells")
    steps = []
    while not open_cells.isEmpty():
        steps.append(written(_closest(open_cells), "settled-cells"))
        open_cells = written(_without(open_cells, steps[-1], elements), "open-cells")

    found = sides["receipt"].select(F.col("id").alias("receipt_id"), F.lit(None).cast("string").alias("gift_id")).limit(0)
    if steps:
        settled = reduce(DataFrame.unionByName, steps)
        taken = elements["receipt"].select(F.col("cell").alias("receipt_cell"), "place", F.col("id").alias("receipt_id")).join(settled, "receipt_cell")
        taken = taken.where("place > receipt_used and place <= receipt_used + n").select(
            "receipt_id", F.col("gift_cell").alias("cell"), (F.col("place") - F.col("receipt_used") + F.col("gift_used")).alias("place")
        )
        found = taken.join(elements["gift"].select("cell", "place", F.col("id").alias("gift_id")), ["cell", "place"]).select("receipt_id", "gift_id")
    receipt = sides["receipt"].select(*PAIR, F.col("id").alias("receipt_id"), F.col("amount").alias("receipt_amt"))
    gift = sides["gift"].select(*(F.col(c).alias(f"gift_{c}") for c in PAIR), F.col("id").alias("gift_id"), F.col("amount").alias("gift_amt"))
    both = receipt.join(found, "receipt_id", "left").join(gift, "gift_id", "full")
    return both.select(
        *(F.coalesce(c, f"gift_{c}").alias(c) for c in PAIR), "receipt_id", "gift_id", "receipt_amt", "gift_amt"
    )
