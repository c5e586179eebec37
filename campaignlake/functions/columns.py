"""Small column-expression helpers shared by the models and reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(col: Column | str, labels: Mapping[str, str], otherwise: Column | None = None) -> Column:
    """Searched CASE: map exact codes to labels, else ``otherwise`` (NULL by default)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr.otherwise(otherwise if otherwise is not None else F.lit(None).cast("string"))


def decode_keep(col: str, labels: Mapping[str, str]) -> Column:
    """Searched CASE that leaves unknown codes (and NULL) unchanged."""
    return decode(col, labels, F.col(col))


def names_filter(col: str, names: str | Iterable[str] | None) -> Column:
    """Optional run-time filter: ``None`` keeps every row, else exact matches."""
    if names is None:
        return F.lit(True)
    if isinstance(names, str):
        names = [names]
    return F.col(col).isin(list(names))


def top_order(total: str, *keys: str) -> list[Column]:
    """Ordering for ranked cards: total descending, then keys ascending, NULLs last."""
    return [F.desc_nulls_last(total)] + [F.asc_nulls_last(k) for k in keys]
