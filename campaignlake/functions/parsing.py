"""Typing of delimited fields by a declared dictionary, with reject reasons.

Two kinds of bad value are told apart. Text that does not parse as a number or
date becomes NULL and the row is kept. A value that breaks its declared width
or precision marks the row for rejection, and its column is named in the
row's reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import Field

# Date layouts accepted in the files, tried in order.
DATE_FORMATS = ("MMddyyyy", "MM/dd/yyyy")

# Text that is shaped like a plain or exponent decimal number.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_date(raw: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    return F.coalesce(*[F.try_to_date(raw, fmt) for fmt in formats])


def _wide_decimal(raw: Column, scale: int) -> Column:
    return raw.try_cast(f"decimal(38,{scale})")


def typed_value(raw: Column, f: Field) -> Column:
    """The field's value in its declared type; NULL when it does not parse or fit."""
    if f.kind == "decimal":
        return _wide_decimal(raw, f.scale).try_cast(f"decimal({f.precision},{f.scale})")
    if f.kind == "date":
        return parse_date(raw)
    return raw


def breaks_declaration(raw: Column, f: Field) -> Column:
    """True when a non-NULL value is longer or larger than declared."""
    if f.kind == "string":
        return F.coalesce(F.length(raw) > F.lit(f.width), F.lit(False))
    if f.kind == "decimal":
        wide = _wide_decimal(raw, f.scale)
        narrow = wide.try_cast(f"decimal({f.precision},{f.scale})")
        too_large = wide.isNotNull() & narrow.isNull()
        beyond_wide = wide.isNull() & raw.rlike(NUMERIC_TEXT)
        return F.coalesce(too_large | beyond_wide, F.lit(False))
    return F.lit(False)


def names_where(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in the given order.

    Built with ``concat_ws`` (which skips NULLs) and ``split`` rather than a
    lambda, so the expression stays inside whole-stage code generation.
    """
    joined = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def reject_reasons(raws: list[tuple[Field, Column]]) -> Column:
    """Names of the columns that break their declaration, in file order."""
    return names_where([(f.name, breaks_declaration(raw, f)) for f, raw in raws])
