"""Line cleaning and splitting for bulk archive lines.

All of these are built-in Spark expressions, so a whole ingest runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "\ufffd"
# Stands in for a genuine U+FFFD while invalid bytes are removed; made of two
# Unicode noncharacters, which do not occur in interchanged text.
_PROTECT = "\uffff\ufffe"


def repair_utf8(col: Column) -> Column:
    """Delete the bytes of a line that are not valid UTF-8, line by line.

    Valid lines pass through untouched. In an invalid line every undecodable
    byte sequence is dropped, and any U+FFFD that was already in the text
    survives.
    """
    protected = F.replace(col, F.lit(REPLACEMENT_CHAR), F.lit(_PROTECT))
    repaired = F.replace(
        F.replace(F.make_valid_utf8(protected), F.lit(REPLACEMENT_CHAR), F.lit("")),
        F.lit(_PROTECT),
        F.lit(REPLACEMENT_CHAR),
    )
    return F.when(F.is_valid_utf8(col), col).otherwise(repaired)


def clean_line(col: Column) -> Column:
    """Drop one comma directly before each pipe (one left-to-right pass), then
    delete every double and single quote."""
    return F.translate(F.replace(col, F.lit(",|"), F.lit("|")), "\"'", "")


def decode_line(binary_col: Column) -> Column:
    """Bytes of an archive line to cleaned text."""
    return clean_line(repair_utf8(binary_col.cast("string")))


def is_blank(text: Column) -> Column:
    """Empty or white space only (after cleaning)."""
    return text.rlike(r"^\s*$")


def split_fields(text: Column) -> Column:
    """Split a cleaned line on the pipe, keeping empty fields."""
    return F.split(text, r"\|", -1)


def field(fields: Column, position: int) -> Column:
    """The 0-based field, NULL when missing or empty."""
    return F.nullif(F.get(fields, position), F.lit(""))


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Name of the folder that holds the file at ``path``."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)
