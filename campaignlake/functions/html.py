"""Table extraction from help-page HTML with Spark regular expressions.

Pages are small documents held one per row; rows and cells are pulled out with
``regexp_extract_all`` and exploded, so the work spreads over the pages.
A row runs from its ``<tr>`` to the next ``<tr>`` or the end of the table, and a
cell from its ``<td>``/``<th>`` to the next cell or the end of the row, so
unclosed tags are tolerated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|</table\s*>|$)"
CELL_PATTERN = r"(?is)<t[dh]\b[^>]*>(.*?)(?=<t[dh]\b|</tr\s*>|$)"

# Character entities decoded in cell text; &amp; goes last so that an escaped
# entity such as "&amp;lt;" decodes once, to "&lt;".
ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)


def table_rows(html: Column) -> Column:
    """Array of the inner HTML of each table row, in document order."""
    return F.regexp_extract_all(html, F.lit(ROW_PATTERN), 1)


def row_cells(row: Column) -> Column:
    """Array of the inner HTML of each cell of a row, in order."""
    return F.regexp_extract_all(row, F.lit(CELL_PATTERN), 1)


def cell_text(cell: Column) -> Column:
    """Tags removed, entities decoded, white space trimmed at both ends."""
    text = F.regexp_replace(cell, r"<[^>]*>", "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def url_stem(url: Column) -> Column:
    """The last path segment of a URL without its ``.html`` suffix."""
    return F.regexp_extract(url, r"([^/?#]+?)(?:\.html?)?(?:[?#].*)?$", 1)
