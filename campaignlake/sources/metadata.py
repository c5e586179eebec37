"""Code lists and data dictionaries rebuilt from the regulator's help pages.

Pages are rows of (page_id, url, html). Code-list pages (``/codes/<name>.html``)
hold a two-column table of code and description after a header row;
dictionary pages (``/dictionary/<dataset>.html``) list a dataset's columns in
file order, with the attribute in cell 0 and the declared type text in cell 4.
Rows and cells are exploded with their positions, so extraction spreads over
the pages and keeps document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.html import cell_text, row_cells, table_rows, url_stem


def _page_rows(pages: DataFrame, url_part: str, key: str) -> DataFrame:
    """One row per table row after the first: (key, row_pos, cells)."""
    return (
        pages.where(F.col("url").contains(url_part))
        .select(url_stem(F.col("url")).alias(key), F.posexplode(table_rows(F.col("html"))).alias("row_pos", "row"))
        .where(F.col("row_pos") > 0)
        .select(key, "row_pos", row_cells(F.col("row")).alias("cells"))
    )


def extract_codebook_rows(pages: DataFrame) -> DataFrame:
    """(codebook, row_pos, code, description) from the code-list pages; rows
    with fewer than two cells are dropped."""
    rows = _page_rows(pages, "/codes/", "codebook").where(F.size("cells") >= 2)
    return rows.select(
        "codebook",
        F.col("row_pos").cast("int").alias("row_pos"),
        cell_text(F.get("cells", 0)).alias("code"),
        cell_text(F.get("cells", 1)).alias("description"),
    )


def extract_dictionary_rows(pages: DataFrame) -> DataFrame:
    """(dataset, position, attribute, type_text) from the dictionary pages.

    ``position`` numbers the kept rows of a page from 1 in document order;
    ``type_text`` is NULL for a row with fewer than five cells.
    """
    rows = _page_rows(pages, "/dictionary/", "dataset").where(F.size("cells") > 0)
    # The window sorts the rows of one page, which is small and bounded.
    order = Window.partitionBy("dataset").orderBy("row_pos")
    return rows.select(
        "dataset",
        F.row_number().over(order).cast("int").alias("position"),
        cell_text(F.get("cells", 0)).alias("attribute"),
        F.when(F.size("cells") >= 5, cell_text(F.get("cells", 4))).alias("type_text"),
    )


def normalize_type_text(text: Column, widest: bool = True) -> Column:
    """Declared type from dictionary text, in this order: upper-case and remove
    spaces; anything containing DATE is DATE; close an unclosed parenthesis;
    of alternatives ``AorB`` keep the one with the largest first number in
    parentheses (ties: the first; ``widest=False`` keeps the largest text);
    empty or NULL is VARCHAR(420)."""
    t = F.regexp_replace(F.upper(text), r"\s+", "")
    t = F.when(t.contains("DATE"), F.lit("DATE")).otherwise(t)
    opens = F.length(t) - F.length(F.replace(t, F.lit("("), F.lit("")))
    closes = F.length(t) - F.length(F.replace(t, F.lit(")"), F.lit("")))
    t = F.when(opens > closes, F.concat(t, F.lit(")"))).otherwise(t)
    # No declared type name contains "OR", so every "OR" separates alternatives.
    alternatives = F.split(t, "OR")
    if widest:
        ranked = F.transform(
            alternatives,
            lambda alt, i: F.struct(
                F.coalesce(F.regexp_extract(alt, r"\((\d+)", 1).try_cast("int"), F.lit(-1)).alias("width"),
                (-i).alias("first"),
                alt.alias("alt"),
            ),
        )
        chosen = F.array_max(ranked).getField("alt")
    else:
        chosen = F.array_max(alternatives)
    t = F.when(F.size(alternatives) > 1, chosen).otherwise(t)
    return F.when(t.isNull() | (t == ""), F.lit("VARCHAR(420)")).otherwise(t)


def spark_type_of(declared: Column) -> Column:
    """Column type used to read a field of the declared type."""
    base = F.regexp_extract(declared, r"^([A-Z0-9_]+)", 1)
    p = F.regexp_extract(declared, r"\(\s*(\d+)", 1)
    s = F.regexp_extract(declared, r"\(\s*\d+\s*,\s*(\d+)", 1)
    numeric = base.isin("NUMBER", "NUMERIC", "DECIMAL")
    return (
        F.when(declared == "DATE", F.lit("date"))
        .when(numeric & (s != ""), F.concat(F.lit("decimal("), p, F.lit(","), s, F.lit(")")))
        .when(numeric & (p != ""), F.concat(F.lit("decimal("), p, F.lit(",0)")))
        .when(base.isin("INTEGER", "INT"), F.lit("bigint"))
        .when(base == "FLOAT", F.lit("double"))
        .when(base == "BOOLEAN", F.lit("boolean"))
        .when(base == "TIMESTAMP", F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def text_width_of(declared: Column) -> Column:
    base = F.regexp_extract(declared, r"^([A-Z0-9_]+)", 1)
    width = F.regexp_extract(declared, r"\(\s*(\d+)", 1)
    return F.when(base.isin("VARCHAR", "VARCHAR2", "CHAR") & (width != ""), width.cast("int"))


def derive_dataset_schemas(dictionary_rows: DataFrame, widest: bool = True) -> DataFrame:
    """(dataset, position, column, declared_type, spark_type, width) per field."""
    declared = normalize_type_text(F.col("type_text"), widest)
    return dictionary_rows.select(
        "dataset",
        "position",
        F.lower("attribute").alias("column"),
        declared.alias("declared_type"),
    ).select(
        "dataset",
        "position",
        "column",
        "declared_type",
        spark_type_of(F.col("declared_type")).alias("spark_type"),
        text_width_of(F.col("declared_type")).alias("width"),
    )


def codebooks_from_pages(pages: DataFrame) -> DataFrame:
    """The combined codebooks table (codebook, code, description) rebuilt from
    the code-list pages."""
    return extract_codebook_rows(pages).select("codebook", "code", "description")
