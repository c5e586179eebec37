"""Help-page extraction against a parser built on the standard library."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest

from campaignlake.plans import jobs
from campaignlake.sources.metadata import normalize_type_text
from campaignlake.sources.tables import read_table


class TableRows(HTMLParser):
    """Collects the text of each cell of each table row."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.rows, self.cell = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
            self.cell = None
        elif tag in ("td", "th") and self.rows:
            self.cell = []
            self.rows[-1].append(self.cell)

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)

    def handle_entityref(self, name):
        if self.cell is not None:
            self.cell.append(f"&{name};")

    def handle_charref(self, name):
        if self.cell is not None:
            self.cell.append(f"&#{name};")

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr"):
            self.cell = None


def cells_of(page):
    parser = TableRows()
    parser.feed(page)
    out = []
    for row in parser.rows:
        texts = []
        for cell in row:
            t = "".join(cell)
            for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
                t = t.replace(ent, ch)
            texts.append(t.strip())
        out.append(texts)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pages(request, spark, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    return folder, [tuple(r) for r in read_table(spark, folder, "meta_pages").select("url", "html").collect()]


def test_codebook_rows(spark, pages):
    folder, rows = pages
    want = []
    for url, page in rows:
        if "/codes/" not in url:
            continue
        name = url.rsplit("/", 1)[-1].removesuffix(".html")
        for pos, cells in enumerate(cells_of(page)):
            if pos > 0 and len(cells) >= 2:
                want.append((name, pos, cells[0], cells[1]))
    got = [tuple(r) for r in jobs.extract_codebook_rows(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_dictionary_rows(spark, pages):
    folder, rows = pages
    want = []
    for url, page in rows:
        if "/dictionary/" not in url:
            continue
        name = url.rsplit("/", 1)[-1].removesuffix(".html")
        kept = [c for c in cells_of(page)[1:] if len(c) > 0]
        for i, cells in enumerate(kept, start=1):
            want.append((name, i, cells[0], cells[4] if len(cells) >= 5 else None))
    got = [tuple(r) for r in jobs.extract_dictionary_rows(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_type_normalization(spark):
    cases = [
        ("NUMBER (14,2", "NUMBER(14,2)"),
        ("DATE(MM/DD/YYYY)", "DATE"),
        ("", "VARCHAR(420)"),
        (None, "VARCHAR(420)"),
        ("VARCHAR2(9) or VARCHAR2(18)", "VARCHAR2(18)"),
        ("varchar2(18) or varchar2(9)", "VARCHAR2(18)"),
        ("VARCHAR2(9) or VARCHAR2(9)", "VARCHAR2(9)"),
        ("NUMBER or VARCHAR2(9)", "VARCHAR2(9)"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "t string")
    got = [r[0] for r in df.select(normalize_type_text(df.t)).collect()]
    assert got == [b for _, b in cases]
    literal = [r[0] for r in df.select(normalize_type_text(df.t, widest=False)).collect()]
    assert literal[4] == "VARCHAR2(9)"


def test_schema_types(spark, sf001):
    got = {(r["dataset"], r["column"]): (r["spark_type"], r["width"]) for r in jobs.derive_dataset_schemas(spark, sf001).collect()}
    assert got[("individual_contributions", "transaction_amt")] == ("decimal(14,2)", None)
    assert got[("individual_contributions", "sub_id")] == ("decimal(19,0)", None)
    assert got[("individual_contributions", "image_num")] == ("string", 18)
    assert got[("individual_contributions", "transaction_dt")] == ("date", None)


def test_pages_rebuild_the_codebook_keys(spark, sf001):
    from campaignlake.sources.metadata import codebooks_from_pages

    rebuilt = codebooks_from_pages(read_table(spark, sf001, "meta_pages")).select("codebook", "code")
    stored = read_table(spark, sf001, "codebooks").select("codebook", "code")
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, stored.collect()))


def python_declared_type(text):
    """Type normalization written out in plain Python."""
    import re as _re

    t = _re.sub(r"\s+", "", (text or "").upper())
    if "DATE" in t:
        t = "DATE"
    if t.count("(") > t.count(")"):
        t += ")"
    alternatives = t.split("OR")
    if len(alternatives) > 1:
        best, best_width = None, None
        for alt in alternatives:
            m = _re.search(r"\((\d+)", alt)
            width = int(m.group(1)) if m else -1
            if best is None or width > best_width:
                best, best_width = alt, width
        t = best
    return t or "VARCHAR(420)"


def python_spark_type(declared):
    import re as _re

    base = _re.match(r"^([A-Z0-9_]*)", declared).group(1)
    numbers = _re.findall(r"\d+", declared[len(base):])
    if declared == "DATE":
        return "date"
    if base in ("NUMBER", "NUMERIC", "DECIMAL") and numbers:
        return f"decimal({numbers[0]},{numbers[1] if len(numbers) > 1 else 0})"
    return {"INTEGER": "bigint", "INT": "bigint", "FLOAT": "double", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp"}.get(
        base, "string"
    )


def test_schemas_match_plain_python(spark, pages):
    folder, _ = pages
    rows = jobs.extract_dictionary_rows(spark, folder).collect()
    want = {}
    for r in rows:
        declared = python_declared_type(r["type_text"])
        base = declared.split("(")[0]
        digits = declared[len(base):].strip("()").split(",")[0]
        width = int(digits) if base in ("VARCHAR", "VARCHAR2", "CHAR") and digits.isdigit() else None
        want[(r["dataset"], r["position"])] = (r["attribute"].lower(), declared, python_spark_type(declared), width)
    got = {
        (r["dataset"], r["position"]): (r["column"], r["declared_type"], r["spark_type"], r["width"])
        for r in jobs.derive_dataset_schemas(spark, folder).collect()
    }
    assert got == want
