"""Ingest: line rules against a brute-force Python parser, hand-made edge
cases, idempotent cycle replacement and a ZIP round trip."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from campaignlake.operators.ingest import find_rejects, parse_dataset_lines
from campaignlake.plans import ingest
from campaignlake.schemas import DATASETS, INDIVIDUAL_CONTRIBUTIONS
from campaignlake.session import new_work_root
from campaignlake.sources.archives import list_landed_archives, read_zip_lines
from campaignlake.sources.tables import read_table

decimal.getcontext().prec = 200

NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def py_parse(line: bytes, dataset):
    """Reference line rules, one line at a time in plain Python."""
    s = line.decode("utf-8", "ignore").replace(",|", "|").replace('"', "").replace("'", "")
    if s.strip() == "":
        return None
    parts = s.split("|")
    values, bad = [], []
    for i, f in enumerate(dataset.fields):
        raw = parts[i] if i < len(parts) else None
        raw = None if raw == "" else raw
        value = raw
        if f.kind == "string":
            if raw is not None and len(raw) > f.width:
                bad.append(f.name)
        elif f.kind == "decimal":
            value = None
            if raw is not None and NUMERIC.match(raw):
                d = decimal.Decimal(raw.strip()).quantize(
                    decimal.Decimal(1).scaleb(-f.scale), rounding=decimal.ROUND_HALF_UP
                )
                if abs(d) >= 10 ** (f.precision - f.scale):
                    bad.append(f.name)
                else:
                    value = d
        else:
            value = None
            if raw is not None:
                for pattern, fmt in ((r"\d{8}", "%m%d%Y"), (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")):
                    if re.fullmatch(pattern, raw):
                        try:
                            value = dt.datetime.strptime(raw, fmt).date()
                            break
                        except ValueError:
                            pass
        values.append(value)
    return values, bad


def expected(rows, dataset):
    accepted, rejected = [], []
    for archive, member, line_no, line in rows:
        name = archive.rsplit("/", 1)[-1]
        if "/" in member or not name.startswith(dataset.file_code):
            continue
        parsed = py_parse(bytes(line), dataset)
        if parsed is None:
            continue
        values, bad = parsed
        cycle = int(archive.split("/")[-2])
        if bad:
            rejected.append((archive, member, line_no, tuple(bad)))
        else:
            accepted.append(tuple(values) + (cycle,))
    return accepted, rejected


def _key(row):
    return tuple("" if v is None else repr(v) for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines_and_rows(request, spark, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    lines = read_table(spark, folder, "bulk_lines")
    rows = [tuple(r) for r in lines.select("archive", "member", "line_no", "line").collect()]
    return lines, rows


@pytest.mark.parametrize(
    "name",
    [
        "individual_contributions",
        "committee_contributions",
        "operating_expenditures",
        "candidate_master",
        "committee_master",
        "cand_comm_linkage",
    ],
)
def test_parse_matches_python_rules(lines_and_rows, name):
    lines, rows = lines_and_rows
    dataset = DATASETS[name]
    want_acc, want_rej = expected(rows, dataset)
    parsed = parse_dataset_lines(lines, dataset)
    got_acc = [tuple(r) for r in parsed.where(F.size("bad_columns") == 0).select(*dataset.columns, "year").collect()]
    got_rej = [
        (r[0], r[1], r[2], tuple(r[3]))
        for r in parsed.where(F.size("bad_columns") > 0)
        .select("archive", "member", "line_no", "bad_columns")
        .collect()
    ]
    assert sorted(got_acc, key=_key) == sorted(want_acc, key=_key)
    assert sorted(got_rej, key=_key) == sorted(want_rej, key=_key)


def test_find_rejects_single_pass_equals_per_dataset(lines_and_rows):
    lines, rows = lines_and_rows
    want = []
    for d in DATASETS.values():
        want += expected(rows, d)[1]
    got = [(r[0], r[1], r[2], tuple(r[3])) for r in find_rejects(lines).select(
        "archive", "member", "line_no", "bad_columns").collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def _lines(spark, archive, entries):
    return spark.createDataFrame(
        [(archive, member, i, bytearray(b)) for i, (member, b) in enumerate(entries)],
        "archive string, member string, line_no bigint, line binary",
    )


def test_line_rules_edge_cases(spark):
    # Made-up lines for the test, one per rule.
    base = b"C00000001|N|Q1|P2024|1|15|IND|%s|CITY|%s|12345||||%s||T1|1|||%s"
    cases = [
        base % (b"b\xe9c", b"CA", b"10.00", b"1"),  # invalid byte deleted
        base % (b"\"O'NEIL, PAT\"", b"CA", b"10.00", b"2"),  # quotes deleted
        base % (b"A,", b"CA", b"10.00", b"3"),  # comma before a pipe dropped
        base % (b"X", b"CAL", b"10.00", b"4"),  # too wide: rejected
        base % (b"X", b"CA", b"10000000000000", b"5"),  # overflow: rejected
        base % (b"X", b"CA", b"abc", b"6"),  # unparseable: NULL, kept
        b"",  # blank: skipped
        b"C00000002|N",  # short row: padded with NULL
        base % (b"X", b"CA", b"1", b"4123120241234567891") + b"|surplus",
        b"\t \r",  # white space only: skipped
    ]
    df = _lines(spark, "bulk/2024/indiv24.zip", [("itcont.txt", c) for c in cases] + [("by_date/x.txt", cases[0])])
    parsed = parse_dataset_lines(df, INDIVIDUAL_CONTRIBUTIONS).orderBy("line_no").collect()
    assert len(parsed) == 8
    by_no = {r["line_no"]: r for r in parsed}
    assert by_no[0]["name"] == "bc"
    assert by_no[1]["name"] == "ONEIL, PAT"
    assert by_no[2]["name"] == "A"
    assert list(by_no[3]["bad_columns"]) == ["state"]
    assert list(by_no[4]["bad_columns"]) == ["transaction_amt"]
    assert by_no[5]["transaction_amt"] is None and list(by_no[5]["bad_columns"]) == []
    assert by_no[7]["cmte_id"] == "C00000002" and by_no[7]["sub_id"] is None
    assert by_no[8]["sub_id"] == decimal.Decimal("4123120241234567891")
    assert all(r["year"] == 2024 for r in parsed)


def test_dates_read_two_layouts(spark):
    df = spark.createDataFrame([("01312024",), ("01/31/2024",), ("02302024",), ("1312024",), ("",)], "s string")
    from campaignlake.functions.parsing import parse_date

    got = [r[0] for r in df.select(parse_date(F.nullif("s", F.lit("")))).collect()]
    assert got == [dt.date(2024, 1, 31), dt.date(2024, 1, 31), None, None, None]


def test_reload_replaces_one_cycle_idempotently(spark, sf001):
    lines = read_table(spark, sf001, "bulk_lines")
    warehouse = new_work_root(spark, "test-warehouse")

    def snapshot(df):
        rows = sorted(map(_key, df.collect()))
        counts = {}
        for r in df.groupBy("year").count().collect():
            counts[r["year"]] = r["count"]
        return rows, counts

    full_rows, full_counts = snapshot(ingest.ingest_dataset(lines, "individual_contributions", warehouse))
    assert snapshot(ingest.reload_cycle(lines, "individual_contributions", warehouse, 2024)) == (full_rows, full_counts)
    assert snapshot(ingest.reload_cycle(lines, "individual_contributions", warehouse, 2024)) == (full_rows, full_counts)
    # A cycle whose reload has no lines ends up empty; the others stay.
    empty = lines.where(F.lit(False))
    _, counts = snapshot(ingest.reload_cycle(empty, "individual_contributions", warehouse, 2022))
    assert counts == {y: n for y, n in full_counts.items() if y != 2022}


def test_zip_round_trip(spark, tmp_path):
    # Made-up archive: two top-level members and one nested copy.
    folder = tmp_path / f"landing-{uuid.uuid4().hex[:6]}" / "2024"
    os.makedirs(folder)
    members = {
        "a.txt": [b"x|1", b"y|2", b"z\xe9|3"],
        "b.txt": [b"w|4"],
        "sub/c.txt": [b"nested|5"],
        # Larger than one read chunk, so lines cross chunk boundaries.
        "big.txt": [b"line %07d|%s" % (i, b"v" * (i % 13)) for i in range(400_000)],
    }
    with zipfile.ZipFile(folder / "indiv24.zip", "w") as zf:
        for name, lines in members.items():
            zf.writestr(name, b"\r\n".join(lines) + b"\n")
    archives = list_landed_archives(spark, str(tmp_path))
    got = read_zip_lines(archives, lines_per_batch=7777).select("member", "line_no", "line").collect()
    got = sorted((r[0], r[1], bytes(r[2])) for r in got)
    want = sorted((m, i, b) for m, ls in members.items() if "/" not in m for i, b in enumerate(ls))
    assert got == want


def test_discover_archives_against_sql(spark, sf001, odd):
    from campaignlake.plans import jobs
    from campaignlake.sources.archives_sql import DISCOVER_ARCHIVES

    from .helpers import assert_same, duck

    for folder in (sf001, odd):
        assert_same(jobs.discover_archives(spark, folder), duck(folder), DISCOVER_ARCHIVES)


def test_replace_cycle_and_union_of_cycle_tables(spark):
    from campaignlake.operators.ingest import union_cycle_tables
    from campaignlake.plans.store import replace_cycle

    # Made-up rows of two cycles.
    table = f"{new_work_root(spark, 'test-store')}/t"
    df = spark.createDataFrame([(1, 2022), (2, 2024), (3, 2024)], "v int, year int")
    df.write.partitionBy("year").parquet(table)
    replace_cycle(spark.createDataFrame([(9, 2024)], "v int, year int"), table, 2024)
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == [(1, 2022), (9, 2024)]
    replace_cycle(spark.createDataFrame([], "v int, year int"), table, 2022)
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == [(9, 2024)]
    union = union_cycle_tables({2020: spark.createDataFrame([(5,)], "v int"), 2022: spark.createDataFrame([(6,), (6,)], "v int")})
    assert sorted(tuple(r) for r in union.collect()) == [(5, 2020), (6, 2022), (6, 2022)]


def test_read_codebook_file(spark, tmp_path):
    from campaignlake.sources.tables import read_codebook_file

    # Made-up code list with a quoted label holding a doubled quote and a pipe.
    path = tmp_path / "transaction_types.csv"
    path.write_text('code|description\n15|Contribution\n24A|"Opposing ""independent"" | expenditure"\n')
    rows = [tuple(r) for r in read_codebook_file(spark, str(path), "transaction_types").collect()]
    assert rows == [
        ("transaction_types", "15", "Contribution"),
        ("transaction_types", "24A", 'Opposing "independent" | expenditure'),
    ]


def test_stage_parquet_names_current_cycles_by_run_date(spark):
    from campaignlake.plans.store import stage_parquet

    root = new_work_root(spark, "test-stage")
    df = spark.createDataFrame([(1,)], "v int")
    as_of = dt.date(2025, 3, 1)
    closed = stage_parquet(df, root, "individual_contributions", 2024, as_of, "2025-03-01")
    current = stage_parquet(df, root, "individual_contributions", 2026, as_of, "2025-03-01")
    assert closed.endswith("/2024/individual_contributions_2024")
    assert current.endswith("/2026/2025-03-01_individual_contributions_2026")
    assert spark.read.parquet(current).count() == 1
