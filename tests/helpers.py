"""Result comparison between a Spark DataFrame and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, float):
        return ("num", str(decimal.Decimal(repr(round(v, 6))).normalize()))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((x[0], "" if x[1] is None else repr(x[1])) for x in row)


def normalize_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return normalize_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalize_rows(cur.fetchall())


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = spark_rows(df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    for i, (a, b) in enumerate(zip(got, expected)):
        assert a == b, f"row {i}: {a} != {b}"
