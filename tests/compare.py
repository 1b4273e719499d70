"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INCIDENT_TABLES = ("incident_reports", "incident_updates", "crime_codes", "online_reports")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table as a view of its name."""
    con = duckdb.connect()
    for name in INCIDENT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns, digits=6):
    return sorted(
        (tuple(_norm(r[c], digits) for c in columns) for r in df.collect()),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def rows_of_duck(con, sql, columns, digits=6):
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) AS q")
    return sorted(
        (tuple(_norm(x, digits) for x in row) for row in res.fetchall()),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def assert_same_rows(df, con, sql, digits=6):
    """The Spark DataFrame and the DuckDB statement give the same multiset of rows."""
    columns = df.columns
    got = rows_of_spark(df, columns, digits)
    want = rows_of_duck(con, sql, columns, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference: {a} != {b}"
