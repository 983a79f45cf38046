"""Helpers that compare a Spark result with a DuckDB reference query, cell by cell."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("raw_messages", "web_events", "rate_messages", "dead_letter_messages", "dau_blocks", "emitted_rate_messages")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its own name."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _cell(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return round(v, digits)
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _cell(v.item(), digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(records, names: list[str], columns: list[str], digits: int) -> list[tuple]:
    idx = [names.index(c) for c in columns]
    out = [tuple(_cell(rec[i], digits) for i in idx) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches(spark_df, sql: str, con, digits: int = 9, ignore: tuple[str, ...] = ()):
    """The Spark result equals the DuckDB query's rows (as multisets), floats to ``digits`` places."""
    got_names = list(spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    want_names = list(rel.columns)
    want = rel.fetchall()
    cols = [c for c in want_names if c not in ignore]
    assert [c for c in got_names if c not in ignore] == cols, (got_names, want_names)
    a, b = rows(got, got_names, cols, digits), rows(want, want_names, cols, digits)
    assert len(a) == len(b), f"{len(a)} rows, the DuckDB query has {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n  got  {x}\n  want {y}"
