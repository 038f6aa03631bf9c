"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = ("loan_ledger", "customer_attributes", "customer_financials", "clickstream_features")


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif v == "NaN":
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((2, f"{v:.5e}"))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-5, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, sql: str, source_dir: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame equals the DuckDB query as a multiset of rows
    (or as a sequence when ``ordered``), with matching column names."""
    cols, ref = duckdb_rows(sql, source_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    ref = [tuple(_norm(v) for v in r) for r in ref]
    assert len(got) == len(ref), (len(got), len(ref))
    if not ordered:
        got.sort(key=_sort_key)
        ref.sort(key=_sort_key)
    for i, (g, r) in enumerate(zip(got, ref)):
        if not all(_close(a, b) for a, b in zip(g, r)):
            raise AssertionError(f"row {i} differs:\n spark  {g}\n duckdb {r}")
    return len(got)
