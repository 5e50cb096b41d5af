"""Helpers comparing a Spark query with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["erp_lines", "b2w_ledger", "carrefour_ledger", "colombo_ledger", "viavarejo_ledger",
          "zoom_ledger", "orders", "lineitem"]


def _norm(v):
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal(1).scaleb(v.as_tuple().exponent))) if v == v else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duckdb_rows(sql: str, data_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())
