"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["raw_machine_logs", "late_raw_logs", "log_file_lines", "fct_machine_metrics", "events"]


def duck(root: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return float(v)
    return v


def normalise(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, root, sql, digits=6, drop=(), ordered_by=None):
    """The Spark DataFrame and the SQL give the same rows, ignoring `drop`."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    dcols, want = duck(root, sql)
    idx = [dcols.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want]
    g, w = normalise(got, digits), normalise(want, digits)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; only in SQL: {missing}")
    if ordered_by:
        col, desc = ordered_by
        vals = [_norm(r[cols.index(col)], digits) for r in got]
        pairs = zip(vals, vals[1:])
        assert all((a >= b) if desc else (a <= b) for a, b in pairs if a is not None and b is not None)
    return len(got)
