"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("tx_messages", "alert_rows", "lake_transactions", "landing_files", "landing_lines", "events",
          "landed_transactions", "landed_alerts")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, root: str, sql: str, money_slack: float = 0.0) -> list[str]:
    """Differences between the Spark result and the reference rows (empty when equal).

    Rows are compared as multisets on the Spark result's columns; floats within
    1e-9 relative or 1e-6 absolute, ``money_slack`` more for money columns.
    """
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref_cols, ref = duckdb_rows(root, sql)
    missing = [c for c in cols if c not in ref_cols]
    if missing:
        return [f"reference lacks columns {missing}"]
    idx = [ref_cols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in ref]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != reference {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    tol = max(money_slack, 1e-6)
    for g, w in zip(got, want):
        if not all(_close(a, b, abs_tol=tol) for a, b in zip(g, w)):
            problems.append(f"spark {g}\n      ref   {w}")
            if len(problems) > 5:
                break
    return problems
