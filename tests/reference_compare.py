"""Compare a Spark result with the same query stated in SQL and run by DuckDB.

Rows are compared as multisets: both sides are sorted on a rounded key and
then matched cell by cell, floats within a relative and absolute tolerance
(sums of the same values in another order differ in the last bits).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "import_records",
    "tariff_schedule",
    "policy_measures",
    "trade_interventions",
    "notice_texts",
    "partner_countries",
    "partner_aliases",
    "scheme_members",
    "scheme_periods",
    "code_tree",
    "vintage_concordance",
    "vintage_correlation",
)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, bool):
        return (1, float(v))
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return (1, float("inf"))
        return (1, round(f, 6))
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    if isinstance(v, tuple):
        return (4, tuple(_key(x) for x in v))
    return (2, str(v))


def _same(a, b, rel: float, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b) or (isinstance(a, bool) and isinstance(b, bool) and a == b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, tol) for x, y in zip(a, b))
    return a == b


def diff(left, right, rel: float = 1e-9, tol: float = 1e-9, show: int = 5) -> str | None:
    """None when the two (columns, rows) results agree, else a short description."""
    lcols, lrows = left
    rcols, rrows = right
    if [c.lower() for c in lcols] != [c.lower() for c in rcols]:
        return f"columns differ: {lcols} vs {rcols}"
    a = sorted((tuple(_norm(v) for v in r) for r in lrows), key=lambda r: tuple(_key(v) for v in r))
    b = sorted((tuple(_norm(v) for v in r) for r in rrows), key=lambda r: tuple(_key(v) for v in r))
    if len(a) != len(b):
        sa = {tuple(_key(v) for v in r) for r in a}
        sb = {tuple(_key(v) for v in r) for r in b}
        only_a = [r for r in a if tuple(_key(v) for v in r) not in sb][:show]
        only_b = [r for r in b if tuple(_key(v) for v in r) not in sa][:show]
        return f"row counts differ: {len(a)} vs {len(b)}; only left {only_a}; only right {only_b}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, rel, tol) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:show]}"
    return None
