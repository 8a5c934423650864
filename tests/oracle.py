"""Compare a Spark result with equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["card_txn_raw", "card_txns", "score_requests", "predictions", "scored_inputs", "risk_policies"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - (v.utcoffset() or pd.Timedelta(0))
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-9,
                columns: list[str] | None = None):
    """Equal as multisets of rows (floats within ``tol``), keyed rows matched by key."""
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a = rows_of(got, cols)
    b = rows_of(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    if key:
        idx = [cols.index(k) for k in key]
        kb = {tuple(r[i] for i in idx): r for r in b}
        bad = []
        for r in a:
            k = tuple(r[i] for i in idx)
            other = kb.get(k)
            if other is None or not _close(r, other, tol):
                bad.append((r, other))
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    else:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
        bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
