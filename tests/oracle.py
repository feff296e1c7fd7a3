"""Compare a Spark DataFrame with a DuckDB query over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("transfers", "developer_wallets", "opening_balances", "track_proportions", "carryover_additions",
          "legacy_payouts", "app_directory", "payout_history", "payout_deductions")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    key = lambda r: tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in r)
    return sorted(rows, key=key)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, sql: str, tables_dir: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    got = spark_df.toPandas()
    want = duck(tables_dir).sql(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
        got, want = got[common], want[common]
    if len(got) != len(want):
        problems.append(f"rows {len(got)} != {len(want)}")
        return problems
    g, w = _rows(got), _rows(want)
    bad = 0
    for rg, rw in zip(g, w):
        if not all(_close(a, b, rel) for a, b in zip(rg, rw)):
            bad += 1
            if bad <= 3:
                problems.append(f"row {rg} != {rw}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems


def compare_frames(got_df, want_df, rel: float = 1e-9) -> list[str]:
    """Differences between two Spark DataFrames with the same columns."""
    got, want = got_df.toPandas(), want_df.select(*got_df.columns).toPandas()
    if len(got) != len(want):
        return [f"rows {len(got)} != {len(want)}"]
    bad = [(a, b) for a, b in zip(_rows(got), _rows(want)) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    return [f"{len(bad)} rows differ, e.g. {bad[0]}"] if bad else []
