"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "order_landing", "dispatch_landing", "customer_landing", "landing_files", "stock_levels", "unit_sales",
    "sales_ledger",
)


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 1e-6) -> None:
    columns = spark_df.columns
    missing = [c for c in columns if c not in duck_df.columns]
    assert not missing, f"reference lacks columns {missing}"
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    want = rows_of(duck_df[columns].astype(object).where(duck_df[columns].notna(), None).to_dict("records"), columns)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} reference rows"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), f"{c}: {a} != {b} in {g}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g}"
