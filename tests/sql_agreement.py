"""Run a job and a DuckDB statement over the same tables and compare the results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "usage_raw", "capacity_daily", "usage_samples", "forecast_points", "tenants", "cloud_regions", "service_tiers",
]


def run_sql(sql: str, sf_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, kind: str):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if kind in ("date", "timestamp"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return str(ts.date()) if kind == "date" else str(ts)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool) or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return round(float(v), 6)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], kinds: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, k) for v, k in zip(rec, kinds)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(job_df, sql_df: pd.DataFrame) -> None:
    columns = job_df.columns
    assert list(sql_df.columns) == columns, (list(sql_df.columns), columns)
    kinds = [f.dataType.typeName() for f in job_df.schema.fields]
    got = rows_of(job_df.toPandas(), columns, kinds)
    want = rows_of(sql_df, columns, kinds)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
