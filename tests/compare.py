"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "cell_readings", "cell_sites", "cell_pairs", "forecast_files", "holiday_days",
    "weather_daily", "case_daily", "web_pages",
)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c], 6) for c in columns) for r in df.collect()]


def rows_of_pandas(pdf, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        vals = []
        for v in rec:
            if v is pd.NaT or v is pd.NA:
                v = None
            elif isinstance(v, float) and math.isnan(v):
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            vals.append(_norm(v, 6))
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, root, sql, rel=1e-6):
    columns = spark_df.columns
    got = sorted(rows_of_spark(spark_df, columns), key=_key)
    exp_df = duck(root, sql)
    assert list(exp_df.columns) == columns, (list(exp_df.columns), columns)
    exp = sorted(rows_of_pandas(exp_df, columns), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (c, g, e)
            elif isinstance(a, tuple) and isinstance(b, tuple):
                assert len(a) == len(b), (c, g, e)
                for x, y in zip(a, b):
                    if isinstance(x, float):
                        assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (c, g, e)
                    else:
                        assert x == y, (c, g, e)
            else:
                assert a == b, (c, g, e)
