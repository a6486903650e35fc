"""Comparing a Spark result with the same result stated in SQL over DuckDB views."""

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("arrivals", "model_runs", "feature_values", "series_orders", "net_configs", "period_marks")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows(pdf):
    cols = sorted(pdf.columns)
    return sorted((tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)), key=repr)


def assert_same(spark_df, folder, sql, rel=1e-6):
    got = spark_df.toPandas()
    want = duck(folder).sql(sql).df()
    assert sorted(got.columns) == sorted(want.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == v or abs(u - v) <= 1e-5 + rel * max(abs(u), abs(v)), (x, y)
            else:
                assert u == v, (x, y)
