"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["endpoints", "site_payloads", "sites", "eva_payloads", "eva_records"]


def _canon(v):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, list):
            return tuple(_canon(x) for x in seq)
        v = seq
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def reference_rows(data_dir: str, sql: str, columns: list[str], dates=()) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    pdf = con.execute(sql).df()
    return _rows(pdf, columns, dates)


def spark_rows(df) -> Counter:
    dates = {c for c, t in df.dtypes if t == "date"}
    return _rows(df.toPandas(), df.columns, dates)


def _rows(pdf: pd.DataFrame, columns, dates) -> Counter:
    out = Counter()
    for r in pdf.to_dict("records"):
        key = []
        for c in columns:
            v = _canon(r[c])
            if c in dates and isinstance(v, str):
                v = v[:10]
            key.append(v)
        out[tuple(key)] += 1
    return out


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    got = spark_rows(df)
    dates = {c for c, t in df.dtypes if t == "date"}
    expected = reference_rows(data_dir, sql, df.columns, dates)
    extra, missing = got - expected, expected - got
    assert not extra and not missing, f"extra={list(extra.items())[:3]} missing={list(missing.items())[:3]}"
