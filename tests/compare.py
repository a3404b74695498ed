"""Helpers to compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime
import json
import math
import os

import duckdb
import numpy as np


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(base: str):
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(base, f)}')")
    return con


def rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def sql_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return [tuple(norm(dict(zip(names, r))[c]) for c in cols) for r in res.fetchall()]


def canon(rows_, cols, json_cols=()):
    idx = {cols.index(c) for c in json_cols}

    def fix(r):
        return tuple(json.dumps(json.loads(x), sort_keys=True) if (i in idx and x is not None) else x
                     for i, x in enumerate(r))
    return sorted((fix(r) for r in rows_), key=lambda r: repr(_coarse(r)))


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def same(a, b) -> bool:
    """Equal rows, with floats compared to a relative tolerance of 1e-9 (absolute 1e-9)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b
