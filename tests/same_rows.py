"""Comparison of a job's rows with those of its reference SQL in DuckDB."""

from __future__ import annotations

import math
import os


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(sf_dir: str):
    """A DuckDB connection with every Parquet table of a folder as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(sf_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name)}')")
    return con


def _norm(v):
    import datetime as dt

    import numpy as np
    import pandas as pd

    if v is None:
        return ("~null",)
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return ("~nan",)
        return ("f", float(v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", ts.value // 1000)
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("o", v)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def _coarse(v):
    if isinstance(v, tuple) and v and v[0] == "f":
        return ("f", float(f"{v[1]:.6g}"))
    if isinstance(v, tuple) and v and v[0] == "l":
        return ("l", tuple(_coarse(x) for x in v[1]))
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and a and a[0] in ("l",):
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and not (a and isinstance(a[0], str)):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql, columns=None):
    """Both sides hold the same multiset of rows (floats equal to a relative 1e-9)."""
    columns = columns or spark_df.columns

    def key(row):
        return repr(tuple(_coarse(v) for v in row))

    got = sorted(rows_of_spark(spark_df, columns), key=key)
    want = sorted(rows_of_duck(con, sql, columns), key=key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), f"first difference: {g} != {w}"
