"""Row-set comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["trade_log", "price_bars", "mc_scenarios", "session_hours", "events", "orders"]


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _is_float(series: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(series)


def _missing(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def _same(a, b, rel: float, abs_: float) -> bool:
    a_missing, b_missing = _missing(a), _missing(b)
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif out[c].dtype == object and out[c].map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(out[c]) or str(out[c].dtype).startswith("Int"):
            if str(out[c].dtype).startswith("Int"):
                out[c] = out[c].astype("float64")
        elif pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("object")
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if _is_float(s):
            keys[c] = s.round(3).fillna(float("-inf"))
        else:
            keys[c] = s.map(lambda v: (v is None or v is pd.NaT or (isinstance(v, float)
                                                                    and math.isnan(v))
                                             or v is pd.NA, str(v)))
    return keys


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6,
                abs_: float = 1e-6) -> str | None:
    """None when the two frames hold the same rows (any order), else a message."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    got, want = _normalise(got), _normalise(want)
    exact = [c for c in got.columns if not _is_float(got[c]) and not _is_float(want[c])]
    floats = [c for c in got.columns if c not in exact]
    order = exact + floats
    gk, wk = _sort_key(got[order]), _sort_key(want[order])
    g = got.loc[gk.sort_values(order).index].reset_index(drop=True)
    w = want.loc[wk.sort_values(order).index].reset_index(drop=True)
    for i in range(len(g)):
        for c in got.columns:
            if not _same(g.at[i, c], w.at[i, c], rel, abs_):
                return f"row {i} column {c}: {g.at[i, c]!r} vs {w.at[i, c]!r}"
    return None
