"""Order-insensitive comparison of result tables with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return out


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, name: str = "") -> None:
    """Both tables hold the same multiset of rows, floats compared with tolerance."""
    assert list(actual.columns) == list(expected.columns), (name, list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    assert len(a) == len(e), f"{name}: {len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"{name}: {len(bad)} rows differ, first {bad[:3]}"
