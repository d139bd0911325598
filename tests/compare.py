"""Helpers shared by the tests: order-free comparison of result tables."""

from __future__ import annotations

import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    """Rows of ``df`` as hashable tuples in the order of ``cols``."""
    return [tuple(_cell(v) for v in rec) for rec in df[cols].astype(object).itertuples(index=False, name=None)]


def same_rows(expected: pd.DataFrame, got: pd.DataFrame, cols: list[str] | None = None) -> tuple[bool, str]:
    """Multiset equality of two tables; a short diff when they differ."""
    cols = cols or list(expected.columns)
    e = pd.Series(rows(expected, cols)).value_counts()
    g = pd.Series(rows(got, cols)).value_counts()
    if e.equals(g.reindex(e.index)) and len(e) == len(g):
        return True, ""
    only_e = e.sub(g, fill_value=0)
    only_e = only_e[only_e > 0]
    only_g = g.sub(e, fill_value=0)
    only_g = only_g[only_g > 0]
    return False, f"missing {len(only_e)}: {list(only_e.index[:3])}\nextra {len(only_g)}: {list(only_g.index[:3])}"
