"""Result comparison used to check jobs against reference SQL: rows as a
multiset, floating-point values within a relative tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both hold the same rows (columns matched by name), else a short reason."""
    if sorted(actual.columns) != sorted(expected.columns):
        return f"columns differ: {sorted(actual.columns)} vs {sorted(expected.columns)}"
    cols = sorted(actual.columns)
    a = sorted((tuple(_norm(v) for v in r) for r in actual[cols].itertuples(index=False)), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False)), key=_key)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            return f"first differing row: {dict(zip(cols, ra))} vs {dict(zip(cols, re_))}"
    return None
