"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(got, expected, rel: float = 1e-9, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists; empty when they match."""
    g = [tuple(_norm(x) for x in r) for r in got]
    e = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    out = []
    if len(g) != len(e):
        out.append(f"row count {len(g)} != {len(e)}")
    for a, b in zip(g, e):
        if not _close(a, b, rel):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out
