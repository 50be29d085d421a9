"""Comparing result rows across engines, floats within a tolerance."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    return v


def sort_key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_rows_match(got, want, tol: float = 1e-6, ordered: bool = False):
    """Compare two lists of row tuples; floats within an absolute/relative tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            a, b = _norm(a), _norm(b)
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b)), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"
