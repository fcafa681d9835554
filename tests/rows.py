"""Row comparison with a float tolerance, independent of row order."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, float):
        return ("n",) if math.isnan(v) else ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z",)
    return ("v", v)


def _key(v):
    if v[0] == "f":
        return ("f", round(v[1], 6))
    if v[0] == "l":
        return ("l", tuple(_key(x) for x in v[1]))
    return (v[0], str(v[1:]))


def _close(a, b, tol):
    if a[0] != b[0]:
        if {a[0], b[0]} <= {"f", "v"}:
            return math.isclose(float(a[1]), float(b[1]), rel_tol=tol, abs_tol=tol)
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(actual, expected, tol=1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: tuple(map(_key, r)))
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: tuple(map(_key, r)))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y)), f"{x} != {y}"
