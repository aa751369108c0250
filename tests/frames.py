"""Comparing small results from Spark and from a reference query as plain rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (str, bytes, dt.date)):
        return _norm(v.item())
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:+.5e}" if not math.isinf(v) else str(v)))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def spark_result(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_result(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(actual, expected, key: list[str] | None = None, rel: float = 1e-6) -> None:
    """Same multiset of rows, doubles equal within ``rel``; NaN equals NaN."""
    acols, arows = actual
    ecols, erows = expected
    assert sorted(acols) == sorted(ecols), (acols, ecols)
    assert len(arows) == len(erows), f"row count {len(arows)} != {len(erows)}"
    order = (key or []) + [c for c in acols if c not in (key or [])]
    ai = [acols.index(c) for c in order]
    ei = [ecols.index(c) for c in order]
    a = sorted((tuple(r[i] for i in ai) for r in arows), key=_sort_key)
    e = sorted((tuple(r[i] for i in ei) for r in erows), key=_sort_key)
    for ra, re_ in zip(a, e):
        for name, x, y in zip(order, ra, re_):
            assert _close(x, y, rel), f"column {name}: {x!r} != {y!r}\nrow {ra}\nvs  {re_}"


def broadcast_part(df) -> str:
    """What builds the tables that a collected frame sent whole to every executor, since their last shuffle, as text."""
    built, level, inside = [], -1, False
    for line in df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines():
        depth = len(line) - len(line.lstrip(" :+-*("))
        if "BroadcastExchange" in line:
            level, inside = depth, True
        elif depth <= level or "ShuffleQueryStage" in line:
            inside = False
        if inside:
            built.append(line)
    return "\n".join(built)
