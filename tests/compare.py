"""Row-bag comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    rel: float = 1e-9,
    abs_: float = 1e-6,
    skip_columns: Sequence[int] = (),
) -> None:
    """Assert two bags of rows are equal, floats within tolerance."""
    a = sorted(([_norm(v) for i, v in enumerate(r) if i not in skip_columns] for r in actual), key=_sort_key)
    e = sorted(([_norm(v) for i, v in enumerate(r) if i not in skip_columns] for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"column counts differ: {ra} vs {re_}"
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)), f"rows differ:\n  got      {ra}\n  expected {re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
