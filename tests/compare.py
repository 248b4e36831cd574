"""Order-insensitive comparison of query results, floats within a tolerance."""

import datetime
import math


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _key(v):
    """Sort key: floats coarsened so near-equal values sort together."""
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else float(f"{v:.5g}"))
    if v is None:
        return (0, "")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(type(v)), str(v))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, oracle_rows, limit=5):
    """Rows only on one side (first ``limit`` of each), after pairing."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_key)
    only_a, only_b = [], []
    if len(a) != len(b):
        sa, sb = set(map(repr, a)), set(map(repr, b))
        only_a = [r for r in a if repr(r) not in sb][:limit] or [f"{len(a)} rows"]
        only_b = [r for r in b if repr(r) not in sa][:limit] or [f"{len(b)} rows"]
        return only_a, only_b
    for x, y in zip(a, b):
        if not _same(x, y):
            only_a.append(x)
            only_b.append(y)
    return only_a[:limit], only_b[:limit]
