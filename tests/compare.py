"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "isoformat"):
        return str(v)[:10] if len(str(v)) >= 10 else str(v)
    if isinstance(v, int):
        return v
    return v


def _sort_key(x):
    if isinstance(x, float):
        return (False, f"{x:.4f}")
    return (x is None, str(x))


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple(_sort_key(x) for x in t))


def _close(x, y):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, duck_rel, columns=None):
    sp = [r.asDict(recursive=True) for r in spark_df.collect()]
    dk = duck_rel.fetchdf()
    cols = columns or list(dk.columns)
    dk_records = dk.to_dict("records")
    dk_records = [{k: (None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v) for k, v in r.items()} for r in dk_records]
    a = rows_of(sp, cols)
    b = rows_of(dk_records, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"first difference:\n spark {x}\n sql   {y}"


def assert_same_frames(a, b):
    """Two Spark results hold the same rows (order-insensitive)."""
    cols = sorted(a.columns)
    ra = rows_of([r.asDict(recursive=True) for r in a.collect()], cols)
    rb = rows_of([r.asDict(recursive=True) for r in b.collect()], cols)
    assert len(ra) == len(rb), f"row counts differ: {len(ra)} vs {len(rb)}"
    for x, y in zip(ra, rb):
        assert _close(x, y), f"first difference:\n {x}\n {y}"
