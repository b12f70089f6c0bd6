"""Order-insensitive comparison of DataFrames with a tolerance for doubles."""

import math


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    return v


def rows_of(df, columns=None, digits=9):
    cols = columns or df.columns
    out = [tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(got, want, digits=9):
    cols = want.columns
    a, b = rows_of(got, cols, digits), rows_of(want, cols, digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"


def sorted_tuples(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))
