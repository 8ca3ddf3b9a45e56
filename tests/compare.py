"""Compare a Spark result with an expected table, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _normal(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in record))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats within ``tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    float_cols = [
        c for c in cols
        if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])
    ]
    exact = [c for c in cols if c not in float_cols]
    left = sorted(rows_of(actual, exact + float_cols), key=_key)
    right = sorted(rows_of(expected, exact + float_cols), key=_key)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for a, b in zip(left, right):
        if a[: len(exact)] != b[: len(exact)] or not all(
            _close(x, y, tol) for x, y in zip(a[len(exact):], b[len(exact):])
        ):
            raise AssertionError(f"row differs:\n  got      {a}\n  expected {b}")


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
