"""Comparison of a Spark result with an expected table, row for row."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def expected_rows(con, query: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts with exact decimals."""
    return con.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(spark_df, expected, columns=None, float_tol=1e-6):
    columns = columns or list(spark_df.columns)
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    if isinstance(expected, pd.DataFrame):
        expected = expected.to_dict("records")
    want = rows_of(expected, columns)
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
