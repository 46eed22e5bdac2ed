"""Row-set comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    """The same multiset of rows (same list, if ``ordered``)."""
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0"
                                           ).description]
    assert list(spark_df.columns) == duck_cols, (spark_df.columns, duck_cols)
    a = rows_of_spark(spark_df)
    b = rows_of_duck(con, sql)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
