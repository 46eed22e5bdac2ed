"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column],
                   order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest in ``order``.

    ``order`` is compared lexicographically, every column descending, e.g.
    load time, then batch, then file, then position.  Implemented as a
    grouped ``max`` of whole rows, ``order`` first, so that Spark aggregates
    partially before the shuffle: repeated copies of a row within a partition
    collapse early.  Rows equal in ``order`` are told apart by their other values.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else None for k in keys]
    others = [c for c in df.columns if c not in key_names]
    first = [c for c in order if c in others]
    best = F.max(F.struct(*first, *[c for c in others if c not in first]))
    out = df.groupBy(*key_cols).agg(best.alias("_latest"))
    names = [c for c in out.columns if c != "_latest"]
    return out.select(*names, *[F.col("_latest")[c].alias(c) for c in others])


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns``, NULL equal to NULL."""
    return df.select(*columns).distinct()
