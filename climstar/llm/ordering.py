"""Gapless numbers for the rows of a sorted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climstar.llm.storage import stored


def numbered(df: DataFrame, order: list[str | Column], name: str = "at") -> DataFrame:
    """``df`` with ``name`` = 0, 1, ... in ``order``, stored in the shared folder.

    Tasks sort and number their own ranges; only how many rows each task has
    passes through the driver.
    """
    rows = stored(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row")),
        "sorted-rows")
    sizes = sorted(rows.groupBy("_task").count().collect())
    starts, total = [], 0
    for task, n in sizes:
        starts.append((task, total))
        total += n
    offsets = df.sparkSession.createDataFrame(starts, "_task int, _start long")
    # One row per task.
    return rows.join(F.broadcast(offsets), "_task").select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_start") + F.col("_row")).alias(name))
