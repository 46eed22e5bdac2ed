"""Surrogate keys for dimension members.

New members get the numbers after the current maximum, in natural-key
order; members that already have a key keep it.  Numbering is distributed:
a global sort range-partitions the new members, each partition numbers its
rows locally, and a per-partition offset (one small row per partition)
turns local positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climstar.session import ensure_checkpoint_dir


def number_in_order(df: DataFrame, order: Sequence[Column], out: str,
                    start: int = 1) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order``, with no gaps.

    The sorted, locally numbered rows are checkpointed before the offsets are
    computed, because a second evaluation of a range partitioning may draw
    different boundaries.
    """
    ensure_checkpoint_dir(df.sparkSession)
    local = (df.orderBy(*order)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id())
             .checkpoint(eager=True))
    per_part = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: its size is bounded by the partition count.
    numbered = local.join(F.broadcast(offsets), "_part")
    key = (F.lit(start) + F.col("_offset") + F.col("_pos")
           - F.col("_first")).cast("int")
    return numbered.withColumn(out, key).drop("_part", "_pos", "_first",
                                              "_offset")


def assign_keys(members: DataFrame, existing: DataFrame | None,
                natural_key: Sequence[str], key: str, last_key: int = 0) -> DataFrame:
    """``members`` (one row per natural key) with their keys.

    Those in ``existing`` keep the key they have there. New ones are numbered in
    natural-key order after ``last_key``, the greatest key ever given (by default the
    greatest existing one), so a key is not given to another member later.
    """
    order = [F.col(c) for c in natural_key]
    if existing is None:
        return number_in_order(members, order, key, last_key + 1)
    known = existing.select(*natural_key, key)
    # A checkpoint has as few partitions as its rows need; a cached table would keep
    # one for each shuffle partition, and be written to as many files.
    ensure_checkpoint_dir(members.sparkSession)
    keyed = members.join(known, list(natural_key), "left").checkpoint(eager=True)
    new = keyed.where(F.col(key).isNull()).drop(key)
    if new.isEmpty():
        return keyed
    top = last_key or existing.agg(F.max(key)).first()[0] or 0
    return (keyed.where(F.col(key).isNotNull())
            .unionByName(number_in_order(new, order, key, top + 1)))
