"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Keys and virtual nodes lie on one ring; a key belongs to the next node
clockwise, unless that node's shard is full, when it goes on to the next one
that is not. How many keys move on only depends on the number of keys in each
arc of the ring, so that is worked out on the arcs' counts; Spark then places
the keys of each arc by their order on the ring.
"""

from __future__ import annotations

import bisect
import math

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.llm.storage import stored, table

ARC_BITS = 16


def ring_owners(shards: int, nodes: int) -> list[int]:
    """The shard at or after each of the ring's 2**ARC_BITS arcs."""
    points = sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") >> 64 - ARC_BITS, shard)
                    for shard in range(shards) for node in range(nodes))
    return [points[bisect.bisect_left(points, (arc, -1)) % len(points)][1]
            for arc in range(1 << ARC_BITS)]


def shares(total: int, shards: int, slack: float) -> list[int]:
    """How many keys each shard takes at most."""
    if slack:
        return [math.ceil((1 + slack) * total / shards)] * shards
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def fill_arcs(counts: dict[int, int], owners: list[int],
              room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(arc, first key, last key, shard, first slot) for every key.

    All arcs first fill their own shard in ring order; keys left over then go
    on clockwise.
    """
    room, used, spans, over = list(room), [0] * len(room), [], []

    def put(arc: int, first: int, n: int, shard: int) -> int:
        taken = min(n, room[shard])
        if taken:
            spans.append((arc, first, first + taken - 1, shard, used[shard]))
            room[shard] -= taken
            used[shard] += taken
        return taken

    for arc in sorted(counts):
        if (taken := put(arc, 0, counts[arc], owners[arc])) < counts[arc]:
            over.append((arc, taken, counts[arc] - taken))
    for arc, first, n in over:
        at = arc
        while n:
            at = (at + 1) % len(owners)
            taken = put(arc, first, n, owners[at])
            first, n = first + taken, n - taken
    return spans


def assign_shards(keys: DataFrame, key: Column, shards: int = 8, nodes: int = 256,
                  slack: float = 0.0) -> DataFrame:
    """``keys`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0).

    With ``slack`` 0 the shards' row counts differ by one at most; with more,
    a shard takes up to (1 + slack) times its even share and fewer keys move
    when the number of shards changes. Rows whose keys repeat or are null are
    placed one by one; result columns replace input columns of the same name.
    """
    spark = keys.sparkSession
    keys = keys.drop("shard", "slot")
    others = keys.columns
    # Longer than any input column's name, so that none can be the same.
    mark = "_" * (1 + max(map(len, others)))
    point, arc, at, first, last, base = (
        mark + name for name in ("point", "arc", "at", "first", "last", "base"))
    placed = stored(
        keys.withColumn(point, F.xxhash64(key)).withColumn(
            arc, F.shiftrightunsigned(point, 64 - ARC_BITS).cast("int")),
        "ring-keys")
    # One row per arc of the ring, whatever the number of keys.
    counts = {r[0]: r[1] for r in placed.groupBy(arc).count().collect()}
    spans = fill_arcs(counts, ring_owners(shards, nodes),
                      shares(sum(counts.values()), shards, slack))
    plan = spark.createDataFrame(
        spans, f"{arc} int, {first} long, {last} long, shard int, {base} long")
    order = Window.partitionBy(arc).orderBy(point, *others)
    return (placed.withColumn(at, F.row_number().over(order) - 1)
            .join(plan, arc).where(F.col(at).between(F.col(first), F.col(last)))
            .select(*others, "shard", (F.col(base) + F.col(at)
                                       - F.col(first)).alias("slot")))


def shard_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size, checksum, shard and place in the shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
