"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

Distinct fingerprints are gathered into tiles of equal population counts of
their upper and lower halves. Two fingerprints within ``radius`` bits differ
by no more than that in these counts, so only tiles whose counts lie that
close are compared: each such pair of tiles is one exclusive-or with a bit
count in numpy. The links found join into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.operators.components import connected_components
from climstar.llm.storage import stored, table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
BLOCK = 1 << 17


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles; zero without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED)
                          for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8),
                         axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes())


def add_fingerprints(docs: DataFrame, text_col: str, shingle: int,
                     keep: list[str]) -> DataFrame:
    """The columns ``keep`` as c0, c1 ... with the fingerprint as ``bits``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            bits = np.array([fingerprint(t.as_py(), shingle) for t in texts],
                            np.uint64).view(np.int64)
            yield batch.drop_columns("text").append_column(
                "bits", pa.array(bits, pa.int64()))

    rows = docs.select(
        *[docs[c].alias(f"c{i}") for i, c in enumerate(keep)],
        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return rows.mapInArrow(mark, rows.drop("text").schema.add("bits", "long"))


def spanning_links(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that join what the given links join."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[:len(u)], ends[len(u):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    hung = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[hung], nodes[root[hung]]


def tile_links(left: np.ndarray, right: np.ndarray,
               radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of two tiles, thinned to spanning ones."""
    u, v = [left[:0]], [left[:0]]
    step = max(1, BLOCK // len(right))
    for i in range(0, len(left), step):
        block = left[i:i + step]
        apart = np.bitwise_count(block[:, None] ^ right[None, :])
        a, b = np.nonzero(apart <= radius)
        if len(a):
            links = spanning_links(block[a], right[b])
            u.append(links[0])
            v.append(links[1])
    return spanning_links(np.concatenate(u), np.concatenate(v))


def fingerprint_links(bits: DataFrame, radius: int,
                      tile_rows: int = 32768) -> DataFrame:
    """Links (u, v) that connect distinct ``bits`` within ``radius`` bits."""
    counted = bits.select(
        "bits", F.bit_count(F.shiftrightunsigned("bits", 32)).alias("high"),
        F.bit_count(F.col("bits").bitwiseAND(0xFFFFFFFF)).alias("low"))
    # At most 33 x 33 cells, whatever the number of rows.
    cells = stored(counted.groupBy("high", "low").agg(
        F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")),
        "fingerprint-cells")
    tiles = stored(
        counted.join(F.broadcast(cells), ["high", "low"])
        .withColumn("tile", F.pmod(F.xxhash64("bits"), "tiles").cast("int"))
        .groupBy("high", "low", "tile")
        .agg(F.collect_list("bits").alias("tile_bits")), "fingerprint-tiles")

    near = [(h, l) for h in range(radius + 1)
            for l in range(h - radius, radius - h + 1) if h or l >= 0]
    steps = F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.lit(l).alias("l"))
                                for h, l in near])).alias("step")
    left = (tiles.select("*", steps)
            .select(F.col("high").alias("from_high"), F.col("low").alias("from_low"),
                    F.col("tile").alias("from_tile"),
                    F.col("tile_bits").alias("from_bits"),
                    (F.col("high") + F.col("step.h")).alias("high"),
                    (F.col("low") + F.col("step.l")).alias("low"))
            .join(F.broadcast(cells), ["high", "low"])
            .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .where("high <> from_high OR low <> from_low OR tile >= from_tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("from_bits"), batch.column("tile_bits")):
                u, v = tile_links(
                    *(np.asarray(x.values).view(np.uint64) for x in (a, b)), radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (u, v)], ["u", "v"])

    return (left.join(tiles, ["high", "low", "tile"])
            .select("from_bits", "tile_bits")
            .mapInArrow(compare, "u long, v long"))


def _components(marked: DataFrame, id_col: str, radius: int) -> DataFrame:
    """(bits, component_id) for each fingerprint of ``marked``."""
    kinds = stored(marked.groupBy("bits").agg(F.min(id_col).alias("low_id")),
                   "fingerprints")
    joined = connected_components(fingerprint_links(kinds.select("bits"), radius))
    rooted = stored(
        kinds.join(joined, kinds.bits == joined.node, "left")
        .select("bits", "low_id", F.coalesce("root", "bits").alias("root")),
        "rooted-fingerprints")
    lowest = rooted.groupBy("root").agg(F.min("low_id").alias("component_id"))
    return stored(rooted.join(lowest, "root").select("bits", "root", "component_id"),
                  "fingerprint-components")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 4, radius: int = 4) -> DataFrame:
    """Each row's fingerprint and the smallest id reachable over links.

    Words are lower-cased in A-Z and parted by ASCII white space. A null,
    empty or blank text has fingerprint zero and links like any other. A
    group whose ids are all null has a null ``component_id``; repeated rows
    stay repeated. Extra columns are not read.
    """
    marked = stored(add_fingerprints(docs, text_col, shingle, [id_col]),
                    "document-fingerprints")
    return (marked.join(_components(marked, "c0", radius), "bits")
            .select(F.col("c0").alias(id_col),
                    F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", shingle: int = 4,
                     radius: int = 4) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates.

    The row with the smallest id stays; where ids repeat or are null, the
    first of them as stored. All columns pass through unchanged.
    """
    named = docs.select(*[docs[c].alias(f"r{i}") for i, c in enumerate(docs.columns)])
    rows = stored(named.withColumn("row_no", F.monotonically_increasing_id()),
                  "numbered-documents")
    id_at, text_at = (f"r{docs.columns.index(c)}" for c in (id_col, text_col))
    marked = stored(add_fingerprints(rows, text_at, shingle, [id_at, "row_no"]),
                    "document-fingerprints")
    first = F.min(F.struct(F.col("c0").isNull(), F.col("c0"), F.col("c1")))
    stays = (marked.join(_components(marked, "c0", radius), "bits")
             .groupBy("root").agg(first.alias("first"))
             .select(F.col("first.c1").alias("row_no")))
    return (rows.join(stays, "row_no", "left_semi")
            .select(*[F.col(f"r{i}").alias(c) for i, c in enumerate(docs.columns)]))


def near_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    return near_copies(table(spark, source_dir, "documents"))
