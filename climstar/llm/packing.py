"""Packing token sequences by minimum bin slack.

Sequences are filled one pattern at a time: the longest piece left opens a
sequence, and a subset-sum over bitsets of the lengths still available finds
the pieces that fill it best. Only the count of each length matters for that,
so a pattern is used for as many sequences as the counts allow at once, and
the plan stays small however many pieces there are. Tasks then look up where
the n-th piece of a length goes.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.llm.storage import stored, table
from climstar.llm.vocabulary import SPLIT_PATTERN, read_ranks

END_OF_TEXT = 2


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The available lengths whose sum comes closest to ``room``."""
    reach, layers, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        layers.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            wider = reach | (reach << length & mask)
            if wider == reach:
                break
            reach = wider
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(layers):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_patterns(counts: dict[int, int],
                  capacity: int) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each) until every piece is placed."""
    left = {length: n for length, n in counts.items() if n}
    patterns = []
    while left:
        opener = max(left)
        others = left | {opener: left[opener] - 1}
        lengths = [opener, *fullest(others, capacity - opener)]
        uses = Counter(lengths)
        times = min(left[length] // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        patterns.append((times, lengths))
    return patterns


def _spans(patterns: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), in that order."""
    used, rows, sequence = Counter(), [], 0
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_documents(docs: DataFrame, id_col: str, text_col: str, capacity: int,
                  ranks_path: str | None, with_ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, numbered per task and length."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                   mergeable_ranks=ranks.value).encode_ordinary
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows: list[tuple] = []
            source = []
            for i, text in enumerate(batch.column("text")):
                ids = array("I", encode(text.as_py()))
                ids.append(END_OF_TEXT)
                start, stop = 0, len(ids) % capacity or capacity
                while start < len(ids):
                    part, n = ids[start:stop].tobytes(), stop - start
                    rows.append((len(rows), start, n, zlib.crc32(part), task,
                                 seen[n], part if with_ids else None))
                    source.append(i)
                    seen[n] += 1
                    start, stop = stop, stop + capacity
            if rows:
                _, starts, lengths, crcs, tasks, places, parts = zip(*rows)
                pieces = [(s + capacity - 1) // capacity for s in starts]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(source)),
                    pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64()),
                    pa.array(parts, pa.binary()), pa.array(tasks, pa.int32()),
                    pa.array(places, pa.int64()),
                ], ["id", "piece", "start", "length", "ids_crc32", "ids", "task",
                    "place"])

    return (docs.select(docs[id_col].alias("id"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
            .mapInArrow(cut, f"id {id_type}, piece int, start long, length long,"
                             " ids_crc32 long, ids binary, task int, place long"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = 1024,
                   ranks_path: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Place every document's tokens in sequences of ``capacity`` tokens.

    Each text is encoded and closed by an end mark (a null or empty text is
    the mark alone). Documents that fit stay whole; longer ones are cut into
    full pieces, the first of which may be shorter. Returns one row per piece:
    the id, piece, start, length, ids_crc32, sequence_id and offset, and with
    ``with_ids`` the packed ids. Repeated rows are packed each; null ids pass
    through; an empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, id_col, text_col, capacity, ranks_path,
                                  with_ids), "token-pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task")
    firsts = stored(counts.select(
        "length", "task", "n", (F.sum("n").over(before) - F.col("n")).alias("first")),
        "piece-counts")
    # One row per length, of which there are at most ``capacity``.
    lengths = {r.length: r.n for r in
               firsts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    spans = _spans(plan_patterns(lengths, capacity))
    keys = (spans[:, 0] << 44) + spans[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(
                keys, (batch.column("length").to_numpy() << 44) + rank, "right") - 1
            yield (batch.drop_columns("rank")
                   .append_column("sequence_id", pa.array(
                       spans[at, 2] + rank - spans[at, 1]))
                   .append_column("offset", pa.array(spans[at, 3])))

    ranked = pieces.join(firsts, ["length", "task"]).select(
        F.col("id").alias("piece_of"), "piece", "start", "length", "ids_crc32",
        *["ids"] * with_ids, (F.col("first") + F.col("place")).alias("rank"))
    placed = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, placed).withColumnRenamed("piece_of", id_col)


def assemble(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed ids of each sequence, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.unhex(F.array_join(
            F.transform("parts", lambda p: F.hex(p.ids)), "")).alias("ids"))


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their places in 1024-token sequences."""
    return pack_documents(table(spark, source_dir, "documents"))
