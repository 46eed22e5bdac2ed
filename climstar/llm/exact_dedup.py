"""Exact duplicates through an extendible-hash index kept on shared files.

1. *Runs.* Each task folds the equal texts of an Arrow batch into one row, a
   run, so that a text with any number of copies is shuffled once per batch.
2. *Index.* The 64-bit key space is cut into ranges, each processed by one
   owner task with an extendible hash. Every run looks its text up there: the
   directory leads to a bucket, in which the texts that share its key are
   chained and compared byte by byte. A new text is added; a bucket that
   overflows is split on one more key bit, and the directory doubles when
   the bucket was already as deep as the directory.
3. *Unfolding.* The index is stored with the runs that found each entry, and
   these unfold into rows again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from climstar.llm.storage import stored, table

KEY_BITS = 64


@dataclass
class Entry:
    """A distinct text, which is only held while runs with its key arrive."""

    key: int
    text: pa.Buffer | None
    link: int
    runs: list[tuple[int, int | None, int]] = field(default_factory=list)


class Bucket:
    def __init__(self, depth: int):
        self.depth = depth
        self.entries: list[tuple[int, object]] = []


class ExtendibleHash:
    """A directory over the leading key bits that doubles as buckets fill.

    A bucket holds ``capacity`` entries; only entries with one and the same
    key, which no further bit tells apart, may exceed it.
    """

    def __init__(self, capacity: int, key_bits: int = KEY_BITS):
        self.capacity, self.key_bits, self.depth = capacity, key_bits, 0
        self.directory = [Bucket(0)]

    def bucket_of(self, key: int) -> Bucket:
        return self.directory[key >> (self.key_bits - self.depth)]

    def add(self, key: int, entry: object) -> None:
        bucket = self.bucket_of(key)
        while (len(bucket.entries) >= self.capacity
               and any(k != key for k, _ in bucket.entries)):
            self._split(bucket)
            bucket = self.bucket_of(key)
        bucket.entries.append((key, entry))

    def _split(self, bucket: Bucket) -> None:
        if bucket.depth == self.depth:
            self.directory = [b for b in self.directory for _ in range(2)]
            self.depth += 1
        halves = Bucket(bucket.depth + 1), Bucket(bucket.depth + 1)
        bit = self.key_bits - bucket.depth - 1
        for key, entry in bucket.entries:
            halves[key >> bit & 1].entries.append((key, entry))
        span = 1 << (self.depth - bucket.depth)
        # All its keys lead to the bucket, so any of them tells its first slot.
        first = (bucket.entries[0][0] >> (self.key_bits - self.depth)) // span * span
        self.directory[first:first + span] = (
            [halves[0]] * (span // 2) + [halves[1]] * (span // 2))

    def buckets(self) -> Iterator[tuple[int, Bucket]]:
        """Each bucket once, with the number of its first directory slot."""
        last = None
        for slot, bucket in enumerate(self.directory):
            if bucket is not last:
                yield slot, bucket
            last = bucket


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch, with the rows that carry it."""
    task, made = TaskContext.get().partitionId(), 0
    for batch in batches:
        texts = batch.column("text").dictionary_encode()
        runs: list[list[int]] = [[] for _ in texts.dictionary]
        for row, code in enumerate(texts.indices.to_pylist()):
            runs[code].append(row)
        ids = batch.column("id").to_pylist()
        best = [max(run, key=lambda r: (ids[r] is not None, ids[r] or 0, -r))
                for run in runs]
        offsets = [0]
        for run in runs:
            offsets.append(offsets[-1] + len(run))
        members = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            batch.column("row").take(pa.array([r for run in runs for r in run])))
        first = pa.array([run[0] for run in runs], pa.int64())
        yield pa.RecordBatch.from_arrays([
            pa.array([(task << 33) + made + i for i in range(len(runs))],
                     pa.int64()),
            batch.column("key").take(first),
            texts.dictionary.cast(pa.string()),
            pa.array([hashlib.sha256(t.as_buffer()).hexdigest()
                      for t in texts.dictionary], pa.string()),
            pa.array([len(run) for run in runs], pa.int64()),
            pa.array([ids[b] for b in best], pa.int64()),
            pa.array([run.index(b) for run, b in zip(runs, best)], pa.int32()),
            members,
        ], ["run_id", "key", "text", "text_sha256", "n_rows", "best_id",
            "best_at", "members"])
        made += len(runs)


def _own_ranges(range_bits: int, capacity: int):
    """The task that owns some key ranges: rows arrive in order of the key."""

    def file_range(key_range: int, index: ExtendibleHash):
        rows = []
        for slot, bucket in index.buckets():
            for _, entry in bucket.entries:
                known, keep, keeper = max((best is not None, best or 0, -run)
                                          for run, best, _ in entry.runs)
                size = sum(n for _, _, n in entry.runs)
                rows += [(key_range, slot, bucket.depth, entry.key, entry.link, run,
                          keep if known else None, size, run == -keeper)
                         for run, _, _ in entry.runs]
        names = ["key_range", "bucket", "depth", "key", "link", "run_id",
                 "keep_id", "group_size", "keeps"]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(),
                 pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def look_up(index: ExtendibleHash, key: int, text: pa.Buffer) -> Entry:
        """The entry of a text, added at the end of its key's chain if it is new."""
        place = (key << range_bits) % (1 << KEY_BITS)
        chain = [e for k, e in index.bucket_of(place).entries if k == place]
        for entry in chain:
            if entry.text.equals(text):
                return entry
        entry = Entry(key, text, len(chain))
        index.add(place, entry)
        return entry

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, at_range, held = None, None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist()
                       for c in ("key_range", "key", "run_id", "best_id",
                                 "n_rows")]
            texts = batch.column("text")
            for i, (key_range, key, run, best, n) in enumerate(zip(*columns)):
                if key_range != at_range:
                    if index is not None:
                        yield file_range(at_range, index)
                    index, at_range = ExtendibleHash(capacity), key_range
                if held and held[0].key != key:  # no run with that key will follow
                    for entry in held:
                        entry.text = None
                    held = []
                entry = look_up(index, key, texts[i].as_buffer())
                if not entry.runs:
                    held.append(entry)
                entry.runs.append((run, best, n))
        if index is not None:
            yield file_range(at_range, index)

    return own


def find_copies(docs: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", bucket_entries: int = 64) -> DataFrame:
    """Tell for every row which row of its group of equal texts stays.

    Returns ``row`` (a struct of all columns of ``docs``), ``keep_id`` (the
    largest id of the group), ``group_size``, ``kept`` and ``text_sha256``.
    Exactly one row of a group is kept, also where rows or ids repeat. A null
    text equals an empty one; a null id loses to any other, and ``keep_id``
    is null only for a group without ids. Extra columns of any name pass
    through inside ``row``. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_bits = math.ceil(math.log2(8 * parts))
    text = F.coalesce(docs[text_col], F.lit(""))
    others = [c for c in docs.columns if c != text_col]
    fields = [docs[c].alias(f"c{i}") for i, c in enumerate(others)]
    rows = docs.select(
        docs[id_col].cast("long").alias("id"), text.alias("text"),
        F.xxhash64(text).alias("key"),
        F.struct(docs[text_col].isNull().alias("no_text"), *fields).alias("row"))
    run_type = StructType.fromDDL(
        "run_id long, key long, text string, text_sha256 string, n_rows long,"
        " best_id long, best_at int").add(
            "members", ArrayType(rows.schema["row"].dataType))
    runs = stored(rows.mapInArrow(_fold_batches, run_type), "text-runs")

    index = stored(
        runs.select("run_id", "key", "text", "n_rows", "best_id",
                    F.shiftrightunsigned("key", KEY_BITS - range_bits)
                    .alias("key_range"))
        .repartition(parts, "key_range")
        .sortWithinPartitions("key_range", "key")
        .mapInArrow(_own_ranges(range_bits, bucket_entries), (
            "key_range long, bucket int, depth int, key long, link int,"
            " run_id long, keep_id long, group_size long, keeps boolean")),
        "text-index")

    found = (runs.join(index.select("run_id", "keep_id", "group_size", "keeps"),
                       "run_id")
             .select("text", "text_sha256", "keep_id", "group_size", "keeps",
                     "best_at", F.posexplode("members").alias("at", "member")))
    back = {c: F.col(f"member.c{i}") for i, c in enumerate(others)}
    back[text_col] = F.when(~F.col("member.no_text"), F.col("text"))
    return found.select(
        F.struct(*[back[c].alias(c) for c in docs.columns]).alias("row"),
        "keep_id", "group_size",
        (F.col("keeps") & (F.col("at") == F.col("best_at"))).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row left of each group of equal texts."""
    return find_copies(docs, **options).where("kept").select("row.*")


def exact_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    found = find_copies(table(spark, source_dir, "documents"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept",
                        "text_sha256")
