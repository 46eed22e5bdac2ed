"""Exact copies against a plain grouping, and the extendible hash itself."""

import hashlib
import random
import time

import pyarrow as pa

from climstar.llm.exact_dedup import (Bucket, ExtendibleHash, _own_ranges, drop_copies,
                                      find_copies)

ROWS = [(1, "a", "x"), (2, "a", None), (3, None, "y"), (4, "", "y"), (5, "b" * 200_000, "z"),
        (6, "b" * 200_000, "z"), (7, "A", "z"), (7, "A", "z"), (None, "a", "q"),
        (None, "only", "q"), (8, "a ", "x"), (9, "é", "x")]
SCHEMA = "doc_id long, text string, text_sha256 string"


def test_every_row_gets_the_copy_that_stays(spark):
    docs = spark.createDataFrame(ROWS * 3, SCHEMA).repartition(4)
    found = find_copies(docs, bucket_entries=1).collect()
    groups = {}
    for doc_id, text, _ in ROWS * 3:
        groups.setdefault(text or "", []).append(doc_id)
    assert len(found) == 3 * len(ROWS)
    kept = {}
    for r in found:
        ids = groups[r.row.text or ""]
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.group_size == len(ids)
        assert r.text_sha256 == hashlib.sha256((r.row.text or "").encode()).hexdigest()
        if r.kept:
            assert r.row.text not in kept and r.row.doc_id == r.keep_id
            kept[r.row.text or ""] = r
    assert set(kept) == set(groups)


def test_one_row_of_each_text_is_left_unchanged(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = drop_copies(docs)
    assert left.schema.simpleString() == docs.schema.simpleString()
    rows = {tuple(r) for r in left.collect()}
    assert len(rows) == len({t or "" for _, t, _ in ROWS}) and rows <= set(ROWS)
    assert (4, "", "y") in rows and (2, "a", None) in rows


def test_an_empty_table_stays_empty(spark):
    assert drop_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_split_and_the_directory_doubles():
    index, rng = ExtendibleHash(capacity=4), random.Random(3)
    keys = [rng.getrandbits(64) for _ in range(500)] + [7] * 9
    for i, key in enumerate(keys):
        index.add(key, i)
    assert index.depth >= 7 and len(index.directory) == 1 << index.depth
    entries = []
    for slot, bucket in index.buckets():
        same = {k for k, _ in bucket.entries}
        assert len(bucket.entries) <= 4 or len(same) == 1
        assert all(k >> 64 - bucket.depth == slot >> index.depth - bucket.depth
                   for k in same)
        entries += bucket.entries
    assert sorted(entries) == sorted(zip(keys, range(len(keys))))
    assert all(i in [e for _, e in index.bucket_of(k).entries] for i, k in enumerate(keys))


def owned():
    """The entries that an owner task files for runs with few keys, by text."""
    runs = sorted((k, t, i) for i, (k, t) in enumerate(
        [(key, f"{key} {i % 3}") for key in range(40) for i in range(7)]))
    keys, texts, ids = zip(*runs)
    n = len(runs)
    batch = pa.RecordBatch.from_arrays(
        [pa.array([0] * n), pa.array([k << 50 for k in keys]), pa.array(ids), pa.array(ids),
         pa.array([1] * n), pa.array(texts)],
        ["key_range", "key", "run_id", "best_id", "n_rows", "text"])
    filed = pa.Table.from_batches(_own_ranges(0, 4)(iter([batch]))).to_pylist()
    by_run = dict(zip(ids, texts))
    return [(by_run[r["run_id"]], r["keep_id"], r["group_size"]) for r in filed]


def test_runs_find_their_text_through_the_directory(monkeypatch):
    right = owned()
    assert len(right) == 280 and len({keep for _, keep, _ in right}) == 120
    assert all(size == (3 if text.endswith(" 0") else 2) for text, _, size in right)
    # With a directory that leads elsewhere, runs miss their text.
    monkeypatch.setattr(ExtendibleHash, "bucket_of",
                        lambda self, key: self.directory[-1 - (key >> (64 - self.depth))])
    monkeypatch.setattr(ExtendibleHash, "add",
                        lambda self, key, entry: self.directory[0].entries.append((key, entry)))
    monkeypatch.setattr(ExtendibleHash, "__init__", two_slots)
    assert len({keep for _, keep, _ in owned()}) > 120


def two_slots(self, capacity):
    self.depth, self.directory = 1, [Bucket(1), Bucket(1)]


def test_inserting_takes_time_in_proportion():
    def splits(n):
        rng, index = random.Random(n), ExtendibleHash(capacity=8)
        start = time.process_time()
        for i in range(n):
            index.add(rng.getrandbits(64), i)
        return time.process_time() - start

    assert min(splits(80_000) for _ in range(3)) < 4 * min(splits(40_000) for _ in range(3))
