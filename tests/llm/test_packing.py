"""Packing: nothing lost, nothing overlapping, close to the least number."""

import random
import zlib
from array import array
from collections import Counter

import tiktoken

from climstar.llm.packing import assemble, fullest, pack_documents, plan_patterns
from climstar.llm.vocabulary import SPLIT_PATTERN, read_ranks

SCHEMA = "doc_id long, text string, length string"


def test_sequences_hold_every_document(spark):
    rng = random.Random(2)
    texts = [None, "", "same text"] + ["same text"] * 20 + [
        " ".join(rng.choices(["word", "x", "forty"], k=rng.choice([3, 20, 63, 64, 200])))
        for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "-") for i, t in enumerate(texts)], SCHEMA)
    packed = pack_documents(docs.repartition(5), capacity=64, with_ids=True)
    encode = tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, special_tokens={},
                               mergeable_ranks=read_ranks()).encode_ordinary
    rows = packed.collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = encode(text or "") + [2]
        assert array("I", b"".join(r.ids for r in pieces)).tolist() == ids
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 64)))
        assert all(r.length == 64 for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k])
                                             for k in range(len(pieces))]
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    least = -(-sum(r.length for r in rows) // 64)
    assert len(by_sequence) <= 1.05 * least
    whole = {r.sequence_id: r.ids for r in assemble(packed).collect()}
    assert whole == {s: b"".join(r.ids for r in sorted(p, key=lambda r: r.offset))
                     for s, p in by_sequence.items()}


def test_no_documents_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_fullest_combination_is_found():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 12) for _ in range(7)]
        room = rng.randint(0, 30)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= room}
        chosen = fullest(Counter(lengths), room)
        assert sum(chosen) == max(sums) and not Counter(chosen) - Counter(lengths)


def test_patterns_place_every_piece_once():
    rng = random.Random(1)
    counts = {n: rng.randint(0, 5000) * (100 // n) for n in range(1, 101)}
    placed = Counter()
    patterns = plan_patterns(counts, 100)
    for times, lengths in patterns:
        assert sum(lengths) <= 100
        for n in lengths:
            placed[n] += times
    assert placed == Counter({n: c for n, c in counts.items() if c})
    least = sum(n * c for n, c in counts.items()) / 100
    assert sum(times for times, _ in patterns) <= 1.02 * least and len(patterns) < 300
