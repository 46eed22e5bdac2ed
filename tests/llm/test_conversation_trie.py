"""The trie against one built from all beginnings in a dictionary."""

import hashlib
import random

import pytest

from climstar.llm import conversation_trie
from climstar.llm.conversation_trie import prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn int, role string, text string, size string"


def plain_trie(talks):
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
               sum(len(n) == len(node) + 1 for n in subtree),
               sum(n not in parents for n in subtree),
               sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
               hashlib.sha256(ends.encode()).hexdigest())


def rows_of(talks):
    # Made-up turns; an empty column named like one of the result.
    return [(conv, i, role, text, "-") for conv, turns in talks.items()
            for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_trie_equals_the_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    rng = random.Random(block)
    turns = [("user", "é"), ("user", "ab"), ("bot", "ab"), ("", "")]
    talks = {c: rng.choices(turns, [5, 2, 1, 1], k=rng.randint(1, 4)) for c in range(150)}
    talks |= {c: turns[:3] for c in range(150, 190)} | {9_000_000_000: turns * 30}
    got = prefix_trie(turn_sequences(spark.createDataFrame(rows_of(talks), SCHEMA)))
    key = lambda r: (r[1], r[0], r[7])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_trie(talks), key=key)


def test_conversations_without_turns_and_order(spark):
    said = spark.createDataFrame(
        [(1, 2, None, "b", ""), (1, None, "user", None, ""), (1, 2, "", "a", ""),
         (2, 5, "user", "", ""), (2, 6, "", "a", ""), (2, 7, "", "b", "")], SCHEMA)
    sequences = turn_sequences(said)
    assert len({str(r.turns) for r in sequences.collect()}) == 1
    none = sequences.selectExpr("conv_id + 10 AS conv_id", "slice(turns, 1, 0) AS turns")
    nodes = {r.depth: r for r in prefix_trie(sequences.union(none)).collect()}
    assert (nodes[0].n_convs, nodes[1].n_convs, nodes[0].saved_tokens) == (4, 2, 2)
    assert nodes[0].ends_sha256 == hashlib.sha256(b"11,12").hexdigest()
    root, = prefix_trie(none).collect()
    assert (root.n_leaves, root.n_children, root.parent_conv_id) == (1, 0, None)
    assert prefix_trie(sequences.limit(0)).count() == 0
