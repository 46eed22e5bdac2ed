"""Trie of conversations by the turns they begin with.

Conversations are sorted by their turns, so those that begin alike are
neighbours, and two neighbours share as many turns as their longest common
prefix (LCP). Blocks of neighbours are joined by union-find over these LCPs,
longest first: every join of components is a node where conversations part, and
the nodes between two such joins are a chain with the same members.

What a node holds is a sum over its members, given what each shares with the
conversation before it. A block therefore finishes all nodes that don't reach
over its borders. Of the others, the ways down to its first and last
conversation, it leaves partial sums, which are merged across the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.llm.ordering import numbered
from climstar.llm.storage import stored

#: Bytes of the digest that stands for a turn, and conversations in a block.
MARK, BLOCK = 16, 256
NO_ENDS = hashlib.sha256().hexdigest()
NODES = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long,"
         " saved_tokens long, ends string, node binary, parent binary,"
         " parent_conv_id long, block long")


def turn_sequences(turns: DataFrame, conv: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, null turns first.

    A turn is kept as the digest of its role and text, and the UTF-8 bytes of its
    text. Null roles and texts count as empty. Turns with one number are ordered by
    role, then text; repeated rows are turns of their own.
    """
    said = [F.coalesce(turns[c], F.lit("")) for c in (role, text)]
    ordered = F.array_sort(F.collect_list(F.struct(
        turns[turn].alias("turn"), said[0].alias("role"), said[1].alias("text"))))
    return (turns.groupBy(turns[conv].alias("conv_id")).agg(ordered.alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(
                F.substring(F.sha2(F.concat(F.octet_length(t.role), F.lit(":"), t.role, t.text),
                                   256), 1, 2 * MARK).alias("mark"),
                F.octet_length(t.text).cast("long").alias("size"))).alias("turns")))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the start."""
    low, high = 0, min(len(a), len(b)) // MARK
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * MARK:middle * MARK] == b[low * MARK:middle * MARK]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_names(key: bytes, depth: int) -> list[bytes]:
    """A name for each of the first nodes on the way down a conversation."""
    running, names = hashlib.sha256(), [b"root"]
    for at in range(0, depth * MARK, MARK):
        running.update(key[at:at + MARK])
        names.append(running.digest())
    return names


@dataclass
class Component:
    """Neighbouring conversations whose node at ``depth`` is still being joined."""

    first: int
    depth: int
    conv_id: int
    n_convs: int = 1
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    below: list[int] = field(default_factory=list)


class Forest:
    """The nodes of a block of conversations, sorted by their turns.

    ``before`` and ``behind`` are the LCPs with the conversations on both sides of
    the block, or -1 where there is none.
    """

    def __init__(self, ids: list[int], keys: list[bytes], sizes: list[list[int]],
                 before: int, behind: int):
        self.sizes, self.before, self.behind = sizes, before, behind
        self.lcps = [before, *map(shared_turns, keys, keys[1:]), behind]
        self.names = (prefix_names(keys[0], before), prefix_names(keys[-1], behind))
        self.last = len(ids) - 1
        self.rows: list[list] = []
        self.parts = [Component(i, len(key) // MARK, conv, ends=[conv])
                      for i, (conv, key) in enumerate(zip(ids, keys))]
        for part, lcp in zip(self.parts, self.lcps[1:]):
            part.n_leaves = int(lcp < part.depth)
        self.up = list(range(len(ids)))
        self.behind_of = list(range(len(ids)))  # last member of each component
        for i in sorted(range(1, len(ids)), key=self.lcps.__getitem__, reverse=True):
            self.join(self.find(i - 1), self.find(i), self.lcps[i])
        self.raise_to(self.find(0), -1)

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, left: int, right: int, depth: int) -> None:
        self.raise_to(left, depth)
        self.raise_to(right, depth)
        a, b = self.parts[left], self.parts[right]
        a.conv_id = min(a.conv_id, b.conv_id)
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            setattr(a, name, getattr(a, name) + getattr(b, name))
        # Extending the longer list keeps the work of all joins small.
        for name in ("ends", "below"):
            ours, theirs = getattr(a, name), getattr(b, name)
            if len(ours) < len(theirs):
                theirs.extend(ours)
                ours = theirs
            else:
                ours.extend(theirs)
            setattr(a, name, ours)
        self.up[right] = left
        self.behind_of[left] = self.behind_of[right]

    def raise_to(self, at: int, depth: int) -> None:
        """Finish the nodes of a component that lie deeper than ``depth``."""
        part, lcp = self.parts[at], self.lcps[self.parts[at].first]
        while part.depth > depth:
            d = part.depth
            if d:
                part.saved_tokens += (part.n_convs - (lcp < d)) * self.sizes[part.first][d - 1]
            name = None
            if part.first == 0 and d <= self.before:
                name = self.names[0][d]
            elif self.behind_of[at] == self.last and d <= self.behind:
                name = self.names[1][d]
            for child in part.below:
                self.rows[child][8:10] = name, None if name else part.conv_id
            ends = ",".join(map(str, sorted(part.ends)))
            part.below, part.ends = [len(self.rows)], []
            self.rows.append([d, part.conv_id, part.n_convs, part.n_children, part.n_leaves,
                              part.saved_tokens, ends, name, None, None])
            # The node is counted as a child where its first member is.
            part.n_children, part.depth = int(lcp < d), d - 1


def _grow(rows: DataFrame) -> DataFrame:
    """The nodes of each block; those that reach over its borders have a name."""
    place = F.expr(f"at div {BLOCK}")
    # The first and last conversation of a block are also shown to its neighbours.
    blocks = F.array(place, F.when(F.col("at") % BLOCK == 0, place - 1),
                     F.when(F.col("at") % BLOCK == BLOCK - 1, place + 1))
    shown = rows.select("*", F.explode(F.array_compact(blocks)).alias("block"))

    def grow(key: tuple, block: pa.Table) -> pa.Table:
        number = key[0].as_py()
        at, ids, keys, sizes = (block.sort_by("at")[c].to_pylist()
                                for c in ("at", "conv_id", "key", "sizes"))
        own = [i for i, a in enumerate(at) if a // BLOCK == number]
        rows = []
        if own:
            i, j = own[0], own[-1] + 1
            rows = Forest(ids[i:j], keys[i:j], sizes[i:j],
                          shared_turns(keys[0], keys[1]) if i else -1,
                          shared_turns(keys[-2], keys[-1]) if j < len(at) else -1).rows
        columns = list(zip(*rows)) or [[]] * 10
        types = [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.binary(), pa.int64()]
        return pa.table([*map(pa.array, columns, types),
                         pa.array([number] * len(rows), pa.int64())],
                        [c.split()[0] for c in NODES.split(",")])

    return shown.groupBy("block").applyInArrow(grow, NODES)


def _ends_digests(parts: DataFrame) -> DataFrame:
    """(node, ends): the digest of each named node's ends, read block by block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if name == node:
                    running.update(b",")
                else:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = name, hashlib.sha256()
                running.update(ends.encode())
            if done:
                yield _digest_batch(done)
        if node is not None:
            yield _digest_batch([(node, running.hexdigest())])

    return (parts.where("ends <> ''").select("node", "block", "ends").repartition("node")
            .sortWithinPartitions("node", "block").select("node", "ends")
            .mapInArrow(read, "node binary, ends string"))


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests)],
                                      ["node", "ends"])


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """The trie of conversations given by :func:`turn_sequences`.

    Returns one row per distinct beginning: ``conv_id``, its smallest member, and
    ``depth``, its number of turns; ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of turns that
    needn't be held or computed again, over its subtree) and ``ends_sha256``, the
    digest of the ids of the conversations that end there. Conversations without
    turns belong to the root alone; without conversations there are no rows. Ids must
    be unique and not null.
    """
    rows = numbered(sequences.select(
        F.unhex(F.array_join("turns.mark", "")).alias("key"), "conv_id",
        F.col("turns.size").alias("sizes")), ["key", "conv_id"])
    nodes = stored(_grow(rows), "trie-nodes")
    parts = nodes.where("node IS NOT NULL")
    # Blocks each leave a few named nodes, so these are few beside the others.
    named = stored(parts.groupBy("node").agg(
        *[F.min(c).alias(c) for c in ("depth", "conv_id")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("parent").alias("parent")).join(_ends_digests(parts), "node", "left"),
        "named-nodes")
    parents = named.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent"]
    whole = nodes.where("node IS NULL").select(
        *columns, "parent_conv_id", F.when(F.col("ends") == "", NO_ENDS)
        .otherwise(F.sha2("ends", 256)).alias("ends_sha256"))
    merged = named.select(*columns, F.lit(None).cast("long").alias("parent_conv_id"),
                          F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
    return whole.union(merged).join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
