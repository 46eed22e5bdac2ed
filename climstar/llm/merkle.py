"""Merkle manifest of a dataset: proofs of its rows and versions after changes.

Rows are leaves, ordered within their group. Every run of ``FAN`` neighbours is
hashed into a node of the next level until one node is left, the group's
subroot; the subroots are hashed likewise into the root. A changed row makes a
version of the tree that copies only the nodes above it and shares all others.

Trees are cut into aligned blocks of ``SPAN`` levels. Tasks build blocks on their
own; the tops of all blocks are the leaves of the next stage. On the way back
each block learns which nodes stand beside the way from its top to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climstar.llm.ordering import numbered
from climstar.llm.storage import stored

FAN, SPAN = 8, 3
BLOCK = FAN ** SPAN
WAY = "array<struct<before:string,after:string>>"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


class Block:
    """An immutable tree over up to ``BLOCK`` neighbouring nodes."""

    def __init__(self, nodes: list[str], height: int):
        self.levels = [nodes]
        for _ in range(height):
            below = self.levels[-1]
            self.levels.append([digest(*below[i:i + FAN])
                                for i in range(0, len(below), FAN)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def way(self, place: int) -> Iterator[tuple[str, str]]:
        """The siblings before and after each node between a leaf and the top."""
        for level in self.levels[:-1]:
            run = place - place % FAN
            yield "".join(level[run:place]), "".join(level[place + 1:run + FAN])
            place //= FAN


def version(leaf: str, way: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with another leaf copies, up to its root.

    All nodes beside the way are shared with the tree it was made from.
    """
    copies = [leaf]
    for before, after in way:
        copies.append(digest(before, copies[-1], after))
    return copies


def row_digest(*fields: Column) -> Column:
    """Digest of a row: every field as its size in bytes, a colon and its value,
    or as a dash if it is null, so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}"))


def _tops(nodes: DataFrame) -> DataFrame:
    """The tops of all blocks, as nodes with fewer levels above them."""

    def climb(key: tuple, block: pa.Table) -> pa.Table:
        tree, height, place = (k.as_py() for k in key)
        part = Block(block.sort_by("place")["node"].to_pylist(), min(height, SPAN))
        return pa.table({"tree": [tree], "place": [place],
                         "height": pa.array([max(0, height - SPAN)], pa.int32()),
                         "node": [part.top]})

    return (_blocks(nodes.select("tree", "place", "height", "node"))
            .groupBy("tree", "height", "block")
            .applyInArrow(climb, "tree long, place long, height int, node string"))


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, and so on up to one node a tree."""
    stages = [nodes, stored(_tops(nodes), "block-tops")]
    while stages[-1].agg(F.max("height")).first()[0]:
        stages.append(stored(_tops(stages[-1]), "block-tops"))
    return stages


def _ways(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, place, way): the way of every node to the root, given those of the
    tops of their blocks."""

    def descend(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        part = Block(block["node"].to_pylist(), min(block["height"][0].as_py(), SPAN))
        rest = top["way"][0].as_py()
        ways = [[{"before": b, "after": a} for b, a in part.way(i)] + rest
                for i in range(len(block))]
        return pa.table([block["tree"], block["place"],
                         pa.array(ways, top.schema.field("way").type)],
                        ["tree", "place", "way"])

    return stored(
        _blocks(nodes.select("tree", "place", "height", "node"))
        .groupBy("tree", "block")
        .cogroup(above.groupBy("tree", "place"))
        .applyInArrow(descend, f"tree long, place long, way {WAY}"), "ways")


def _ways_down(stages: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The ways of the second stage, given those of the last."""
    for nodes in reversed(stages[1:-1]):
        ways = _ways(nodes, ways)
    return ways


def _height(n: Column) -> Column:
    """How many levels of hashing turn ``n`` nodes into one."""
    return sum((n > FAN ** k).cast("int") for k in range(21))


def merkle_proofs(rows: DataFrame, id_col: str, leaf: Column, group: Column,
                  changed: Column | None = None, with_ways: bool = False) -> DataFrame:
    """Prove every row against the root of the whole table.

    ``leaf`` is a row's digest (see :func:`row_digest`) and ``changed`` the digest
    it has after a change, or null. Leaves are ordered by id, then digest; groups
    by their value, null first. Returns the id, ``leaf``, the group's ``subroot``,
    the ``root``, ``proof_sha256`` (digest of all siblings from the leaf to the
    root, left to right) and ``version_root``, the root of the version that holds
    the changed leaf alone; with ``with_ways`` also those siblings as ``way``.
    Repeated rows and null ids are leaves like any other, and an empty table gives
    no rows.
    """
    none = F.lit(None).cast("string")
    leaves = numbered(rows.select(
        rows[id_col].alias("id"), group.alias("part"), leaf.alias("node"),
        (none if changed is None else changed).alias("changed")),
        ["part", "id", "node", "changed"])
    # A tree is known by the number of its first leaf, which keeps their order.
    trees = stored(leaves.groupBy("part").agg(
        F.min("at").alias("tree"), _height(F.count("*")).alias("height")), "trees")
    leaves = leaves.join(trees, leaves.part.eqNullSafe(trees.part)).select(
        "id", "node", "changed", "tree", "height", (F.col("at") - F.col("tree")).alias("place"))

    stages = _stages(leaves)
    subroots = numbered(stages[-1].select(F.col("tree").alias("part"), "node"), ["part"],
                        "place")
    upper = _stages(subroots.select(
        F.lit(0).cast("long").alias("tree"), "place", "node",
        _height(F.lit(subroots.count())).alias("height")))
    root = upper[-1].select(F.col("node").alias("root"))
    ways = _ways(upper[0], _ways_down(upper, upper[-1].select(
        "tree", "place", F.array().cast(WAY).alias("way"))))
    # One row per group; the root is a single row.
    tops = (subroots.join(ways.drop("tree"), "place").join(F.broadcast(root))
            .select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), "way",
                    F.col("node").alias("subroot"), "root"))
    below = _ways_down(stages, tops.select("tree", "place", "way"))
    below = below.join(tops.select("tree", "subroot", "root"), "tree")

    def prove(block: pa.Table, top: pa.Table) -> pa.Table:
        block, above = block.sort_by("place"), top.to_pylist()[0]
        nodes = block["node"].to_pylist()
        part = Block(nodes, min(block["height"][0].as_py(), SPAN))
        rest = [(w["before"], w["after"]) for w in above["way"]]
        proofs, roots, ways = [], [], []
        for i, new in enumerate(block["changed"].to_pylist()):
            way = [*part.way(i), *rest]
            proofs.append(digest(*[text for pair in way for text in pair]))
            roots.append(above["root"] if new is None else version(new, way)[-1])
            ways.append([{"before": b, "after": a} for b, a in way] if with_ways else None)
        n = len(nodes)
        return pa.table([block["id"], block["node"], pa.array([above["subroot"]] * n),
                         pa.array([above["root"]] * n), pa.array(proofs), pa.array(roots),
                         pa.array(ways, top.schema.field("way").type)],
                        ["id", "leaf", "subroot", "root", "proof_sha256", "version_root", "way"])

    id_type = rows.schema[id_col].dataType.simpleString()
    proven = (_blocks(leaves).groupBy("tree", "block")
              .cogroup(below.groupBy("tree", "place"))
              .applyInArrow(prove, f"id {id_type}, leaf string, subroot string, root string,"
                                   f" proof_sha256 string, version_root string, way {WAY}"))
    return (proven if with_ways else proven.drop("way")).withColumnRenamed("id", id_col)
