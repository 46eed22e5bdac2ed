"""Merkle proofs against a plain tree built in one list."""

import hashlib

import pytest
from pyspark.sql import functions as F

from climstar.llm.merkle import merkle_proofs, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root, and per leaf the siblings on its way up as (before, after)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = p // 8 * 8
            ways[i].append(("".join(nodes[run:p]), "".join(nodes[p + 1:run + 8])))
            at[i] = p // 8
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def plain_proofs(rows):
    parts = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        parts.setdefault(r[1], []).append(r)
    tops = {part: climb([r[2] for r in rs]) for part, rs in parts.items()}
    root, upper = climb([top for top, _ in tops.values()])
    for (part, rs), above in zip(parts.items(), upper):
        for r, way in zip(rs, tops[part][1]):
            way, new = way + above, r[3] or r[2]
            for before, after in way:
                new = sha(before + new + after)
            yield r[0], r[2], tops[part][0], root, sha("".join(a + b for a, b in way)), new


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {"a": 8, "é": 9, "Z": 65},
                                   {"x": 600, "y": 1, "z": 4200}, dict.fromkeys("abcdefghijk", 2)])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i, part, sha(f"{i}"), sha(f"new {i}") if i % 3 else None)
            for i, part in enumerate(p for p, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "place long, part string, d string, c string")
    got = merkle_proofs(table, "place", F.col("d"), F.col("part"), F.col("c"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_proofs(rows))


def test_rows_that_differ_in_any_way_have_other_digests(spark):
    rows = [("1:2", None), ("1", "2"), (None, "1:2"), ("12", ""), ("", "12"), ("-", None),
            (None, None), ("é", "e"), (None, "-")]
    table = spark.createDataFrame(rows, "a string, b string")
    digests = [r.d for r in table.select(row_digest(F.col("a"), F.col("b")).alias("d")).collect()]
    assert len(set(digests)) == len(rows)
    assert digests[7] == sha("2:é1:e") and digests[6] == sha("--")


def test_repeated_rows_null_ids_and_ways(spark):
    rows = [(None, "a", sha("0"))] + [(5, "a", sha("5"))] * 3
    table = spark.createDataFrame(rows, "id int, part string, node string")
    got = merkle_proofs(table, "id", F.col("node"), F.col("part"), with_ways=True).collect()
    assert len(got) == 4 and len({r.proof_sha256 for r in got}) == 2
    for r in got:
        assert sha(r.way[0].before + r.leaf + r.way[0].after) == r.root == r.version_root
    assert merkle_proofs(table.limit(0), "id", F.col("node"), F.col("part")).count() == 0
