"""SimHash fingerprints and components against all pairs compared in a loop."""

import random
import re

import numpy as np
import xxhash

from climstar.operators.components import connected_components
from climstar.llm.simhash import (
    drop_near_copies, fingerprint, fingerprint_links, near_copies, spanning_links)


def plain_fingerprint(text, size=4):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    grams = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
    grams = grams or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64)
               if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def made_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "ABC", " x"]
    texts = []
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.randint(60, 300))]
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append("\n".join(text))
    return texts + ["", None, "  ", "one", "one two three", "Z " * 50_000]


def test_fingerprints_follow_the_definition():
    for text in made_texts():
        assert fingerprint((text or "").encode(), 4) == plain_fingerprint(text)


def test_components_match_all_pairs(spark):
    rows = [(100 - i, t, 0) for i, t in enumerate(made_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    bits = {i: plain_fingerprint(t) for i, t, _ in rows}
    linked = [(a, b) for a in bits for b in bits
              if a < b and (bits[a] ^ bits[b]).bit_count() <= 4]
    assert linked
    root = components(bits, linked)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(docs).collect()}
    assert found == {i: (f"{bits[i]:016x}", root[i]) for i in bits}
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(root.values()))


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_copies(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b")], schema)
    assert {r.component_id for r in near_copies(docs).collect()} == {3}
    assert [r.doc_id for r in drop_near_copies(docs).collect()] == [3]


def test_small_tiles_lose_no_link(spark):
    rng = random.Random(1)
    bits = []
    for _ in range(40):
        value = rng.getrandbits(64)
        bits += [value ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3)))
                 & (1 << 64) - 1 for _ in range(5)]
    signed = sorted({b - (1 << 64) if b >> 63 else b for b in bits})
    table = spark.createDataFrame([(b,) for b in signed], "bits long")
    links = [(r.u, r.v) for r in fingerprint_links(table, 4, tile_rows=2).collect()]
    near = [(a, b) for a in signed for b in signed
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert components(signed, links) == components(signed, near)


def test_spanning_links_keep_what_is_joined():
    rng = np.random.default_rng(2)
    u, v = rng.integers(0, 300, (2, 250)).astype(np.uint64)
    a, b = spanning_links(u, v)
    nodes = range(300)
    assert len(a) < 300
    assert components(nodes, list(zip(a.tolist(), b.tolist()))) == components(
        nodes, list(zip(u.tolist(), v.tolist())))


def test_long_chains_and_stars_become_components(spark):
    links = ([(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)]
             + [(5000, 5000), (None, 3)])
    found = connected_components(spark.createDataFrame(links, "u long, v long"))
    root = {r.node: r.root for r in found.collect()}
    assert root == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}
