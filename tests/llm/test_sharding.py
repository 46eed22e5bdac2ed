"""Shards: full balance, gapless places, and few keys that move."""

from collections import Counter

from pyspark.sql import functions as F

from climstar.llm.sharding import assign_shards, fill_arcs, ring_owners, shares


def places(df, **options):
    return [(r.doc_id, r.shard, r.slot)
            for r in assign_shards(df, F.col("doc_id"), **options).collect()]


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    rows = places(docs.repartition(5))
    assert sorted(i for i, _, _ in rows) == list(range(1003))
    sizes = Counter(s for _, s, _ in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(at for _, s, at in rows if s == shard) == list(range(n))
    assert sorted(places(docs.repartition(2))) == sorted(rows)


def test_few_keys_move_to_one_more_shard(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = {i: s for i, s, _ in places(docs, slack=0.1)}
    after = {i: s for i, s, _ in places(docs, slack=0.1, shards=9)}
    assert max(Counter(after.values()).values()) <= 1.1 * 20_000 / 9 + 1
    assert sum(before[i] != after[i] for i in before) < 0.25 * 20_000


def test_repeated_and_null_keys_are_all_placed(spark):
    docs = spark.createDataFrame([(None,)] * 9 + [(5,)] * 200, "doc_id long")
    rows = places(docs)
    assert len(rows) == 209 and len({r[1:] for r in rows}) == 209
    assert max(Counter(s for _, s, _ in rows).values()) <= 27
    assert places(docs.limit(0)) == []


def test_columns_that_start_with_an_underscore_stay(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "id AS _point", "id AS _first", "1 AS slot")
    rows = assign_shards(docs, F.col("doc_id"))
    assert rows.columns == ["doc_id", "_point", "_first", "shard", "slot"]
    assert rows.where("_point = doc_id AND _first = doc_id").count() == 20


def test_keys_of_a_full_shard_go_on_clockwise():
    owners, room = [0, 1, 2], [2, 5, 9]
    spans = fill_arcs({0: 6, 1: 3, 2: 1}, owners, room)
    taken = {(arc, shard): last - first + 1 for arc, first, last, shard, _ in spans}
    assert taken == {(0, 0): 2, (1, 1): 3, (2, 2): 1, (0, 1): 2, (0, 2): 2}
    assert sum(shares(11, 4, 0)) == 11 and set(ring_owners(5, 64)) == set(range(5))
