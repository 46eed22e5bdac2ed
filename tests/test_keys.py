"""Surrogate keys: known members keep theirs, in no more partitions than needed."""

from __future__ import annotations

import pytest

from climstar.operators.keys import assign_keys


@pytest.fixture
def many_shuffle_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "60")
    yield
    spark.conf.set(name, before)


def test_keys_are_kept_in_few_partitions(spark, many_shuffle_partitions):
    def members(n):
        # Grouped, as the members of a dimension are.
        return spark.range(n).selectExpr("id * 10 AS code").groupBy("code").count()

    first = assign_keys(members(5), None, ["code"], "key").select("code", "key")
    known = {r.code: r.key for r in first.collect()}
    both = assign_keys(members(8), first, ["code"], "key")
    assert {r.code: r.key for r in both.collect()} == known | {50: 6, 60: 7, 70: 8}
    assert both.rdd.getNumPartitions() < 10
