"""The best matches against every score sorted in a loop."""

import math
import random

from pyspark.sql import functions as F

from climstar.llm.vector_search import is_finite, quantised, top_k

SCHEMA = "id long, embedding array<float>"


def search(spark, rows, **options):
    table = spark.createDataFrame(rows, SCHEMA).where(is_finite(F.col("embedding")))
    vectors = table.select("id", quantised(F.col("embedding")).alias("vector"))
    return sorted(map(tuple, top_k(vectors, F.col("id") % 7 == 0, **options).collect()))


def plain(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, vector in whole.items():
        if q % 7 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, w)), i)
                            for i, w in whole.items() if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_equal_a_full_sort(spark):
    rng = random.Random(8)
    rows = [(i, [rng.randint(-512, 512) / 512 for _ in range(6)]) for i in range(150)]
    rows += [(i, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0]) for i in range(150, 230)]  # ties
    rows += [(300, None), (301, [0.1, None]), (302, [float("nan")]), (None, [1.0]),
             (303, [float("inf"), 0.0]), (304, []), (305, [1.0]), (308, [0.0] * 6)]
    expected = plain(rows, 5)
    assert search(spark, rows, query_block=7, vector_block=20) == expected
    assert search(spark, rows) == expected


def test_few_or_no_partners(spark):
    assert search(spark, [(0, [1.0]), (7, [2.0]), (8, [-3.0])]) == plain(
        [(0, [1.0]), (7, [2.0]), (8, [-3.0])], 5)
    assert search(spark, [(0, [1.0])]) == []
    assert search(spark, []) == []


def test_scores_beyond_exact_doubles(spark):
    rows = [(0, [1e5, 1e5]), (1, [1e5, 3.0]), (2, [1e5, 3.25]), (3, [-1e5, 0.0])]
    assert search(spark, rows) == plain(rows, 5)


def test_one_vector_of_a_repeated_id_asks(spark):
    rows = [(7, [2.0, 0.0]), (7, [0.0, 2.0]), (1, [3.0, 1.0]), (2, [1.0, 3.0]), (2, [0.0, 4.0])]
    unit = 256 * 256
    assert search(spark, rows) == [
        (7, 1, 2, 8 * unit), (7, 2, 2, 6 * unit), (7, 3, 1, 2 * unit)]


def test_a_task_compares_one_pair_of_blocks_at_a_time(spark):
    vectors = spark.createDataFrame([(i, [float(i)]) for i in range(50)],
                                    "id long, vector array<double>")
    found = top_k(vectors, F.col("id") % 7 == 0, query_block=4, vector_block=10)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Blocks come group by group, and are never sent whole to every task.
    assert "CoGroupsInArrow" in plan and "MapInArrow" not in plan
