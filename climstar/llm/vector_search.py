"""Exact top-k inner products by distributed histogram selection.

Every query is scored against every vector, block by block, but scores are
never kept: each pass only counts them in a histogram of the range in which a
query's k-th best score must lie, and narrows that range to the bin that holds
it, until the range is a single value. A last pass emits the scores above it
and the ties with the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.llm.storage import stored, table

BINS = 4096


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, as exact doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale)
                       .cast("double"))


def is_finite(vector: Column) -> Column:
    """False for a null vector and one with a null, NaN or infinite component."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (
        F.abs(x) == float("inf"))), F.lit(False))


def _matrix(rows: pa.StructArray, width: int) -> np.ndarray:
    vectors = rows.field("vector")
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        values = np.asarray(vector.values)
        row[:len(values)] = values
    return out


def _scores(asking: pa.StructArray, others: pa.StructArray) -> np.ndarray:
    """Inner products of two blocks; the lowest number for a row's own id."""
    width = max(pc.max(pc.list_value_length(x.field("vector"))).as_py()
                for x in (asking, others))
    left, right = _matrix(asking, width), _matrix(others, width)
    scores = left @ right.T
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
    if largest * width >= 2 ** 53:  # beyond what doubles hold exactly
        scores = left.astype(np.int64) @ right.astype(np.int64).T
    own = np.equal.outer(np.asarray(asking.field("id")), np.asarray(others.field("id")))
    return np.where(own, np.iinfo(np.int64).min, scores.astype(np.int64))


def _count_best(k: int, step: int):
    """Count scores by bins of ``step`` above each query's lower bound.

    Scores below the k-th best of the block can't be the k-th best of all, so
    they are left out.
    """

    def count(asking: pa.StructArray, others: pa.StructArray) -> pa.Table:
        low = np.asarray(asking.field("low"))
        scores = _scores(asking, others)
        least = low
        if k < scores.shape[1]:
            least = np.maximum(low, np.partition(scores, -k, axis=1)[:, -k])
        row, at = np.nonzero(scores >= least[:, None])
        bins = np.minimum((scores[row, at] - low[row]) // step, BINS)
        found, n = np.unique(row * (BINS + 1) + bins, return_counts=True)
        row, bins = np.divmod(found, BINS + 1)
        return pa.table({"query_id": asking.field("id").take(pa.array(row)),
                         "low": low[row] + bins * step, "n": n})

    return count


def _best(k: int):
    """The k best rows of each block at or above the query's lower bound."""

    def select(asking: pa.StructArray, others: pa.StructArray) -> pa.Table:
        scores = _scores(asking, others)
        row, at = np.nonzero(scores >= np.asarray(asking.field("low"))[:, None])
        score, vec_id = scores[row, at], np.asarray(others.field("id"))[at]
        order = np.lexsort((vec_id, -score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = order[place < k]
        return pa.table({"query_id": asking.field("id").take(pa.array(row[place < k])),
                         "vec_id": vec_id[best], "score": score[best]})

    return select


def _each_pair(compare, columns: list[str]):
    """``compare`` as a function of one pair of blocks; a block may be missing."""
    nothing = pa.schema([(c, pa.int64()) for c in columns])

    def apply(asking: pa.Table, others: pa.Table) -> pa.Table:
        if not asking.num_rows or not others.num_rows:
            return nothing.empty_table()
        return compare(asking.column("asking").chunk(0)[0].values,
                       others.column("others").chunk(0)[0].values)

    return apply


def _block(rows: DataFrame, fields: list[str], size: int, number: str,
           name: str) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` rows, and how many there may be."""
    blocks = max(1, -(-rows.count() // size))
    return rows.groupBy(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(number)).agg(
        F.collect_list(F.struct(*fields)).alias(name)), blocks


def top_k(vectors: DataFrame, is_query: Column, k: int = 5,
          query_block: int = 1024, vector_block: int = 4096) -> DataFrame:
    """The ``k`` best scores of each query: query_id, rank, vec_id, score.

    ``vectors`` has ``id`` (long) and ``vector`` (whole numbers as doubles,
    with scores below 2**61). Shorter vectors count as filled up with zeros.
    Rows without an id or vector take no part, and a query never meets rows of
    its own id. Ties go to the smaller id; a query with fewer partners than
    ``k`` returns them all. Of several vectors under one id each can be found, but
    only the smallest, compared number by number, asks.
    """
    rows = stored(vectors.where("id IS NOT NULL AND vector IS NOT NULL")
                  .select("id", "vector", is_query.alias("asks")), "vectors")
    others, n_others = _block(rows, ["id", "vector"], vector_block, "other", "others")
    others = stored(others, "vector-blocks")
    asking = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))

    def each_pair(low: DataFrame, compare, columns: list[str]) -> DataFrame:
        """``compare`` for each pair of a query block and a vector block.

        A task holds one pair at a time, however many it is given.
        """
        queries, n_queries = _block(asking.join(low, "id"), ["id", "vector", "low"],
                                    query_block, "query", "asking")
        each = [F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
                for n in (n_queries, n_others)]
        return (queries.withColumn("other", each[1]).groupBy("query", "other")
                .cogroup(others.withColumn("query", each[0]).groupBy("query", "other"))
                .applyInArrow(_each_pair(compare, columns),
                              ", ".join(f"{c} long" for c in columns)))

    # No score is further from zero than the square of the largest norm.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    bound = int(min(rows.agg(F.max(square)).first()[0] or 0, 2.0 ** 61)) + 1
    low = asking.select("id", F.lit(-bound).cast("long").alias("low"))
    width = 2 * bound + 1
    while width > 1:
        step = -(-width // BINS)
        counts = (each_pair(low, _count_best(k, step), ["query_id", "low", "n"])
                  .groupBy("query_id", "low").agg(F.sum("n").alias("n")))
        downwards = Window.partitionBy("query_id").orderBy(F.desc("low"))
        low = stored(
            counts.withColumn("above", F.sum("n").over(downwards) - F.col("n"))
            .where(F.col("above") < k)
            .groupBy(F.col("query_id").alias("id")).agg(F.min("low").alias("low")),
            "score-bounds")
        width = step
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (each_pair(low, _best(k), ["query_id", "vec_id", "score"])
            .withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = table(spark, source_dir, "embeddings").where(is_finite(F.col("embedding")))
    return top_k(vectors.select(F.col("vec_id").alias("id"),
                                quantised(F.col("embedding")).alias("vector")),
                 F.col("id") % 50 == 0)
