"""Splitting rows that fail validation from those that pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rule: (error code, message, condition that is true when the row FAILS).
Rule = tuple[str, str, Column]


def tag_errors(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``error_code`` and ``error_message`` of the first failing rule.

    Both are NULL for a row that passes every rule.  Each rule's condition
    is evaluated once per row, in a projection of its own, and the code
    and message are then picked from those flags.
    """
    rules = list(rules)
    flags = [f"_fails_{i}" for i in range(len(rules))]
    flagged = df.select("*", *[F.coalesce(fails, F.lit(False)).alias(f)
                               for f, (_, _, fails) in zip(flags, rules)])
    first = F.lit(None).cast("int")
    for i in reversed(range(len(rules))):
        first = F.when(F.col(flags[i]), F.lit(i)).otherwise(first)
    codes = F.array(*[F.lit(code) for code, _, _ in rules])
    texts = F.array(*[F.lit(text) for _, text, _ in rules])
    tagged = flagged.withColumn("_first", first)
    return (tagged
            .withColumn("error_code", F.get(codes, F.col("_first")))
            .withColumn("error_message", F.get(texts, F.col("_first")))
            .drop(*flags, "_first"))


def split_rejects(df: DataFrame, rules: Sequence[Rule]
                  ) -> tuple[DataFrame, DataFrame]:
    """Return (rows passing every rule, rejected rows with code and message).

    The two outputs partition the input: every row is in exactly one.
    """
    tagged = tag_errors(df, rules)
    good = tagged.where(F.col("error_code").isNull()).drop(
        "error_code", "error_message")
    bad = tagged.where(F.col("error_code").isNotNull())
    return good, bad
