"""Case-insensitive label tests agree with comparing ``lower`` values."""

from __future__ import annotations

from pyspark.sql import functions as F

from climstar.functions import text as tx
from climstar.functions.severity import (PRECIP_TYPES, SEVERITIES,
                                         precip_type_key, severity_key,
                                         severity_rank)

# Spellings of labels and near-misses, including letters whose case
# mapping differs between Unicode and ASCII folding.
ODD = ["null", "NULL", "Null", " null", "nul", "nulls", None, "", "Grêle",
       "GRÊLE", "grÊle", "Grele", "pluie", "PLUIE", "Pluie ", "Jaune",
       "JAUNE", "jaune", "Rouge", "rOuGe", "Orange", "RAS", "ras", "RAſ",
       "ıaune", "Brume", "Violet", "?", "K", "K", "a.b", "^$"]


def test_equals_ignore_case_matches_lower(spark):
    df = spark.createDataFrame([(v,) for v in ODD], "v string")
    words = ["null", "Grêle", "Pluie", "Jaune", "RAS"]
    got = df.select("v", *[tx.equals_ignore_case(F.col("v"), w).alias(w)
                           for w in words]).collect()
    for row in got:
        for w in words:
            want = None if row.v is None else row.v.lower() == w.lower()
            assert row[w] == want, (row.v, w)


def test_label_keys_and_rank_match_lower(spark):
    df = spark.createDataFrame([(v,) for v in ODD], "v string")
    got = df.select("v", precip_type_key(F.col("v")).alias("t"),
                    severity_key(F.col("v")).alias("s"),
                    severity_rank(F.col("v")).alias("r"),
                    tx.whitelist(F.col("v"), PRECIP_TYPES, "Aucune")
                    .alias("w")).collect()
    ranks = {"jaune": 1, "orange": 2, "rouge": 3}
    allowed = [p.lower() for p in PRECIP_TYPES]
    for row in got:
        low = None if row.v is None else row.v.lower()
        assert row.t == low and row.s == low, row
        assert row.r == ranks.get(low, 0), row
        trimmed = None if row.v is None else row.v.strip()
        want = (trimmed if trimmed is not None
                and trimmed.lower() in allowed else "Aucune")
        assert row.w == want, row
    assert {s.lower() for s in SEVERITIES} == {"ras", "jaune", "orange",
                                                "rouge"}


def test_line_ends_after_a_field_are_not_ignored(spark):
    for end in ("\u0085", "\u2028"):
        row = spark.createDataFrame([("Rouge" + end, "12.5" + end)],
                                    "label string, number string")
        label, number = row.select(
            tx.equals_ignore_case(F.col("label"), "Rouge"),
            F.col("number").rlike(tx.PLAIN_DECIMAL)).first()
        assert not label and not number


def test_payloads_come_back_with_pipes_in_the_last_field(spark):
    row = spark.createDataFrame([("a", None, "x|y|")], "p string, q string, r string")
    packed = row.select(tx.pack([F.col(c) for c in "pqr"]).alias("payload"))
    back = packed.select(*tx.unpack(F.col("payload"), ["p", "q", "r"]))
    assert back.first() == row.first()
