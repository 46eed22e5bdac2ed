"""Readings CSV files and notification JSON files, read as raw text rows.

Both readers keep every field as text and tag each row with its file and
its position in the file, the lineage that cleaning uses to order versions.

CSV: one header line, comma-separated, no quote handling and no field-count
check - fields are taken by position, a missing one is NULL, an empty one
is empty text.  Files are split into blocks and read in parallel; the line
number of a row is its position in its block plus the number of lines in
the file's earlier blocks, computed from one small count per block.

JSON: each file holds one top-level array; each element is one row.  A
JSON file cannot be split, so each file is parsed by one task, which emits
its elements in array order; the position is the row's rank within its
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climstar.sources.tables import ntz_literal

READING_FIELDS = ["reading_time", "st_id", "temp_c", "hum_pct", "wind_speed"]
NOTICE_FIELDS = ["notice_date", "station_code", "precip_mm", "type_precip",
                 "severity_index", "alert_msg"]


def _file_name(path: F.Column, folder: str) -> F.Column:
    """The path below ``folder`` (both may carry a URI scheme)."""
    base = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    plain = F.regexp_replace(path, r"^[a-zA-Z]+:/*", "")
    return F.regexp_replace(plain, "^" + _literal(base) + "/?", "")


def _literal(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in text)


def numbered_lines(spark: SparkSession, folder: str,
                   pattern: str = "*.csv") -> DataFrame:
    """Every line of the text files under ``folder`` with ``source_file``
    and its 1-based ``line_no``, blank lines included."""
    lines = (spark.read.option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").text(folder)
             .select("value",
                     _file_name(F.col("_metadata.file_path"), folder)
                     .alias("source_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id")))
    # One row per file block: how many lines it holds.
    blocks = lines.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy("source_file").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("source_file", "_block",
                            F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    in_block = Window.partitionBy("source_file", "_block").orderBy("_id")
    return (lines.join(offsets, ["source_file", "_block"])
            .select("source_file",
                    (F.col("_offset") + F.row_number().over(in_block))
                    .cast("int").alias("line_no"),
                    "value"))


def read_readings_csv(spark: SparkSession, folder: str, batch_id: int,
                      load_ts) -> DataFrame:
    """The readings CSV files under ``folder`` as raw reading rows of one
    load batch (header line and blank lines skipped)."""
    lines = numbered_lines(spark, folder)
    fields = F.split(F.col("value"), ",", -1)
    return (lines.where((F.col("line_no") > 1) & (F.col("value") != ""))
            .select(F.lit(batch_id).cast("long").alias("batch_id"),
                    "source_file", "line_no",
                    ntz_literal(load_ts).alias("load_ts"),
                    *[F.try_element_at(fields, F.lit(i + 1)).alias(f)
                      for i, f in enumerate(READING_FIELDS)]))


def read_notifications_json(spark: SparkSession, folder: str, batch_id: int,
                            load_ts) -> DataFrame:
    """The notification JSON files under ``folder`` as raw notice rows of
    one load batch; every field is read as text."""
    schema = T.StructType([T.StructField(f, T.StringType())
                           for f in NOTICE_FIELDS])
    rows = (spark.read.schema(schema).option("multiLine", "true")
            .option("pathGlobFilter", "*.json")
            .option("recursiveFileLookup", "true").json(folder)
            .select("*", _file_name(F.col("_metadata.file_path"), folder)
                    .alias("source_file"),
                    F.monotonically_increasing_id().alias("_id")))
    in_file = Window.partitionBy("source_file").orderBy("_id")
    return rows.select(
        F.lit(batch_id).cast("long").alias("batch_id"), "source_file",
        (F.row_number().over(in_file) - 1).cast("int").alias("file_pos"),
        ntz_literal(load_ts).alias("load_ts"),
        *NOTICE_FIELDS)
