"""The raw input tables, read with fixed schemas.

The loaders deliver every file field as text plus lineage columns (batch,
file, position, load time).  Reading with a declared schema keeps types
stable whatever the files hold, and lets Parquet prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, TS = T.StringType(), T.TimestampNTZType()

READINGS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", S),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("load_ts", TS),
    T.StructField("reading_time", S),
    T.StructField("st_id", S),
    T.StructField("temp_c", S),
    T.StructField("hum_pct", S),
    T.StructField("wind_speed", S),
])

NOTICES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", S),
    T.StructField("file_pos", T.IntegerType()),
    T.StructField("load_ts", TS),
    T.StructField("notice_date", S),
    T.StructField("station_code", S),
    T.StructField("precip_mm", S),
    T.StructField("type_precip", S),
    T.StructField("severity_index", S),
    T.StructField("alert_msg", S),
])

SHEETS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", S),
    T.StructField("sheet_name", S),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("load_ts", TS),
    T.StructField("id_station", S),
    T.StructField("nom_station", S),
    T.StructField("ville", S),
    T.StructField("altitude", S),
    T.StructField("zone_geo", S),
    T.StructField("capteur_type", S),
])

LOCATIONS_SCHEMA = T.StructType([
    T.StructField("code_station", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("date_installation", T.DateType()),
    T.StructField("actif", T.BooleanType()),
])

READINGS, NOTICES, SHEETS, LOCATIONS = (
    "weather_readings", "precip_notices", "station_sheets",
    "station_locations")

SCHEMAS = {READINGS: READINGS_SCHEMA, NOTICES: NOTICES_SCHEMA,
           SHEETS: SHEETS_SCHEMA, LOCATIONS: LOCATIONS_SCHEMA}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<source_dir>/<name>.parquet`` with its schema."""
    path = os.path.join(source_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, bytes, modification time) of the files below a table's path.

    Only the file system's listing is read, no file. Spark lists the same files on
    the driver before it scans them.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, folders = [], [root]
    while folders:
        for status in fs.listStatus(folders.pop()):
            # One text per file: asking for each value would be a call of its own.
            file, folder, size, modified = FILE_STATUS.search(status.toString()).groups()
            name = os.path.basename(file)
            if name[0] in "._" and "=" not in name:
                continue
            if folder == "true":
                folders.append(status.getPath())
            else:
                found.append((file, int(size), int(modified)))
    return sorted(found)


FILE_STATUS = re.compile(
    r"path=(.*?); isDirectory=(true|false);(?: length=(\d+);)?.*?modification_time=(\d+)")


def ntz_literal(value) -> Column:
    """A load time as a literal without a zone, whatever zone the driver is in.

    ``value`` is a datetime or its text.
    """
    return F.lit(str(value)).cast("timestamp_ntz")


@dataclass(frozen=True)
class Sources:
    """The four raw inputs of one load, as DataFrames."""

    readings: DataFrame
    notices: DataFrame
    sheets: DataFrame
    locations: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(read_table(spark, source_dir, READINGS),
                   read_table(spark, source_dir, NOTICES),
                   read_table(spark, source_dir, SHEETS),
                   read_table(spark, source_dir, LOCATIONS))

    @classmethod
    def from_files(cls, spark: SparkSession, source_dir: str,
                   files: dict[str, list[str]]) -> "Sources":
        """The rows of some files of the first three tables, and all locations."""
        def some(name: str) -> DataFrame:
            if not files[name]:
                return spark.createDataFrame([], SCHEMAS[name])
            return spark.read.schema(SCHEMAS[name]).parquet(*files[name])

        return cls(some(READINGS), some(NOTICES), some(SHEETS),
                   read_table(spark, source_dir, LOCATIONS))

    def up_to(self, max_load_ts) -> "Sources":
        """Only the rows loaded at or before ``max_load_ts`` (a literal)."""
        cut = ntz_literal(max_load_ts)
        return Sources(self.readings.where(F.col("load_ts") <= cut),
                       self.notices.where(F.col("load_ts") <= cut),
                       self.sheets.where(F.col("load_ts") <= cut),
                       self.locations)

    def before(self, load_ts) -> "Sources":
        """Only the rows loaded strictly before ``load_ts`` (a literal)."""
        cut = ntz_literal(load_ts)
        return Sources(self.readings.where(F.col("load_ts") < cut),
                       self.notices.where(F.col("load_ts") < cut),
                       self.sheets.where(F.col("load_ts") < cut),
                       self.locations)

    def without(self, batch_id: int) -> "Sources":
        """All rows but those of one load batch."""
        other = F.col("batch_id") != batch_id
        return Sources(self.readings.where(other), self.notices.where(other),
                       self.sheets.where(other), self.locations)
