"""Staging: each raw row as one pipe-joined text payload with its lineage.

The raw tables keep every field exactly as loaded (no trimming, no escaping),
together with the outcome of cleaning it, so one pass over the input feeds them
all.  A payload joins a row's fields; a NULL field becomes the text ``null``.
Any later cleaning can be replayed from payloads (:func:`sources_from_payloads`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.functions.text import pack, unpack
from climstar.sources import tables

READING_FIELDS = ["reading_time", "st_id", "temp_c", "hum_pct", "wind_speed"]
NOTICE_FIELDS = ["notice_date", "station_code", "precip_mm", "type_precip",
                 "severity_index", "alert_msg"]
SHEET_FIELDS = ["id_station", "nom_station", "ville", "altitude", "zone_geo",
                "capteur_type"]

RAW_READINGS, RAW_NOTICES, RAW_STATIONS = (
    "raw_readings", "raw_notices", "raw_stations")


def pack_readings(df: DataFrame) -> DataFrame:
    return df.select(pack([F.col(c) for c in READING_FIELDS]).alias("payload"),
                     "source_file", "load_ts", "batch_id", "line_no")


def pack_notices(df: DataFrame) -> DataFrame:
    return df.select(pack([F.col(c) for c in NOTICE_FIELDS]).alias("payload"),
                     "source_file", "load_ts", "batch_id", "file_pos")


def pack_sheets(df: DataFrame) -> DataFrame:
    return df.select(pack([F.col(c) for c in SHEET_FIELDS]).alias("payload"),
                     "source_file", "sheet_name", "row_no", "load_ts",
                     "batch_id")


def _staged(spark: SparkSession, source_dir: str, packer, table: str) -> DataFrame:
    from climstar.plans.warehouse import ensure_warehouse
    return packer(ensure_warehouse(spark, source_dir).read(table))


def stage_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged payloads of the readings of ``source_dir``."""
    return _staged(spark, source_dir, pack_readings, RAW_READINGS)


def stage_notifications_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, pack_notices, RAW_NOTICES)


def stage_stations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, pack_sheets, RAW_STATIONS)


def sources_from_payloads(readings: DataFrame, notices: DataFrame, sheets: DataFrame,
                          locations: DataFrame) -> tables.Sources:
    """The raw source rows that staged payloads were made from.

    Fields are taken by position, the last being all that follows, so that
    messages keep their pipes. Pipes in any other field can't be told apart.
    """
    def unpacked(staged: DataFrame, fields: list[str], name: str) -> DataFrame:
        return (staged.select("*", *unpack(F.col("payload"), fields))
                .select(*tables.SCHEMAS[name].fieldNames()))

    return tables.Sources(unpacked(readings, READING_FIELDS, tables.READINGS),
                          unpacked(notices, NOTICE_FIELDS, tables.NOTICES),
                          unpacked(sheets, SHEET_FIELDS, tables.SHEETS), locations)


# ------------------------------------------------------- SQL statements


def _packed(fields: list[str]) -> str:
    return "concat_ws('|', " + ", ".join(
        f"coalesce({f}, 'null')" for f in fields) + ") AS payload"


STAGE_READINGS_SQL = (f"SELECT {_packed(READING_FIELDS)}, source_file, "
                      "load_ts, batch_id, line_no FROM weather_readings")
STAGE_NOTIFICATIONS_SQL = (f"SELECT {_packed(NOTICE_FIELDS)}, source_file, "
                           "load_ts, batch_id, file_pos FROM precip_notices")
STAGE_STATIONS_SQL = (f"SELECT {_packed(SHEET_FIELDS)}, source_file, "
                      "sheet_name, row_no, load_ts, batch_id "
                      "FROM station_sheets")


# ------------------------------------------------------------ file loads


def sources_from_files(spark: SparkSession, batch_id: int, load_ts,
                       readings_dir: str | None = None,
                       notices_dir: str | None = None,
                       workbooks_dir: str | None = None,
                       locations: DataFrame | None = None) -> tables.Sources:
    """One load batch delivered as files, as raw source rows.

    Readings come from CSV files, notifications from JSON arrays and the
    station list from workbooks; a kind not delivered is empty.  Passing
    the result to ``build_warehouse`` stages, cleans and applies the batch.
    """
    from climstar.sources import files, workbooks

    def empty(name: str) -> DataFrame:
        return spark.createDataFrame([], tables.SCHEMAS[name])

    readings = (files.read_readings_csv(spark, readings_dir, batch_id, load_ts)
                if readings_dir else empty(tables.READINGS))
    notices = (files.read_notifications_json(spark, notices_dir, batch_id,
                                             load_ts)
               if notices_dir else empty(tables.NOTICES))
    sheets = (workbooks.as_station_rows(
        workbooks.read_workbooks(spark, workbooks_dir), batch_id, load_ts)
        if workbooks_dir else empty(tables.SHEETS))
    if locations is None:
        locations = empty(tables.LOCATIONS)
    return tables.Sources(readings, notices, sheets, locations)
