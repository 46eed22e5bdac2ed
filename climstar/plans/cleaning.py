"""Cleaning: type the raw text rows, reject what cannot be typed, dedup.

Each raw row is *judged* once: typed if it passes every rule, else rejected with
the first rule it fails.  Judged rows keep their raw fields, so the staged
payloads, the rejects and the clean rows can all be read from them.  Range checks
do not reject: an out-of-range measurement becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climstar.functions import text as tx
from climstar.functions.severity import (DEFAULT_PRECIP_TYPE, DEFAULT_SEVERITY,
                                         PRECIP_TYPES, SEVERITIES)
from climstar.operators.dedup import latest_per_key
from climstar.operators.rejects import Rule, split_rejects, tag_errors
from climstar.sources import tables

# Valid measurement ranges, bounds included (None: unbounded).
TEMPERATURE_RANGE = (-50, 60)
HUMIDITY_RANGE = (0, 100)
WIND_RANGE = (0, "9999.99")

READING_ORDER = ["load_ts", "batch_id", "source_file", "line_no"]
# The published columns of a clean reading; the stored table also keeps the
# rest of its lineage, so that later versions can be merged in.
CLEAN_READING_COLUMNS = ["station_id", "meteo_timestamp", "temperature",
                         "humidity", "wind_speed", "load_ts"]
ERROR_COLUMNS = ["error_code", "error_message"]
NOTICE_ORDER = ["load_ts", "batch_id", "source_file", "file_pos"]
STATION_ORDER = ["load_ts", "batch_id", "source_file", "sheet_name", "row_no"]

M62 = "decimal(6,2)"

# How a row was judged; judged tables are partitioned by it.
OUTCOME, ACCEPTED, REJECTED = "outcome", "accepted", "rejected"


def judge(raw: DataFrame, rules: list[Rule], typed: list[F.Column]) -> DataFrame:
    """Raw rows with their outcome, error and, if accepted, the struct ``typed``."""
    fine = F.col("error_code").isNull()
    return tag_errors(raw, rules).select(
        "*", F.when(fine, F.struct(*typed)).alias("typed"),
        F.when(fine, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias(OUTCOME))


def accepted(judged: DataFrame, lineage: list[str]) -> DataFrame:
    """The typed fields of accepted rows, with their lineage."""
    return judged.where(F.col(OUTCOME) == ACCEPTED).select("typed.*", *lineage)


def rejected(judged: DataFrame, raw: T.StructType) -> DataFrame:
    """The raw fields of rejected rows, with error_code and error_message."""
    return (judged.where(F.col(OUTCOME) == REJECTED)
            .select(*raw.fieldNames(), *ERROR_COLUMNS))


# ---------------------------------------------------------------- readings


# The measurements of a raw reading and the names of their typed values.
MEASURES = {"temp_c": "temperature", "hum_pct": "humidity", "wind_speed": "wind_speed"}


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Raw readings with each field's value, and whether a measurement is no number.

    Every field is trimmed, matched and cast once, in projections of their own, so
    that the rules and the typed values share the result.  A measurement is in
    ``_short_*`` if it has few digits, as nearly all have, else in ``_long_*``.
    """
    fields = ["st_id", "reading_time", *MEASURES]
    texts = raw.select("*", *[tx.ctrl_trim(F.col(c)).alias(f"_text_{c}") for c in fields])

    def value(field: str, shape: str, to: str) -> F.Column:
        text = F.col(f"_text_{field}")
        return F.when(tx.matches(text, shape), text.try_cast(to))

    short = texts.select("*", *[
        value(c, tx.SHORT_DECIMAL, tx.NARROW_DECIMAL).alias(f"_short_{c}") for c in MEASURES])

    def is_long(field: str) -> F.Column:
        return F.col(f"_short_{field}").isNull() & tx.matches(F.col(f"_text_{field}"),
                                                              tx.PLAIN_DECIMAL)

    def is_bad(field: str) -> F.Column:
        return (F.col(f"_short_{field}").isNull() & ~is_long(field)
                & ~tx.is_missing_text(F.col(f"_text_{field}")))

    return short.select(
        *raw.columns, value("st_id", tx.SIGNED_INT, "int").alias("_station"),
        value("reading_time", tx.TIMESTAMP_SHAPE, "timestamp_ntz").alias("_time"),
        *[f"_short_{c}" for c in MEASURES],
        *[F.when(is_long(c), F.col(f"_text_{c}").try_cast(tx.WIDE_DECIMAL)).alias(f"_long_{c}")
          for c in MEASURES],
        *[is_bad(c).alias(f"_bad_{c}") for c in MEASURES])


def reading_rules() -> list[Rule]:
    """The rules of readings, over their parsed fields."""
    return [
        ("BAD_STATION", "station code is not an integer", F.col("_station").isNull()),
        ("BAD_TIME", "reading time is not a valid yyyy-MM-dd HH:mm:ss time",
         F.col("_time").isNull()),
        ("BAD_TEMP", "temperature is not a number", F.col("_bad_temp_c")),
        ("BAD_HUM", "humidity is not a number", F.col("_bad_hum_pct")),
        ("BAD_WIND", "wind speed is not a number", F.col("_bad_wind_speed")),
    ]


def typed_readings(raw: DataFrame) -> DataFrame:
    """Typed values of the rows that pass every rule, exact (not yet rounded or
    range-tested), with their lineage."""
    good, _ = split_rejects(parsed_readings(raw), reading_rules())
    return good.select(
        F.col("_station").alias("station_id"), F.col("_time").alias("meteo_timestamp"),
        *[F.coalesce(F.col(f"_short_{c}").cast(tx.WIDE_DECIMAL), F.col(f"_long_{c}")).alias(name)
          for c, name in MEASURES.items()],
        "load_ts", "batch_id", "source_file", "line_no")


def _measure(field: str, bounds) -> F.Column:
    def stored(value: F.Column) -> F.Column:
        return tx.round_half_up(tx.null_outside(value, *bounds), 2, M62)

    short = F.col(f"_short_{field}")
    return F.when(short.isNotNull(), stored(short)).otherwise(
        stored(F.col(f"_long_{field}"))).alias(MEASURES[field])


def judge_readings(raw: DataFrame) -> DataFrame:
    parsed = parsed_readings(raw)
    return judge(parsed, reading_rules(), [
        F.col("_station").alias("station_id"), F.col("_time").alias("meteo_timestamp"),
        _measure("temp_c", TEMPERATURE_RANGE), _measure("hum_pct", HUMIDITY_RANGE),
        _measure("wind_speed", WIND_RANGE),
    ]).drop(*parsed.columns[len(raw.columns):])


def latest_readings(judged: DataFrame) -> DataFrame:
    """One clean row per (station_id, meteo_timestamp): the latest version by
    load time, then batch, file and line.

    A later correction wins even when its value is out of range (it then is
    NULL).  Rows keep their lineage (load time, batch, file, line) so that
    versions from later loads can be merged on the same order.
    """
    return latest_per_key(accepted(judged, READING_ORDER),
                          ["station_id", "meteo_timestamp"], READING_ORDER)


def clean_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean readings and reading rejects."""
    judged = judge_readings(raw)
    return latest_readings(judged), rejected(judged, tables.READINGS_SCHEMA)


# ----------------------------------------------------------- notifications


def parsed_notices(raw: DataFrame) -> DataFrame:
    """Raw notifications with the values of their station, date and rain.

    As for readings, each field is trimmed and matched once. The code that Spark
    makes of the rules then stays small enough for the JVM to compile.
    """
    shapes = {"station_code": (tx.UNSIGNED_INT, "int"), "notice_date": (tx.DATE_SHAPE, "date"),
              "precip_mm": (tx.PLAIN_DECIMAL, tx.WIDE_DECIMAL)}
    texts = raw.select("*", *[tx.ctrl_trim(F.col(c)).alias(f"_text_{c}") for c in shapes])
    fits = texts.select("*", *[tx.matches(F.col(f"_text_{c}"), shape).alias(f"_fits_{c}")
                               for c, (shape, _) in shapes.items()])
    return fits.select(
        *raw.columns,
        *[F.when(F.col(f"_fits_{c}"), F.col(f"_text_{c}").try_cast(to)).alias(f"_{c}")
          for c, (_, to) in shapes.items()],
        (~F.col("_fits_precip_mm") & ~tx.is_missing_text(F.col("_text_precip_mm")))
        .alias("_bad_precip_mm"))


def notice_rules() -> list[Rule]:
    """The rules of notifications, over their parsed fields."""
    return [
        ("BAD_STATION", "station code is not an integer", F.col("_station_code").isNull()),
        ("BAD_DATE", "notice date is not a valid yyyy-MM-dd date",
         F.col("_notice_date").isNull()),
        ("BAD_PRECIP", "precipitation is not a number", F.col("_bad_precip_mm")),
    ]


NOTICE_LINEAGE = ["batch_id", "source_file", "file_pos", "load_ts"]


def judge_notices(raw: DataFrame) -> DataFrame:
    parsed = parsed_notices(raw)
    rain = F.when(F.col("_precip_mm") < 0, F.lit(0)).otherwise(F.col("_precip_mm"))
    return judge(parsed, notice_rules(), [
        F.col("_station_code").alias("station_code"), F.col("_notice_date").alias("notif_date"),
        # Rain too large for decimal(6,2) cannot be stored; it is kept as NULL.
        F.round(rain, 2).cast("decimal(38,2)").try_cast(M62).alias("precip_mm"),
        tx.whitelist(F.col("type_precip"), PRECIP_TYPES,
                     DEFAULT_PRECIP_TYPE).alias("type_precip"),
        tx.whitelist(F.col("severity_index"), SEVERITIES,
                     DEFAULT_SEVERITY).alias("severity_index"),
        tx.ctrl_trim(F.col("alert_msg")).alias("alert_msg"),
    ]).drop(*parsed.columns[len(raw.columns):])


def clean_notifications(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed notifications (no dedup) and notification rejects.

    Negative rain becomes 0; type and severity are whitelisted ignoring case
    with the input's spelling kept; the message is trimmed, pipes kept.
    """
    judged = judge_notices(raw)
    return accepted(judged, NOTICE_LINEAGE), rejected(judged, tables.NOTICES_SCHEMA)


# ---------------------------------------------------------------- stations


def station_rules(df: DataFrame):
    c = df
    return [
        ("BAD_STATION", "station code is not an integer",
         ~tx.valid_int(c.id_station, tx.UNSIGNED_INT_OR_POINT_ZERO)),
        ("BAD_ALTITUDE", "altitude is not an integer",
         ~tx.is_missing(c.altitude)
         & ~tx.valid_int(c.altitude, tx.UNSIGNED_INT_OR_POINT_ZERO)),
    ]


STATION_LINEAGE = ["batch_id", "source_file", "sheet_name", "row_no", "load_ts"]


def judge_stations(raw: DataFrame) -> DataFrame:
    return judge(raw, station_rules(raw), [
        tx.to_int(F.col("id_station")).alias("station_id"),
        tx.present(F.col("nom_station")).alias("station_name"),
        tx.present(F.col("ville")).alias("city"),
        tx.present(F.col("zone_geo")).alias("region"),
        F.when(~tx.is_missing(F.col("altitude")),
               tx.to_int(F.col("altitude"))).alias("altitude_m"),
        tx.present(F.col("capteur_type")).alias("station_type")])


def clean_stations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed and trimmed station rows (no dedup) and station rejects."""
    judged = judge_stations(raw)
    return accepted(judged, STATION_LINEAGE), rejected(judged, tables.SHEETS_SCHEMA)


def latest_stations(clean: DataFrame) -> DataFrame:
    """The latest clean row of each station: its attributes in use."""
    return latest_per_key(clean, ["station_id"], STATION_ORDER)


# ------------------------------------------------------------ entry points


def clean_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean readings of the readings table in ``source_dir``; written with
    their rejects to the warehouse of that folder."""
    from climstar.plans.warehouse import staged_clean
    return staged_clean(spark, source_dir).readings


def reading_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from climstar.plans.warehouse import staged_clean
    return staged_clean(spark, source_dir).reading_rejects


def clean_notifications_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from climstar.plans.warehouse import staged_clean
    return staged_clean(spark, source_dir).notices


def notice_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from climstar.plans.warehouse import staged_clean
    return staged_clean(spark, source_dir).notice_rejects


def clean_stations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from climstar.plans.warehouse import staged_clean
    return staged_clean(spark, source_dir).stations


def station_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from climstar.plans.warehouse import staged_clean
    return staged_clean(spark, source_dir).station_rejects


def read_sources(spark: SparkSession, source_dir: str) -> tables.Sources:
    return tables.Sources.from_dir(spark, source_dir)
