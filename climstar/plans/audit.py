"""Load and sensor audits: what arrived, what was rejected, what conflicts.

These queries read the clean and reject tables (or the accepted raw rows
before deduplication) and summarise them per station, per batch or per
key.  They answer "why is this station-day missing or odd?" without
opening the raw files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.functions import text as tx
from climstar.functions.severity import precip_type_key, severity_key
from climstar.plans import cleaning, staging, warehouse
from climstar.plans.pipeline_sql import CLEAN_CTES
from climstar.plans.warehouse import CLEAN_READINGS, ensure_warehouse
from climstar.sources.tables import Sources

# Readings older than this at load time count as late.
MAX_LAG_DAYS = 8
AUDIT_TABLE = "load_batch_audit"


def _count(cond: Column | None = None) -> Column:
    return F.count_if(cond) if cond is not None else F.count(F.lit(1))


def sensor_reliability(clean: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per station of the clean readings: arrivals, gaps and rejected lines."""
    per_station = clean.groupBy("station_id").agg(
        _count().alias("nb_readings"),
        _count(F.col("temperature").isNull()).alias("nb_null_temperature"),
        _count(F.col("humidity").isNull()).alias("nb_null_humidity"),
        _count(F.col("wind_speed").isNull()).alias("nb_null_wind"),
        F.min("meteo_timestamp").alias("first_reading"),
        F.max("meteo_timestamp").alias("last_reading"))
    rejected = (rejects.where(F.col("error_code") != "BAD_STATION")
                .groupBy(tx.to_int(F.col("st_id")).alias("station_id"))
                .agg(_count().alias("nb_rejected")))
    return (per_station.join(rejected, "station_id", "left")
            .withColumn("nb_rejected",
                        F.coalesce("nb_rejected", F.lit(0)).cast("bigint")))


def reading_versions(raw: DataFrame) -> DataFrame:
    """Station-times delivered more than once, and how many value sets.

    Most are delivered once, so counting before the rows are shuffled would hold a
    whole input file's station-times in memory and save nothing.
    """
    key = ["station_id", "meteo_timestamp"]
    values = F.struct(*[F.round(c, 2) for c in cleaning.MEASURES.values()])
    typed = (cleaning.typed_readings(raw).select(*key, "load_ts", values.alias("_values"))
             .repartition(*key))
    return (typed.groupBy(*key)
            .agg(_count().alias("nb_rows"),
                 F.count_distinct("_values").alias("nb_distinct"),
                 F.min("load_ts").alias("first_load_ts"),
                 F.max("load_ts").alias("last_load_ts"))
            .where(F.col("nb_rows") >= 2))


def station_day_coverage(clean: DataFrame) -> DataFrame:
    """Observed period per station and the share of its days with data."""
    day = F.to_date("meteo_timestamp")
    per = clean.groupBy("station_id").agg(
        F.to_date(F.min("meteo_timestamp")).alias("first_day"),
        F.to_date(F.max("meteo_timestamp")).alias("last_day"),
        F.count_distinct(day).cast("int").alias("observed_days"),
        _count().alias("nb_readings"))
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return per.select(
        "station_id", "first_day", "last_day", span.alias("span_days"),
        "observed_days",
        (F.col("observed_days") / span).cast("double").alias("coverage"),
        "nb_readings")


def late_readings_by_batch(raw: DataFrame, max_lag_days: int = MAX_LAG_DAYS
                           ) -> DataFrame:
    """Per batch: readings older than ``max_lag_days`` or dated in the future."""
    typed = cleaning.typed_readings(raw)
    ts, load = F.col("meteo_timestamp"), F.col("load_ts")
    late = ts < load - F.make_dt_interval(days=F.lit(max_lag_days))
    future = ts > load
    lag_hours = F.when(~future, F.timestamp_diff("HOUR", ts, load))
    return typed.groupBy("batch_id").agg(
        F.max("load_ts").alias("load_ts"), _count().alias("nb_rows"),
        _count(late).alias("nb_late"), _count(future).alias("nb_future"),
        F.max(lag_hours).cast("bigint").alias("max_lag_hours"))


def load_batch_audit(readings: DataFrame, notices: DataFrame, sheets: DataFrame
                     ) -> DataFrame:
    """Rows received, rejected and accepted per batch and source, from the
    judged raw rows."""
    rejected = F.count_if(F.col(cleaning.OUTCOME) == cleaning.REJECTED)
    parts = [judged.groupBy("batch_id")
             .agg(F.max("load_ts").alias("load_ts"), _count().alias("nb_raw"),
                  rejected.alias("nb_rejected"))
             .select("batch_id", F.lit(label).alias("source"), "load_ts", "nb_raw",
                     "nb_rejected", (F.col("nb_raw") - F.col("nb_rejected"))
                     .alias("nb_accepted"))
             for label, judged in (("readings", readings), ("notices", notices),
                                   ("stations", sheets))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def notice_conflicts(clean_notices: DataFrame) -> DataFrame:
    """Station-days with several notifications; whether they disagree and
    which one is used."""
    values = F.struct("precip_mm", precip_type_key(F.col("type_precip")),
                      severity_key(F.col("severity_index")))
    latest = F.max_by(F.struct("precip_mm", "severity_index"),
                      F.struct(*[F.col(c) for c in cleaning.NOTICE_ORDER]))
    return (clean_notices.groupBy("station_code", "notif_date")
            .agg(_count().alias("nb_rows"),
                 F.count_distinct(values).alias("nb_distinct"),
                 latest.alias("_used"))
            .where(F.col("nb_rows") >= 2)
            .select("station_code", "notif_date", "nb_rows", "nb_distinct",
                    F.col("_used.precip_mm").alias("used_precip_mm"),
                    F.col("_used.severity_index").alias("used_severity_index")))


STATION_ATTRS = ["station_name", "city", "region", "altitude_m",
                 "station_type"]


def station_master_conflicts(clean_stations: DataFrame) -> DataFrame:
    """Stations listed with differing attributes, and the attributes used."""
    latest = F.max_by(F.struct(*STATION_ATTRS),
                      F.struct(*[F.col(c) for c in cleaning.STATION_ORDER]))
    return (clean_stations.groupBy("station_id")
            .agg(_count().alias("nb_rows"),
                 F.count_distinct(F.struct(*STATION_ATTRS))
                 .alias("nb_variants"),
                 latest.alias("_used"))
            .where(F.col("nb_variants") >= 2)
            .select("station_id", "nb_rows", "nb_variants",
                    *[F.col(f"_used.{c}").alias(f"used_{c}")
                      for c in STATION_ATTRS]))


def unknown_station_readings(clean: DataFrame, clean_stations: DataFrame
                             ) -> DataFrame:
    """Readings of stations missing from the station list."""
    listed = clean_stations.select("station_id")
    return (clean.join(listed, "station_id", "left_anti")
            .groupBy("station_id")
            .agg(_count().alias("nb_readings"),
                 F.min("meteo_timestamp").alias("first_reading"),
                 F.max("meteo_timestamp").alias("last_reading")))


def stations_without_readings(clean: DataFrame, clean_stations: DataFrame
                              ) -> DataFrame:
    """Listed stations that never delivered a clean reading."""
    latest = cleaning.latest_stations(clean_stations)
    reporting = clean.select("station_id")
    return (latest.join(reporting, "station_id", "left_anti")
            .select("station_id", "station_name", "city", "region"))


# ------------------------------------------------------------ entry points


def sensor_reliability_job(spark: SparkSession, source_dir: str):
    wh = ensure_warehouse(spark, source_dir)
    return sensor_reliability(wh.read(CLEAN_READINGS), warehouse.reading_rejects(wh))


def reading_versions_job(spark: SparkSession, source_dir: str):
    return reading_versions(Sources.from_dir(spark, source_dir).readings)


def station_day_coverage_job(spark: SparkSession, source_dir: str):
    return station_day_coverage(
        ensure_warehouse(spark, source_dir).read(CLEAN_READINGS))


def late_readings_by_batch_job(spark: SparkSession, source_dir: str,
                               max_lag_days: int = MAX_LAG_DAYS):
    return late_readings_by_batch(
        Sources.from_dir(spark, source_dir).readings, max_lag_days)


def load_batch_audit_job(spark: SparkSession, source_dir: str):
    """Audit of the warehouse's batches, kept as a table of it."""
    wh = ensure_warehouse(spark, source_dir)
    raw = [staging.RAW_READINGS, staging.RAW_NOTICES, staging.RAW_STATIONS]
    return wh.derived(AUDIT_TABLE, raw, lambda: load_batch_audit(*map(wh.read, raw)))


def notice_conflicts_job(spark: SparkSession, source_dir: str):
    return notice_conflicts(
        warehouse.clean_notices(ensure_warehouse(spark, source_dir)))


def station_master_conflicts_job(spark: SparkSession, source_dir: str):
    return station_master_conflicts(
        warehouse.clean_stations(ensure_warehouse(spark, source_dir)))


def unknown_station_readings_job(spark: SparkSession, source_dir: str):
    wh = ensure_warehouse(spark, source_dir)
    return unknown_station_readings(wh.read(CLEAN_READINGS),
                                    warehouse.clean_stations(wh))


def stations_without_readings_job(spark: SparkSession, source_dir: str):
    wh = ensure_warehouse(spark, source_dir)
    return stations_without_readings(wh.read(CLEAN_READINGS),
                                     warehouse.clean_stations(wh))


# ------------------------------------------------------- SQL statements


def _with_clean(select: str) -> str:
    return f"WITH {CLEAN_CTES}\n{select}"


SENSOR_RELIABILITY_SQL = _with_clean("""
SELECT c.station_id, c.nb_readings, c.nb_null_temperature, c.nb_null_humidity,
       c.nb_null_wind, c.first_reading, c.last_reading,
       coalesce(r.nb_rejected, 0) AS nb_rejected
FROM (SELECT station_id, count(*) AS nb_readings,
             count(*) FILTER (WHERE temperature IS NULL) AS nb_null_temperature,
             count(*) FILTER (WHERE humidity IS NULL) AS nb_null_humidity,
             count(*) FILTER (WHERE wind_speed IS NULL) AS nb_null_wind,
             min(meteo_timestamp) AS first_reading,
             max(meteo_timestamp) AS last_reading
      FROM clean_readings GROUP BY 1) c
LEFT JOIN (SELECT CAST(t_st AS INTEGER) AS station_id, count(*) AS nb_rejected
           FROM r_checked
           WHERE error_code IS NOT NULL AND error_code <> 'BAD_STATION'
           GROUP BY 1) r ON r.station_id = c.station_id""")
READING_VERSIONS_SQL = _with_clean("""
SELECT station_id, meteo_timestamp, count(*) AS nb_rows,
       count(DISTINCT (round(temperature, 2), round(humidity, 2),
                       round(wind_speed, 2))) AS nb_distinct,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM r_typed GROUP BY 1, 2 HAVING count(*) >= 2""")
STATION_DAY_COVERAGE_SQL = _with_clean("""
SELECT station_id, first_day, last_day, span_days, observed_days,
       CAST(observed_days AS DOUBLE) / span_days AS coverage, nb_readings
FROM (SELECT station_id,
             CAST(min(meteo_timestamp) AS DATE) AS first_day,
             CAST(max(meteo_timestamp) AS DATE) AS last_day,
             CAST(CAST(max(meteo_timestamp) AS DATE)
                  - CAST(min(meteo_timestamp) AS DATE) + 1 AS INTEGER)
               AS span_days,
             CAST(count(DISTINCT CAST(meteo_timestamp AS DATE)) AS INTEGER)
               AS observed_days,
             count(*) AS nb_readings
      FROM clean_readings GROUP BY 1)""")
LATE_READINGS_BY_BATCH_SQL = _with_clean("""
SELECT batch_id, max(load_ts) AS load_ts, count(*) AS nb_rows,
       count(*) FILTER (WHERE epoch_us(load_ts) - epoch_us(meteo_timestamp)
                              > CAST(8 AS BIGINT) * 86400000000) AS nb_late,
       count(*) FILTER (WHERE meteo_timestamp > load_ts) AS nb_future,
       CAST(max(CASE WHEN meteo_timestamp <= load_ts
                THEN (epoch_us(load_ts) - epoch_us(meteo_timestamp))
                     // 3600000000 END) AS BIGINT) AS max_lag_hours
FROM r_typed GROUP BY 1""")
LOAD_BATCH_AUDIT_SQL = _with_clean("""
SELECT batch_id, source, load_ts, nb_raw, nb_rejected,
       nb_raw - nb_rejected AS nb_accepted
FROM (
  SELECT batch_id, 'readings' AS source, max(load_ts) AS load_ts,
         count(*) AS nb_raw, count(error_code) AS nb_rejected
  FROM r_checked GROUP BY 1
  UNION ALL
  SELECT batch_id, 'notices', max(load_ts), count(*), count(error_code)
  FROM n_checked GROUP BY 1
  UNION ALL
  SELECT batch_id, 'stations', max(load_ts), count(*), count(error_code)
  FROM s_checked GROUP BY 1)""")
NOTICE_CONFLICTS_SQL = _with_clean("""
SELECT station_code, notif_date, count(*) AS nb_rows,
       count(DISTINCT (precip_mm, lower(type_precip), lower(severity_index)))
         AS nb_distinct,
       arg_max(precip_mm, (load_ts, batch_id, source_file, file_pos))
         AS used_precip_mm,
       arg_max(severity_index, (load_ts, batch_id, source_file, file_pos))
         AS used_severity_index
FROM clean_notifications GROUP BY 1, 2 HAVING count(*) >= 2""")
STATION_MASTER_CONFLICTS_SQL = _with_clean("""
SELECT c.station_id, c.nb_rows, c.nb_variants,
       l.station_name AS used_station_name, l.city AS used_city,
       l.region AS used_region, l.altitude_m AS used_altitude_m,
       l.station_type AS used_station_type
FROM (SELECT station_id, count(*) AS nb_rows,
             count(DISTINCT (station_name, city, region, altitude_m,
                             station_type)) AS nb_variants
      FROM clean_stations GROUP BY 1 HAVING nb_variants >= 2) c
JOIN stations_latest l ON l.station_id = c.station_id""")
UNKNOWN_STATION_READINGS_SQL = _with_clean("""
SELECT station_id, count(*) AS nb_readings,
       min(meteo_timestamp) AS first_reading,
       max(meteo_timestamp) AS last_reading
FROM clean_readings
WHERE station_id NOT IN (SELECT station_id FROM clean_stations)
GROUP BY 1""")
STATIONS_WITHOUT_READINGS_SQL = _with_clean("""
SELECT station_id, station_name, city, region FROM stations_latest
WHERE station_id NOT IN (SELECT station_id FROM clean_readings)""")
