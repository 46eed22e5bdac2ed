"""Station and zone analytics over the enriched readings and daily table.

Current conditions, hourly and daily zone profiles, monthly rain ranking,
stress-class transitions, dry spells, and approximate quantiles and
distinct counts for large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.functions.calendar import month_start, season
from climstar.operators.series import previous, runs
from climstar.plans.dashboards import mean
from climstar.plans.enrich import station_attributes
from climstar.plans.pipeline_sql import with_star
from climstar.plans import warehouse
from climstar.plans.warehouse import DAILY, enriched, ensure_warehouse

MIN_SPELL_DAYS = 7
QUANTILES = [0.1, 0.5, 0.9]
# percentile_approx accuracy: rank error at most nb / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def latest_conditions(enriched: DataFrame) -> DataFrame:
    """Each station's most recent reading with its station attributes."""
    cols = ["temperature", "humidity", "wind_speed", "station_name", "city",
            "region", "severity_index"]
    latest = F.max_by(F.struct("meteo_timestamp", *cols), "meteo_timestamp")
    return (enriched.groupBy("station_id").agg(latest.alias("_l"))
            .select("station_id", "_l.*"))


def hourly_temperature_profile(enriched: DataFrame) -> DataFrame:
    ts = F.col("meteo_timestamp")
    return (enriched.groupBy("region", season(ts).alias("saison"),
                             F.hour(ts).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("nb_readings"),
                 mean("temperature").alias("avg_temperature"),
                 mean("humidity").alias("avg_humidity")))


def with_region(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily rows with the region of the station's attributes."""
    return daily.join(stations.select("station_id", "region"), "station_id",
                      "left")


def zone_daily_weather(daily_region: DataFrame) -> DataFrame:
    return daily_region.groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("nb_stations"),
        F.max("temperature_max").alias("max_temperature"),
        F.min("temperature_min").alias("min_temperature"),
        mean("score_risque").alias("avg_score_risque"),
        F.sum("precipitations_jour").cast("decimal(22,2)")
        .alias("total_precipitations"),
        F.count_if(F.col("niveau_stress_hydrique") == "Critique")
        .alias("nb_critique"))


def monthly_rain_rank(daily_region: DataFrame) -> DataFrame:
    """Monthly rain per station, ranked within its zone, wettest first."""
    per = daily_region.groupBy("station_id",
                               month_start(F.col("day")).alias("month_start"),
                               "region").agg(
        F.sum("precipitations_jour").cast("decimal(22,2)")
        .alias("total_precipitations"),
        F.count(F.lit(1)).alias("nb_days"))
    w = Window.partitionBy("region", "month_start").orderBy(
        F.desc("total_precipitations"))
    return per.withColumn("rain_rank", F.rank().over(w).cast("int"))


def stress_transitions(daily_region: DataFrame) -> DataFrame:
    """Counts of day-to-day class changes, consecutive observed days."""
    cls = F.col("niveau_stress_hydrique")
    pairs = daily_region.select(
        "region", previous("station_id", "day", cls).alias("from_class"),
        cls.alias("to_class"))
    return (pairs.where(F.col("from_class").isNotNull()
                        & (F.col("from_class") != F.col("to_class")))
            .groupBy("region", "from_class", "to_class")
            .agg(F.count(F.lit(1)).alias("nb")))


def dry_spells(daily: DataFrame, min_days: int = MIN_SPELL_DAYS) -> DataFrame:
    """Maximal runs of observed rainless days of at least ``min_days``."""
    spells = runs(daily, "station_id", "day", F.col("jours_sans_pluie") > 0)
    return spells.where(F.col("nb_days") >= min_days)


def approx_temperature_quantiles(enriched: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY
                                 ) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per zone and
    month, from a mergeable quantile sketch (no group is sorted whole)."""
    q = F.percentile_approx(F.col("temperature").cast("double"), QUANTILES,
                            accuracy)
    return (enriched.where(F.col("temperature").isNotNull())
            .groupBy("region",
                     month_start(F.to_date("meteo_timestamp"))
                     .alias("month_start"))
            .agg(F.count(F.lit(1)).alias("nb"), q.alias("_q"))
            .select("region", "month_start", "nb",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def approx_stations_reporting(enriched: DataFrame, rsd: float = DISTINCT_RSD
                              ) -> DataFrame:
    """Readings and approximate distinct reporting stations per zone-day."""
    return (enriched.groupBy("region", F.to_date("meteo_timestamp")
                             .alias("day"))
            .agg(F.count(F.lit(1)).alias("nb_readings"),
                 F.approx_count_distinct("station_id", rsd)
                 .alias("approx_stations")))


# ------------------------------------------------------------ entry points


def _enriched(spark, source_dir):
    return enriched(ensure_warehouse(spark, source_dir))


def _daily_region(spark, source_dir):
    wh = ensure_warehouse(spark, source_dir)
    stations = station_attributes(warehouse.clean_stations(wh))
    return with_region(wh.read(DAILY), stations)


def latest_conditions_job(spark: SparkSession, source_dir: str):
    return latest_conditions(_enriched(spark, source_dir))


def hourly_temperature_profile_job(spark: SparkSession, source_dir: str):
    return hourly_temperature_profile(_enriched(spark, source_dir))


def zone_daily_weather_job(spark: SparkSession, source_dir: str):
    return zone_daily_weather(_daily_region(spark, source_dir))


def monthly_rain_rank_job(spark: SparkSession, source_dir: str):
    return monthly_rain_rank(_daily_region(spark, source_dir))


def stress_transitions_job(spark: SparkSession, source_dir: str):
    return stress_transitions(_daily_region(spark, source_dir))


def dry_spells_job(spark: SparkSession, source_dir: str,
                   min_days: int = MIN_SPELL_DAYS):
    return dry_spells(ensure_warehouse(spark, source_dir).read(DAILY),
                      min_days)


def approx_temperature_quantiles_job(spark: SparkSession, source_dir: str):
    return approx_temperature_quantiles(_enriched(spark, source_dir))


def approx_stations_reporting_job(spark: SparkSession, source_dir: str):
    return approx_stations_reporting(_enriched(spark, source_dir))


# ------------------------------------------------------- SQL statements

LATEST_CONDITIONS_SQL = with_star("""
SELECT station_id, meteo_timestamp, temperature, humidity, wind_speed,
       station_name, city, region, severity_index
FROM enriched
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY meteo_timestamp DESC) = 1""")
HOURLY_TEMPERATURE_PROFILE_SQL = with_star("""
SELECT region,
       CASE WHEN month(meteo_timestamp) IN (12, 1, 2) THEN 'Hiver'
            WHEN month(meteo_timestamp) IN (3, 4, 5) THEN 'Printemps'
            WHEN month(meteo_timestamp) IN (6, 7, 8) THEN 'Eté'
            ELSE 'Automne' END AS saison,
       CAST(hour(meteo_timestamp) AS INTEGER) AS hour_of_day,
       count(*) AS nb_readings,
       CAST(avg(temperature) AS DOUBLE) AS avg_temperature,
       CAST(avg(humidity) AS DOUBLE) AS avg_humidity
FROM enriched GROUP BY 1, 2, 3""")
_DAILY_REGION = """daily_region AS (
  SELECT d.*, s.region FROM daily_indicators d
  LEFT JOIN stations_latest s ON s.station_id = d.station_id
)"""
ZONE_DAILY_WEATHER_SQL = with_star("""
SELECT region, day, count(*) AS nb_stations,
       max(temperature_max) AS max_temperature,
       min(temperature_min) AS min_temperature,
       CAST(avg(score_risque) AS DOUBLE) AS avg_score_risque,
       CAST(sum(precipitations_jour) AS DECIMAL(22,2)) AS total_precipitations,
       count(*) FILTER (WHERE niveau_stress_hydrique = 'Critique') AS nb_critique
FROM daily_region GROUP BY 1, 2""", extra_ctes=_DAILY_REGION)
MONTHLY_RAIN_RANK_SQL = with_star("""
SELECT station_id, month_start, region, total_precipitations, nb_days,
       CAST(rank() OVER (PARTITION BY region, month_start
                         ORDER BY total_precipitations DESC) AS INTEGER)
         AS rain_rank
FROM (SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
             region,
             CAST(sum(precipitations_jour) AS DECIMAL(22,2))
               AS total_precipitations,
             count(*) AS nb_days
      FROM daily_region GROUP BY 1, 2, 3)""", extra_ctes=_DAILY_REGION)
STRESS_TRANSITIONS_SQL = with_star("""
SELECT region, from_class, to_class, count(*) AS nb
FROM (SELECT region,
             lag(niveau_stress_hydrique) OVER (PARTITION BY station_id
                                               ORDER BY day) AS from_class,
             niveau_stress_hydrique AS to_class
      FROM daily_region)
WHERE from_class IS NOT NULL AND from_class <> to_class
GROUP BY 1, 2, 3""", extra_ctes=_DAILY_REGION)
DRY_SPELLS_SQL = with_star("""
SELECT station_id, min(day) AS start_day, max(day) AS end_day,
       CAST(count(*) AS INTEGER) AS nb_days,
       max(day) = max(last_day) AS ongoing
FROM (SELECT station_id, day, jours_sans_pluie,
             sum(CASE WHEN jours_sans_pluie > 0 THEN 0 ELSE 1 END) OVER (
               PARTITION BY station_id ORDER BY day
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id,
             max(day) OVER (PARTITION BY station_id) AS last_day
      FROM daily_indicators)
WHERE jours_sans_pluie > 0
GROUP BY station_id, run_id HAVING count(*) >= 7""")
