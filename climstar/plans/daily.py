"""Daily station weather and indicators.

The daily aggregate is computed from the clean readings of listed stations
and the notification attached to each station-day.  Within a station-day
every reading carries the same notification, so attaching it after the
aggregate gives the same rows as aggregating the enriched readings, with a
far smaller join: one row per station-day instead of one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.functions.indicators import (quality_grade, risk_score,
                                           water_stress)
from climstar.functions.severity import severity_rank
from climstar.operators.series import rolling_sum, with_dry_streak
from climstar.plans.enrich import (STATION_DAY, check_match, notice_keys,
                                   notices_to_attach, station_attributes)

M62, M122 = "decimal(6,2)", "decimal(12,2)"

WEATHER_COLUMNS = ["temperature_max", "temperature_min", "temperature_moy",
                   "humidite_moyenne", "wind_speed_max", "precipitations_jour"]
DAILY_WEATHER_COLUMNS = (["station_id", "day"] + WEATHER_COLUMNS
                         + ["severity_rank"])
INDICATOR_COLUMNS = ["jours_sans_pluie", "idhc_30j", "score_risque",
                     "niveau_stress_hydrique", "qualite_donnee"]


def readings_per_day(clean_readings: DataFrame, station_ids: DataFrame,
                     humidity_fill: float = 0.0) -> DataFrame:
    """Weather aggregates per listed station and day.

    Extremes and the mean temperature skip NULLs; a NULL humidity counts as
    ``humidity_fill`` in the mean.  Means are rounded half up to 2 decimals.
    """
    known = clean_readings.join(station_ids, "station_id", "left_semi")
    humidity = F.coalesce("humidity", F.lit(humidity_fill).cast(M62))
    return (known.groupBy("station_id",
                          F.to_date("meteo_timestamp").alias("day"))
            .agg(F.max("temperature").alias("temperature_max"),
                 F.min("temperature").alias("temperature_min"),
                 exact_mean(F.col("temperature")).alias("temperature_moy"),
                 exact_mean(humidity).alias("humidite_moyenne"),
                 F.max("wind_speed").alias("wind_speed_max"),
                 F.count(F.lit(1)).alias("nb_readings")))


def exact_mean(c: F.Column) -> F.Column:
    """Mean of non-null decimals rounded half up to 2 decimals.

    Divides the exact sum by the count rather than using ``avg``, whose
    intermediate 6-decimal result could round twice.
    """
    return F.round(F.try_divide(F.sum(c), F.count(c)), 2).cast(M62)


def daily_weather(clean_readings: DataFrame, clean_stations: DataFrame,
                  clean_notices: DataFrame, match: str = STATION_DAY
                  ) -> DataFrame:
    """One row per station-day with weather, rain and the worst severity.

    Besides the daily weather columns, the attached notification's date,
    type and severity label are kept for the dimension builders.
    ``station_day``: the day's notification rain counted once.  ``station``:
    the attached rain counted once per reading, as a load keyed on the
    station alone does.
    """
    check_match(match)
    stations = station_attributes(clean_stations)
    per_day = readings_per_day(clean_readings, stations.select("station_id"))
    notices = notices_to_attach(clean_notices, match)
    joined = per_day.join(notices, notice_keys(match), "left")
    rain = F.coalesce(F.col("precip_mm"), F.lit(0).cast(M62)).cast(M122)
    if match != STATION_DAY:
        rain = (rain * F.col("nb_readings")).cast(M122)
    return joined.select(
        "station_id", "day", "temperature_max", "temperature_min",
        "temperature_moy", "humidite_moyenne", "wind_speed_max",
        rain.alias("precipitations_jour"),
        severity_rank(F.col("severity_index")).alias("severity_rank"),
        "notif_date", "type_precip", "severity_index")


def with_indicators(daily: DataFrame, rain_window_days: int = 30,
                    carried_streak: str | None = None) -> DataFrame:
    """Add dry streak, 30-day rain, risk score, stress class and quality.

    ``carried_streak`` names a column holding the known streak of a
    station's first row when ``daily`` is a recent slice of its history
    (see :func:`climstar.operators.series.with_dry_streak`).
    """
    rain = F.coalesce(F.col("precipitations_jour"), F.lit(0))
    carried = F.col(carried_streak) if carried_streak else None
    out = with_dry_streak(daily, "station_id", "day", rain,
                          "jours_sans_pluie", carried)
    rain30 = rolling_sum("station_id", "day", rain, rain_window_days)
    out = out.withColumn(
        "idhc_30j",
        F.round(F.greatest(rain30, F.lit(0)), 2).cast(M122))
    return out.withColumns({
        "score_risque": risk_score(F.col("jours_sans_pluie"),
                                   F.col("temperature_max"),
                                   F.col("wind_speed_max"),
                                   F.col("humidite_moyenne"),
                                   F.col("idhc_30j")),
        "niveau_stress_hydrique": water_stress(F.col("jours_sans_pluie"),
                                               F.col("idhc_30j")),
        "qualite_donnee": quality_grade([F.col(c) for c in WEATHER_COLUMNS]),
    })
