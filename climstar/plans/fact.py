"""The daily climate fact: indicators with resolved dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climstar.functions.calendar import yyyymmdd
from climstar.functions.severity import (precip_type_key, severity_key,
                                         severity_label)

FACT_SCHEMA = T.StructType([
    T.StructField("id_releve", T.LongType()),
    T.StructField("id_temps", T.IntegerType()),
    T.StructField("id_station", T.IntegerType()),
    T.StructField("id_alerte", T.IntegerType()),
    T.StructField("temperature_max", T.DecimalType(6, 2)),
    T.StructField("temperature_min", T.DecimalType(6, 2)),
    T.StructField("temperature_moy", T.DecimalType(6, 2)),
    T.StructField("humidite_moyenne", T.DecimalType(6, 2)),
    T.StructField("wind_speed_max", T.DecimalType(6, 2)),
    T.StructField("precipitations_jour", T.DecimalType(12, 2)),
    T.StructField("radiation_solaire", T.DecimalType(6, 2)),
    T.StructField("idhc_30j", T.DecimalType(12, 2)),
    T.StructField("jours_sans_pluie", T.IntegerType()),
    T.StructField("score_risque", T.IntegerType()),
    T.StructField("niveau_stress_hydrique", T.StringType()),
    T.StructField("qualite_donnee", T.StringType()),
])
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
# The stored fact is partitioned as the daily table is: by month and by a bucket
# of stations.
FACT_PARTITION, FACT_BUCKET = "mois_partition", "station_bucket"
FACT_PARTITIONS = [FACT_PARTITION, FACT_BUCKET]
STORED_FACT_SCHEMA = T.StructType(
    FACT_SCHEMA.fields + [T.StructField(FACT_PARTITION, T.StringType()),
                          T.StructField(FACT_BUCKET, T.IntegerType())])
FACT_KEYS = ["id_temps", "id_station"]


def alert_for_label(dim_alerte: DataFrame) -> DataFrame:
    """The ``id_alerte`` used for each lower-cased severity label: that of its last
    precipitation type, so that it does not depend on when a pair was first seen.

    At most one row per distinct severity spelling, which cleaning limits to
    four labels ignoring case, so the lookup is safe to broadcast.
    """
    return (dim_alerte.groupBy(severity_key(F.col("severity_index"))
                              .alias("_label"))
            .agg(F.max_by("id_alerte", precip_type_key(F.col("type_precip")))
                 .alias("id_alerte")))


def build_fact(daily: DataFrame, dim_temps: DataFrame, dim_station: DataFrame,
               dim_alerte: DataFrame) -> DataFrame:
    """Fact rows for every station-day of ``daily`` (with indicators).

    Calendar and station keys are inner lookups; the alert key is the
    highest alert of the day's severity label, NULL when none matches.
    The calendar has one row per observed date and the alert lookup at most
    four rows, so both are broadcast; the station dimension is left to the
    planner.
    """
    temps = dim_temps.select(F.col("date_complete").alias("day"), "id_temps")
    stations = dim_station.select(F.col("code_station").alias("station_id"),
                                  "id_station")
    label = severity_key(severity_label(F.col("severity_rank")))
    keyed = (daily.join(F.broadcast(temps), "day")
             .join(stations, "station_id")
             .withColumn("_label", label)
             .join(F.broadcast(alert_for_label(dim_alerte)), "_label", "left"))
    out = keyed.select(
        (F.col("id_station").cast("long") * 100000000
         + yyyymmdd(F.col("day"))).alias("id_releve"),
        "id_temps", "id_station", "id_alerte",
        "temperature_max", "temperature_min", "temperature_moy",
        "humidite_moyenne", "wind_speed_max", "precipitations_jour",
        F.lit(0).cast("decimal(6,2)").alias("radiation_solaire"),
        "idhc_30j", "jours_sans_pluie", "score_risque",
        "niveau_stress_hydrique", "qualite_donnee",
        *FACT_PARTITIONS)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in STORED_FACT_SCHEMA.fields])
