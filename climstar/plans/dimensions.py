"""The three dimensions of the star: calendar, station and alert.

Each builder returns the whole dimension with current attributes; keys are
given by :func:`climstar.operators.keys.assign_keys`, so that members that
already have a key keep it and new ones are numbered after them in
natural-key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climstar.functions.calendar import calendar_columns
from climstar.functions.severity import (precip_type_key, rank_colour,
                                         severity_key, severity_rank)
from climstar.operators.keys import assign_keys

DIM_TEMPS_SCHEMA = T.StructType([
    T.StructField("id_temps", T.IntegerType()),
    T.StructField("date_complete", T.DateType()),
    T.StructField("annee", T.IntegerType()),
    T.StructField("mois", T.IntegerType()),
    T.StructField("jour", T.IntegerType()),
    T.StructField("trimestre", T.IntegerType()),
    T.StructField("semaine_annee", T.IntegerType()),
    T.StructField("jour_semaine", T.StringType()),
    T.StructField("est_weekend", T.BooleanType()),
    T.StructField("saison", T.StringType()),
])
DIM_STATION_SCHEMA = T.StructType([
    T.StructField("id_station", T.IntegerType()),
    T.StructField("code_station", T.IntegerType()),
    T.StructField("nom_station", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("zone_geo", T.StringType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("capteur_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("date_installation", T.DateType()),
    T.StructField("actif", T.BooleanType()),
])
DIM_ALERTE_SCHEMA = T.StructType([
    T.StructField("id_alerte", T.IntegerType()),
    T.StructField("type_precip", T.StringType()),
    T.StructField("severity_index", T.StringType()),
    T.StructField("niveau_urgence", T.IntegerType()),
    T.StructField("code_couleur", T.StringType()),
    T.StructField("description", T.StringType()),
])


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


# ---------------------------------------------------------------- calendar


def observed_dates(daily: DataFrame) -> DataFrame:
    """Reading dates together with the dates of attached notifications."""
    both = F.array("day", "notif_date")
    return (daily.select(F.explode(both).alias("date_complete"))
            .where(F.col("date_complete").isNotNull()).distinct())


def dim_temps_members(daily: DataFrame) -> DataFrame:
    d = F.col("date_complete")
    return observed_dates(daily).select("date_complete", *calendar_columns(d))


def build_dim_temps(daily: DataFrame, existing: DataFrame | None = None,
                    last_key: int = 0) -> DataFrame:
    keyed = assign_keys(dim_temps_members(daily), existing, ["date_complete"],
                        "id_temps", last_key)
    return _conform(keyed, DIM_TEMPS_SCHEMA)


# ----------------------------------------------------------------- station


def dim_station_members(station_attrs: DataFrame, daily: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """Stations with at least one reading, with optional coordinates.

    ``actif`` defaults to true only for a station with no location row.
    """
    reporting = daily.select("station_id").distinct()
    stations = station_attrs.join(reporting, "station_id", "left_semi")
    loc = locations.select(
        F.col("code_station").cast("int").alias("station_id"),
        "latitude", "longitude", "date_installation", "actif",
        F.lit(True).alias("_has_loc"))
    return (stations.join(loc, "station_id", "left")
            .select(F.col("station_id").alias("code_station"),
                    F.col("station_name").alias("nom_station"),
                    F.col("city").alias("ville"),
                    F.col("region").alias("zone_geo"),
                    F.col("altitude_m").alias("altitude"),
                    F.col("station_type").alias("capteur_type"),
                    "latitude", "longitude", "date_installation",
                    F.when(F.col("_has_loc").isNull(), F.lit(True))
                    .otherwise(F.col("actif")).alias("actif")))


def build_dim_station(station_attrs: DataFrame, daily: DataFrame,
                      locations: DataFrame, existing: DataFrame | None = None,
                      last_key: int = 0) -> DataFrame:
    keyed = assign_keys(dim_station_members(station_attrs, daily, locations),
                        existing, ["code_station"], "id_station", last_key)
    return _conform(keyed, DIM_STATION_SCHEMA)


# ------------------------------------------------------------------- alert


def dim_alerte_members(daily: DataFrame) -> DataFrame:
    """Observed (type, severity) pairs, one per pair ignoring case.

    The kept spelling of each is the smallest in binary order in the group.
    """
    pairs = daily.where(F.col("type_precip").isNotNull()
                        & F.col("severity_index").isNotNull())
    grouped = (pairs.groupBy(precip_type_key(F.col("type_precip")).alias("_t"),
                             severity_key(F.col("severity_index")).alias("_s"))
               .agg(F.min("type_precip").alias("type_precip"),
                    F.min("severity_index").alias("severity_index")))
    rank = severity_rank(F.col("severity_index"))
    return grouped.select(
        "_t", "_s", "type_precip", "severity_index",
        rank.alias("niveau_urgence"),
        rank_colour(rank).alias("code_couleur"),
        F.concat_ws(" ", "type_precip", "severity_index").alias("description"))


def build_dim_alerte(daily: DataFrame, existing: DataFrame | None = None,
                     last_key: int = 0) -> DataFrame:
    members = dim_alerte_members(daily)
    if existing is not None:
        existing = existing.select(
            "id_alerte", precip_type_key(F.col("type_precip")).alias("_t"),
            severity_key(F.col("severity_index")).alias("_s"))
    keyed = assign_keys(members, existing, ["_t", "_s"], "id_alerte", last_key)
    return _conform(keyed, DIM_ALERTE_SCHEMA)
