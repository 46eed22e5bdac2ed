"""What neighbouring stations tell together: drought events, and days that one missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.operators.components import connected_components
from climstar.operators.nearby import (cubes_within, great_circle_km, pairs_within,
                                       with_cube)
from climstar.plans.enrich import station_attributes
from climstar.plans.pipeline_sql import with_star
from climstar.plans.warehouse import DAILY, clean_stations, daily_table, ensure_warehouse
from climstar.sources.interim import stored
from climstar.sources.tables import LOCATIONS, read_table

SEVERE_DRY_DAYS = 20
REGION_KM = 100.0
NEIGHBOURS = 5
LAPSE_C_PER_M = 0.0065


def places_of(locations: DataFrame) -> DataFrame:
    return locations.select(F.col("code_station").cast("int").alias("station_id"),
                            "latitude", "longitude")


def _stretches(daily_indicators: DataFrame, dry_days: int) -> DataFrame:
    """Severe drought of a station on consecutive calendar days, one row each.

    The dry streak grows by one per observed day, so streak less day number stays the
    same until a day is missing or rain falls, and never comes back afterwards.
    """
    streak, day = F.col("jours_sans_pluie"), F.unix_date("day")
    return (daily_indicators.where(streak > dry_days)
            .groupBy("station_id", (streak - day).alias("_offset"))
            .agg(F.min("day").alias("start"), F.max("day").alias("end"),
                 F.min(streak).alias("streak_from"), F.max(streak).alias("streak_to"))
            .select(F.struct("start", "station_id").alias("stretch"), "station_id",
                    "start", "end", "streak_from", "streak_to"))


def _resumed(stretches: DataFrame) -> DataFrame:
    """Links between stretches of one station with only missing days between them."""
    w = Window.partitionBy("station_id").orderBy("start")
    return (stretches.select(F.col("stretch").alias("u"), F.lag("stretch").over(w).alias("v"),
                             (F.lag("streak_to").over(w) + 1 == F.col("streak_from"))
                             .alias("_goes_on"))
            .where("_goes_on").select("u", "v"))


def _touch(end: str, start: str, other_end: str, other_start: str) -> F.Column:
    """Whether two spans of days overlap or follow each other."""
    return ((F.col(other_start) <= F.date_add(end, 1))
            & (F.col(start) <= F.date_add(other_end, 1)))


def _local_droughts(stretches: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Stretches of stations with a valid position and the local drought they are in.

    Stations of one cube of space are all near each other, so their stretches belong
    together as long as no day is free of drought. ``local`` is the first such stretch.
    """
    placed = stretches.join(with_cube(places, km), "station_id")
    # One row per cube and first day, however many stations the cube holds.
    starts = placed.groupBy("cube", "start").agg(F.max("end").alias("_end"),
                                                 F.min("stretch").alias("_first"))
    w = Window.partitionBy("cube").orderBy("start")
    past = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > F.date_add(past, 1), F.lit(True))
    local = F.last("_begun", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    known = (starts.withColumn("_begun", F.when(begins, F.col("_first")))
             .select("cube", "start", local.alias("local")))
    return placed.join(known, ["cube", "start"])


def _neighbouring(local: DataFrame, km: float) -> DataFrame:
    """Pairs of local droughts (u, v) at the same time in cubes that may be near."""
    spans = local.groupBy("cube", "local").agg(F.min("start").alias("start"),
                                               F.max("end").alias("end"))
    others = spans.toDF("near_cube", "v", "_start", "_end")
    return (cubes_within(spans, km).join(spans, "cube").join(others, "near_cube")
            .where(_touch("end", "start", "_end", "_start"))
            .select(F.col("local").alias("u"), "v", "all_near"))


def _found_near(pairs: DataFrame, local: DataFrame, km: float) -> DataFrame:
    """Those of the pairs of local droughts that hold two stretches of nearby stations."""
    own = local.select(F.col("local").alias("u"), "start", "end", "latitude", "longitude")
    others = local.select(F.col("local").alias("v"), F.col("start").alias("_start"),
                          F.col("end").alias("_end"), F.col("latitude").alias("_lat"),
                          F.col("longitude").alias("_lon"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"),
                               F.col("_lat"), F.col("_lon"))
    return (pairs.join(own, "u").join(others, "v")
            .where(_touch("end", "start", "_end", "_start") & (distance <= km))
            .select("u", "v", "root_u", "root_v").distinct())


def _events(stretches: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """(node, root): stretches and the first stretch of their event.

    Stations are only compared one by one where whole cubes don't tell, and only between
    droughts that nothing else has joined yet. So the links grow with the stretches,
    not with the pairs of stations.
    """
    local = stored(_local_droughts(stretches, places, km), "local-droughts")
    pairs = stored(_neighbouring(local, km), "neighbouring-droughts")
    links = (_resumed(stretches)
             .union(local.select(F.col("stretch").alias("u"), F.col("local").alias("v")))
             .union(pairs.where("all_near").select("u", "v")))
    joined = connected_components(links)
    open_pairs = pairs.where("NOT all_near").select("u", "v")
    for end in ("u", "v"):
        open_pairs = (open_pairs.join(joined.toDF(end, f"root_{end}"), end, "left")
                      .withColumn(f"root_{end}", F.coalesce(f"root_{end}", end)))
    late = connected_components(
        _found_near(open_pairs.where("root_u <> root_v"), local, km)
        .select(F.col("root_u").alias("u"), F.col("root_v").alias("v")))
    return (stretches.select(F.col("stretch").alias("node"))
            .join(joined.withColumnRenamed("root", "_root"), "node", "left")
            .withColumn("_root", F.coalesce("_root", "node"))
            .join(late.toDF("_root", "_late"), "_root", "left")
            .select("node", F.coalesce("_late", "_root").alias("root")))


def drought_events(daily_indicators: DataFrame, locations: DataFrame,
                   dry_days: int = SEVERE_DRY_DAYS, km: float = REGION_KM) -> DataFrame:
    """Severe droughts joined over neighbouring stations and days, one row per event.

    A station is in severe drought after more than ``dry_days`` observed days without
    rain. Droughts of stations at most ``km`` apart belong to one event if their days
    overlap or follow each other, directly or through further stations. A station
    without a valid position has events of its own.
    """
    stretches = stored(_stretches(daily_indicators, dry_days), "drought-stretches")
    events = _events(stretches, places_of(locations), km)
    member = (stretches.join(events, F.col("stretch") == F.col("node"))
              .select(F.col("root").alias("event"), "station_id", "start", "end"))
    extent = (member.groupBy("event", "station_id")
              .agg(F.max("end").alias("end"),
                   F.sum(F.datediff("end", "start") + 1).alias("days"))
              .groupBy("event")
              .agg(F.max("end").alias("last_day"), F.count(F.lit(1)).alias("nb_stations"),
                   F.sum("days").alias("nb_station_days")))
    busiest = (member.select("event", F.explode(F.sequence("start", "end")).alias("day"))
               .groupBy("event", "day").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("event").agg(F.max("n").alias("max_stations")))
    # The root of an event is its smallest stretch: first day, then station.
    return extent.join(busiest, "event").select(
        F.col("event.start").alias("first_day"), F.col("event.station_id").alias("first_station"),
        "last_day", "nb_stations", "nb_station_days", "max_stations")


def missing_days(daily_weather: DataFrame) -> DataFrame:
    """Days between a station's first and last without a mean temperature."""
    span = daily_weather.groupBy("station_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"))
    measured = daily_weather.where("temperature_moy IS NOT NULL").select("station_id", "day")
    return (span.select("station_id", F.explode(F.sequence("first", "last")).alias("day"))
            .join(measured, ["station_id", "day"], "left_anti"))


def fill_missing_days(daily_weather: DataFrame, stations: DataFrame, locations: DataFrame,
                      km: float = REGION_KM, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Temperatures of missing days, estimated from the nearest stations that have them.

    Neighbours' values are brought to the station's altitude first. Only stations with a
    valid position and an altitude (``stations``: station_id, altitude_m) can estimate or
    be estimated; a day without any neighbour keeps NULL temperatures.
    """
    placed = places_of(locations).join(stations.where("altitude_m IS NOT NULL")
                                       .select("station_id", "altitude_m"), "station_id")
    heights = placed.select("station_id", "altitude_m")
    near = (pairs_within(placed, "station_id", km).join(heights, "station_id")
            .join(heights.toDF("near", "_near_m"), "near")
            .select("station_id", "near", "km",
                    ((F.col("_near_m") - F.col("altitude_m")) * LAPSE_C_PER_M).alias("lift")))
    values = ["temperature_max", "temperature_min", "temperature_moy"]
    gaps = missing_days(daily_weather)
    known = daily_weather.where("temperature_moy IS NOT NULL").select(
        F.col("station_id").alias("near"), "day", *values)
    nearest = Window.partitionBy("station_id", "day").orderBy("km", "near")
    estimates = (gaps.join(near, "station_id").join(known, ["near", "day"])
                 .withColumn("_place", F.row_number().over(nearest))
                 .where(F.col("_place") <= neighbours)
                 .groupBy("station_id", "day")
                 .agg(F.count(F.lit(1)).alias("_n"),
                      *[F.avg(F.col(v).cast("double") + F.col("lift")).alias(v)
                        for v in values]))
    return gaps.join(estimates, ["station_id", "day"], "left").select(
        "station_id", "day", F.coalesce("_n", F.lit(0)).cast("int").alias("nb_neighbours"),
        *values)


# ------------------------------------------------------------ entry points


def drought_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return drought_events(daily_table(spark, source_dir),
                          read_table(spark, source_dir, LOCATIONS))


def fill_missing_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = ensure_warehouse(spark, source_dir)
    return fill_missing_days(wh.read(DAILY), station_attributes(clean_stations(wh)),
                             read_table(spark, source_dir, LOCATIONS))


# ------------------------------------------------------- SQL statements

FILL_MISSING_DAYS_SQL = with_star("""
SELECT g.station_id, g.day, CAST(count(n.near) AS INTEGER) AS nb_neighbours,
       avg(n.hi) AS temperature_max, avg(n.lo) AS temperature_min, avg(n.mid) AS temperature_moy
FROM (
  SELECT s.station_id, s.day
  FROM (SELECT station_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))
                                AS DATE) AS day
        FROM daily_weather GROUP BY station_id) s
  LEFT JOIN daily_weather w USING (station_id, day)
  WHERE w.temperature_moy IS NULL) g
LEFT JOIN (
  SELECT a.station_id, b.station_id AS near, w.day,
         w.temperature_max + 0.0065 * (b.altitude_m - a.altitude_m) AS hi,
         w.temperature_min + 0.0065 * (b.altitude_m - a.altitude_m) AS lo,
         w.temperature_moy + 0.0065 * (b.altitude_m - a.altitude_m) AS mid,
         2 * 6371 * asin(sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
  FROM placed a
  JOIN placed b ON a.station_id <> b.station_id
  JOIN daily_weather w ON w.station_id = b.station_id AND w.temperature_moy IS NOT NULL
  LEFT JOIN daily_weather o ON o.station_id = a.station_id AND o.day = w.day
  WHERE o.temperature_moy IS NULL AND km <= 100
  QUALIFY row_number() OVER (PARTITION BY a.station_id, w.day ORDER BY km, near) <= 5) n
  ON n.station_id = g.station_id AND n.day = g.day
GROUP BY 1, 2""", extra_ctes="""
placed AS (
  SELECT DISTINCT e.station_id, e.altitude_m, l.latitude, l.longitude
  FROM enriched e JOIN station_locations l ON l.code_station = e.station_id
  WHERE e.altitude_m IS NOT NULL AND l.latitude BETWEEN -90 AND 90
    AND l.longitude BETWEEN -180 AND 180)""")
