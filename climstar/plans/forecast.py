"""Water-stress forecast for the next days of each station.

The stress class is a function of the dry streak and the 30-day rain, so a
forecast of the rain is enough.  Rain occurrence is modelled per station
and calendar month as a two-state (wet/dry) Markov chain fitted on
consecutive observed days of the daily table, with add-one smoothing and
the station's all-month rates where a month has no transitions; a wet day
brings the station-month's mean wet-day rain.

From an origin day the forecast follows the most likely path of the chain
(the likelier next state at each step) for ``horizon`` days, carrying the
streak and adding the path's rain to the rain already known in each
forecast day's 30-day window.  It also gives the probability that no rain
falls until that day and the class the station would reach in that dry
case, the one drought follow-up watches.

Everything runs as Spark expressions: the known rain of the last 29 days
comes from a range window over each station's days, and the step-by-step
recurrence is an ``aggregate`` over ``sequence(1, horizon)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.functions.indicators import STRESS_CLASSES, STRESS_DEFAULT
from climstar.operators.series import station_window

HORIZON = 7
RAIN_WINDOW_DAYS = 30
# One forecast step: horizon, wet or not, streak, path rain so far,
# probability of no rain so far, rain already known in the window.
STEP_TYPE = ("ARRAY<STRUCT<h: INT, wet: BOOLEAN, streak: INT, rain: DOUBLE, "
             "p_dry: DOUBLE, known: DOUBLE>>")


def _rain(c: str = "precipitations_jour") -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def transition_rates(days: DataFrame, until=None) -> DataFrame:
    """Per station: a map month -> (p_dd, p_ww, wet_mean) and the all-month
    rates, from pairs of consecutive calendar days both observed.

    ``until`` (a date) fits on days before it only.
    """
    if until is not None:
        days = days.where(F.col("day") < F.lit(until))
    w = station_window("station_id", "day")
    pairs = days.select(
        "station_id", "day", (_rain() > 0).alias("wet"),
        F.lead("day").over(w).alias("_next_day"),
        (F.lead(_rain()).over(w) > 0).alias("_next_wet"),
        F.lead(_rain()).over(w).alias("_next_rain"))
    pairs = pairs.where(F.col("_next_day") == F.date_add("day", 1))

    def rates(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            ((F.count_if(~F.col("wet") & ~F.col("_next_wet")) + 1)
             / (F.count_if(~F.col("wet")) + 2)).alias("p_dd"),
            ((F.count_if(F.col("wet") & F.col("_next_wet")) + 1)
             / (F.count_if(F.col("wet")) + 2)).alias("p_ww"),
            F.coalesce(F.avg(F.when(F.col("_next_wet"), F.col("_next_rain"))),
                       F.lit(0.0)).alias("wet_mean"))

    by_month = rates(pairs.withColumn("month", F.month("_next_day")),
                     ["station_id", "month"])
    monthly = by_month.groupBy("station_id").agg(F.map_from_entries(
        F.collect_list(F.struct("month", F.struct("p_dd", "p_ww",
                                                   "wet_mean")))
    ).alias("monthly"))
    overall = rates(pairs, ["station_id"]).select(
        "station_id", F.struct("p_dd", "p_ww", "wet_mean").alias("overall"))
    return overall.join(monthly, "station_id", "left")


def with_known_rain(days: DataFrame) -> DataFrame:
    """Add ``known``: (day, rain) of the station's observed days in the 29
    days before and including each day (a range window, at most 29 rows)."""
    w = station_window("station_id", "day").rangeBetween(
        -(RAIN_WINDOW_DAYS - 2), 0)
    return days.withColumn(
        "known", F.collect_list(F.struct(F.col("day").alias("d"),
                                         _rain().alias("r"))).over(w))


def _stress_sql(streak: str, rain: str) -> str:
    parts = " ".join(f"WHEN {streak} >= {d} OR {rain} < {r} THEN '{label}'"
                     for label, d, r in STRESS_CLASSES)
    return f"CASE {parts} ELSE '{STRESS_DEFAULT}' END"


def forecast_from(origins: DataFrame, rates: DataFrame,
                  horizon: int = HORIZON) -> DataFrame:
    """Forecast rows (one per origin and horizon day) from origins that
    carry ``station_id, day, precipitations_jour, jours_sans_pluie`` and
    ``known`` (see :func:`with_known_rain`)."""
    params = "coalesce(monthly[month(date_add(day, h))], overall)"
    start = ("named_struct('h', 0, 'wet', wet0, 'streak', streak0, "
             "'rain', 0D, 'p_dry', 1D, 'known', 0D)")
    prev = f"IF(size(path) = 0, {start}, element_at(path, -1))"
    p_wet = f"IF({prev}.wet, {params}.p_ww, 1 - {params}.p_dd)"
    wet = f"({p_wet} > 0.5)"
    p_dry = f"IF(h = 1 AND wet0, 1 - {params}.p_ww, {params}.p_dd)"
    first_in_window = f"date_add(day, h - {RAIN_WINDOW_DAYS})"
    known = (f"aggregate(filter(known, k -> k.d > {first_in_window}), 0D, "
             "(s, k) -> s + k.r)")
    step = f"""
      aggregate(sequence(1, {horizon}), CAST(array() AS {STEP_TYPE}),
        (path, h) -> concat(path, array(named_struct(
          'h', h,
          'wet', {wet},
          'streak', IF({wet}, 0, {prev}.streak + 1),
          'rain', {prev}.rain + IF({wet}, {params}.wet_mean, 0D),
          'p_dry', {prev}.p_dry * {p_dry},
          'known', {known}))))
    """
    start = (origins.join(rates, "station_id")
             .withColumn("wet0", _rain() > 0)
             .withColumn("streak0", F.col("jours_sans_pluie")))
    steps = start.select("station_id", F.col("day").alias("origin_day"),
                         "streak0",
                         F.explode(F.expr(step)).alias("s"))
    idhc = F.round(F.col("s.known") + F.col("s.rain"), 2)
    return steps.select(
        "station_id", "origin_day", F.col("s.h").alias("horizon"),
        F.date_add("origin_day", F.col("s.h")).alias("forecast_day"),
        F.round("s.p_dry", 4).alias("p_no_rain"),
        F.col("s.streak").cast("int").alias("predicted_dry_streak"),
        idhc.alias("predicted_idhc_30j"),
        F.expr(_stress_sql("s.streak", "round(s.known + s.rain, 2)"))
        .alias("predicted_stress"),
        F.expr(_stress_sql("streak0 + s.h", "round(s.known, 2)"))
        .alias("stress_if_dry"))


def forecast_stress(days: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast of each station from its last observed day."""
    rates = transition_rates(days)
    last = Window.partitionBy("station_id")
    origins = (with_known_rain(days)
               .withColumn("_last", F.max("day").over(last))
               .where(F.col("day") == F.col("_last")).drop("_last"))
    return forecast_from(origins, rates, horizon)


def forecast_daily_stress_job(spark: SparkSession, source_dir: str,
                              horizon: int = HORIZON) -> DataFrame:
    """The next ``horizon`` days' stress of every station."""
    from climstar.plans.warehouse import daily_table
    return forecast_stress(daily_table(spark, source_dir), horizon)
