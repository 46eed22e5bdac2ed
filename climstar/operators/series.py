"""Per-station daily series: streaks, rolling sums, runs and transitions.

Every function works on a daily table (one row per station and day) with a
window partitioned by the station and ordered by the day number.  All of
them share the same window specification, so Spark sorts once per station
partition.  Daily tables hold at most one row per station-day, so a
station's partition stays small whatever the volume of readings behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(day: str) -> Column:
    return F.unix_date(F.col(day))


def station_window(key: str, day: str):
    return Window.partitionBy(key).orderBy(day_number(day))


def with_dry_streak(df: DataFrame, key: str, day: str, rain: Column,
                    out: str, carried: Column | None = None) -> DataFrame:
    """Add ``out``: consecutive observed days with ``rain <= 0`` up to the
    day, 0 on a wet day.

    Missing days neither add to nor reset the streak: the streak is the
    day's row number minus the row number of the station's last wet day.

    ``carried`` resumes a series from a known state: on each station's
    first row it holds that row's already-known streak (NULL when the
    series starts there), so a slice of a station's history can be
    recomputed without reading the days before it.
    """
    w = station_window(key, day)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = df.withColumn("_rn", F.row_number().over(w))
    last_wet = F.max(F.when(rain > 0, F.col("_rn"))).over(running)
    start = F.lit(0)
    if carried is not None:
        # A first row with a known streak s stands for s dry rows ending
        # there: the last wet row sits at position 1 - s.
        first_known = F.first(carried).over(running)
        start = F.coalesce(1 - first_known, F.lit(0))
    streak = (F.col("_rn") - F.coalesce(last_wet, start)).cast("int")
    return numbered.withColumn(out, streak).drop("_rn")


def rolling_sum(key: str, day: str, value: Column, days: int = 30) -> Column:
    """Sum of ``value`` over the calendar days ``d-(days-1)..d`` observed."""
    w = station_window(key, day).rangeBetween(-(days - 1), 0)
    return F.sum(value).over(w)


def previous(key: str, day: str, col: Column) -> Column:
    """The value on the station's previous observed day."""
    return F.lag(col).over(station_window(key, day))


def last_day(key: str, day: str) -> Column:
    """The station's last observed day, on every row."""
    return F.max(F.col(day)).over(Window.partitionBy(key))


def runs(df: DataFrame, key: str, day: str, inside: Column) -> DataFrame:
    """Maximal runs of a station's observed days where ``inside`` holds.

    A day where ``inside`` is false ends a run; missing days do not.
    Returns key, start_day, end_day, nb_days and whether the run reaches
    the station's last observed day.
    """
    w = station_window(key, day).rowsBetween(Window.unboundedPreceding,
                                            Window.currentRow)
    marked = df.select(
        key, day, inside.alias("_in"),
        F.sum(F.when(~inside, 1).otherwise(0)).over(w).alias("_run"),
        last_day(key, day).alias("_last"))
    return (marked.where("_in")
            .groupBy(key, "_run")
            .agg(F.min(day).alias("start_day"), F.max(day).alias("end_day"),
                 F.count(F.lit(1)).cast("int").alias("nb_days"),
                 F.max("_last").alias("_last"))
            .select(key, "start_day", "end_day", "nb_days",
                    (F.col("end_day") == F.col("_last")).alias("ongoing")))
