"""The stress forecast beats persistence on held-out days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from climstar.plans import forecast as fc
from climstar.plans import warehouse as W


def held_out(spark, source_dir: str, cut: dt.date):
    days = W.daily_table(spark, source_dir)
    rates = fc.transition_rates(days, cut)
    origins = fc.with_known_rain(days).where(F.col("day") >= F.lit(cut))
    predicted = fc.forecast_from(origins, rates, 1)
    actual = days.select("station_id", F.col("day").alias("forecast_day"),
                         F.col("niveau_stress_hydrique").alias("actual"))
    today = days.select("station_id", F.col("day").alias("origin_day"),
                        F.col("niveau_stress_hydrique").alias("today"))
    return (predicted.join(actual, ["station_id", "forecast_day"])
            .join(today, ["station_id", "origin_day"])
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col("predicted_stress") == F.col("actual"))
                       .cast("int")).alias("model"),
                 F.avg((F.col("today") == F.col("actual")).cast("int"))
                 .alias("persistence"))
            .first())


def test_next_day_stress_beats_persistence(spark, sf001):
    r = held_out(spark, sf001, dt.date(2025, 7, 1))
    assert r.n > 100
    assert r.model >= r.persistence


def test_dry_path_carries_streak_and_drops_old_rain(spark):
    # Invented history of one station: rain 10 mm 28 days before the
    # origin, dry since; every transition seen is dry to dry.
    origin = dt.date(2024, 3, 31)
    rows = [(9, origin - dt.timedelta(days=k), 10.0 if k == 28 else 0.0, k)
            for k in range(28, -1, -1)]
    days = spark.createDataFrame(
        rows, "station_id int, day date, precipitations_jour double, "
              "jours_sans_pluie int")
    out = {r.horizon: r for r in
           fc.forecast_stress(days, horizon=3).collect()}
    assert [out[h].predicted_dry_streak for h in (1, 2, 3)] == [1, 2, 3]
    # The wet day leaves the 30-day window after the second day ahead.
    assert [out[h].predicted_idhc_30j for h in (1, 2, 3)] == [10.0, 0.0, 0.0]
    assert out[1].p_no_rain > out[3].p_no_rain
