"""Incremental loads equal a full rebuild; a stopped load resumes cleanly."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climstar.operators.series import with_dry_streak
from climstar.plans import cleaning, daily, enrich
from climstar.plans import incremental as I
from climstar.plans import warehouse as W
from climstar.sources.tables import Sources
from tests.conftest import data_dir

MEASURES = I.FACT_BY_NATURAL_KEY[2:]


def rebuilt_days(sources: Sources):
    """Brute force: the daily table over all rows of ``sources`` in one
    plan, keyed by natural keys."""
    readings, _ = cleaning.clean_readings(sources.readings)
    notices, _ = cleaning.clean_notifications(sources.notices)
    stations, _ = cleaning.clean_stations(sources.sheets)
    days = daily.with_indicators(
        daily.daily_weather(readings, stations, notices))
    return days.select(F.col("station_id").alias("code_station"),
                       F.col("day").alias("date_complete"), *MEASURES)


@pytest.fixture(scope="module")
def small(spark):
    src = data_dir("sf0.001")
    sources = Sources.from_dir(spark, src)
    # A batch from the middle of the load order, so that later days exist.
    batches = I.ordered_batches(sources).orderBy("position").collect()
    mid = batches[len(batches) // 2]
    return src, sources, mid.batch_id, mid.load_ts


def test_increment_equals_rebuild(spark, small):
    src, sources, b, ts = small
    got = I.incremental_fact_upsert_job(spark, src, b)
    want = rebuilt_days(sources.up_to(ts))
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()
    assert want.exceptAll(got).isEmpty()


def test_increment_keeps_enriched_readings(spark, small):
    src, sources, b, ts = small
    _, wh = I.warehouse_through(spark, src, b)
    upto = sources.up_to(ts)
    readings, _ = cleaning.clean_readings(upto.readings)
    notices, _ = cleaning.clean_notifications(upto.notices)
    stations, _ = cleaning.clean_stations(upto.sheets)
    want = enrich.enrich(readings, stations, notices)
    got = W.enriched(wh)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_affected_days_equal_brute_force_diff(spark, small):
    src, sources, b, ts = small
    got = I.affected_station_days_job(spark, src, b)
    before = rebuilt_days(sources.up_to(ts).without(b)).alias("b")
    after = rebuilt_days(sources.up_to(ts)).alias("a")
    keys = ["code_station", "date_complete"]
    same = F.lit(True)
    for c in MEASURES:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    joined = after.join(before, keys, "full")
    want = joined.select(
        *keys,
        F.when(F.col("b.score_risque").isNull()
               & F.col("b.qualite_donnee").isNull(), "new")
        .when(F.col("a.qualite_donnee").isNull(), "gone")
        .when(~same, "changed").alias("change")).where("change IS NOT NULL")
    assert sorted(got.collect()) == sorted(want.collect())


def test_carried_streak_resumes_a_series(spark):
    # Made-up daily rain of one station with a gap on day 4.
    rows = [(1, dt.date(2024, 1, d), r) for d, r in
            [(1, 0.0), (2, 1.0), (3, 0.0), (5, 0.0), (6, 0.0), (7, 2.0),
             (8, 0.0)]]
    df = spark.createDataFrame(rows, "s int, day date, rain double")
    full = with_dry_streak(df, "s", "day", F.col("rain"), "k")
    want = {r.day: r.k for r in full.collect()}
    # Resume from day 5, whose known streak (2) is carried in.
    part = (df.where("day >= '2024-01-05'")
            .withColumn("c", F.when(F.col("day") == dt.date(2024, 1, 5),
                                    F.lit(want[dt.date(2024, 1, 5)]))))
    got = with_dry_streak(part, "s", "day", F.col("rain"), "k", F.col("c"))
    assert {r.day: r.k for r in got.collect()} == {
        d: k for d, k in want.items() if d >= dt.date(2024, 1, 5)}
    assert [want[dt.date(2024, 1, d)] for d in (1, 2, 3, 5, 6, 7, 8)] == [
        1, 0, 1, 2, 3, 0, 1]
