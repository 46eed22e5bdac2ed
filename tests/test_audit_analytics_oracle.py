"""Audit and analytics queries equal their SQL over the raw tables."""

from __future__ import annotations

import pytest

from climstar.plans import analytics as A
from climstar.plans import audit as U
from tests.compare import assert_same_rows

CASES = [
    (U.sensor_reliability_job, U.SENSOR_RELIABILITY_SQL),
    (U.reading_versions_job, U.READING_VERSIONS_SQL),
    (U.station_day_coverage_job, U.STATION_DAY_COVERAGE_SQL),
    (U.late_readings_by_batch_job, U.LATE_READINGS_BY_BATCH_SQL),
    (U.load_batch_audit_job, U.LOAD_BATCH_AUDIT_SQL),
    (U.notice_conflicts_job, U.NOTICE_CONFLICTS_SQL),
    (U.station_master_conflicts_job, U.STATION_MASTER_CONFLICTS_SQL),
    (U.unknown_station_readings_job, U.UNKNOWN_STATION_READINGS_SQL),
    (U.stations_without_readings_job, U.STATIONS_WITHOUT_READINGS_SQL),
    (A.latest_conditions_job, A.LATEST_CONDITIONS_SQL),
    (A.hourly_temperature_profile_job, A.HOURLY_TEMPERATURE_PROFILE_SQL),
    (A.zone_daily_weather_job, A.ZONE_DAILY_WEATHER_SQL),
    (A.monthly_rain_rank_job, A.MONTHLY_RAIN_RANK_SQL),
    (A.stress_transitions_job, A.STRESS_TRANSITIONS_SQL),
    (A.dry_spells_job, A.DRY_SPELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)
