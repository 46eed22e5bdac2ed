"""Each pipeline job equals its SQL statement over the raw tables."""

from __future__ import annotations

import pytest

from climstar.plans import cleaning, warehouse
from climstar.plans import pipeline_sql as P
from tests.compare import assert_same_rows

CASES = [
    (cleaning.clean_readings_job, P.CLEAN_READINGS_SQL),
    (cleaning.reading_rejects_job, P.READING_REJECTS_SQL),
    (cleaning.clean_notifications_job, P.CLEAN_NOTIFICATIONS_SQL),
    (cleaning.notice_rejects_job, P.NOTICE_REJECTS_SQL),
    (cleaning.clean_stations_job, P.CLEAN_STATIONS_SQL),
    (cleaning.station_rejects_job, P.STATION_REJECTS_SQL),
    (warehouse.enrich_readings_job, P.ENRICH_READINGS_SQL),
    (warehouse.enrich_readings_station_match_job,
     P.ENRICH_READINGS_STATION_MATCH_SQL),
    (warehouse.daily_weather_job, P.DAILY_WEATHER_SQL),
    (warehouse.daily_indicators_job, P.DAILY_INDICATORS_SQL),
    (warehouse.build_dim_temps_job, P.BUILD_DIM_TEMPS_SQL),
    (warehouse.build_dim_station_job, P.BUILD_DIM_STATION_SQL),
    (warehouse.build_dim_alerte_job, P.BUILD_DIM_ALERTE_SQL),
    (warehouse.build_fact_job, P.BUILD_FACT_SQL),
    (warehouse.build_fact_station_match_job, P.BUILD_FACT_STATION_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)
