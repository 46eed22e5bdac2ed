"""Staging keeps every raw row, byte for byte, as one payload."""

from __future__ import annotations

import pytest

from climstar.plans import staging
from tests.compare import assert_same_rows

CASES = [
    (staging.stage_readings_job, staging.STAGE_READINGS_SQL),
    (staging.stage_notifications_job, staging.STAGE_NOTIFICATIONS_SQL),
    (staging.stage_stations_job, staging.STAGE_STATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stage_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)


def test_pack_keeps_pipes_and_nulls(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "7", None, "Pluie", "RAS", "a | b\t")],
        "notice_date string, station_code string, precip_mm string, "
        "type_precip string, severity_index string, alert_msg string")
    df = df.selectExpr("*", "'f.json' AS source_file",
                       "TIMESTAMP_NTZ'2024-01-02 00:00:00' AS load_ts",
                       "1L AS batch_id", "0 AS file_pos")
    row = staging.pack_notices(df).first()
    assert row.payload == "2024-01-01|7|null|Pluie|RAS|a | b\t"
