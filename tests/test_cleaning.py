"""Cleaning types each field once; versions are counted in bounded memory."""

from climstar.plans.audit import reading_versions
from climstar.plans.cleaning import accepted, judge_notices, judge_readings
from climstar.sources.tables import NOTICES_SCHEMA, READINGS_SCHEMA


def test_each_field_is_trimmed_once(spark):
    judged = judge_readings(spark.createDataFrame([], READINGS_SCHEMA).repartition(2))
    plan = judged._jdf.queryExecution().analyzed().toString()
    assert plan.count("btrim(") == 5
    optimised = judged._jdf.queryExecution().optimizedPlan().toString()
    assert optimised.count("trim(") <= 5


def test_versions_are_counted_after_one_shuffle(spark):
    counted = reading_versions(spark.createDataFrame([], READINGS_SCHEMA).repartition(2))
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    above, _ = plan.split("REPARTITION_BY_COL", 1)
    assert above.count("HashAggregate") >= 3
    whole = counted._jdf.queryExecution().executedPlan().toString()
    assert whole.count("hashpartitioning(") == 1


def test_each_field_of_a_notice_is_trimmed_once(spark):
    judged = judge_notices(spark.createDataFrame([], NOTICES_SCHEMA).repartition(2))
    optimised = judged._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < optimised.count("trim(") <= 9


def test_measurements_are_exact_however_many_digits_they_have(spark):
    """Made-up readings on both sides of the length up to which numbers are narrow."""
    texts = ["60.000000", "60.0000001", "12.345", "12.3449999999", "000000012.5", "-50",
             "1234567", "+.5", " 7.005 "]
    raw = spark.createDataFrame(enumerate(texts), "line_no int, temp_c string").selectExpr(
        "1L AS batch_id", "'a.csv' AS source_file", "line_no",
        "timestamp_ntz'2024-03-01 10:00:00' AS load_ts",
        "'2024-03-01 09:00:00' AS reading_time", "'7' AS st_id", "temp_c",
        "'80' AS hum_pct", "'3' AS wind_speed")
    typed = accepted(judge_readings(raw), ["line_no"]).collect()
    assert {texts[r.line_no]: str(r.temperature) for r in typed} == {
        "60.000000": "60.00", "60.0000001": "None", "12.345": "12.35",
        "12.3449999999": "12.34", "000000012.5": "12.50", "-50": "-50.00",
        "1234567": "None", " 7.005 ": "7.01"}
