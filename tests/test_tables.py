"""Reading raw tables: new files are seen, and load times carry no zone."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from climstar.sources.tables import SHEETS, SHEETS_SCHEMA, ntz_literal, read_table


def test_files_added_in_a_session_are_read(spark, tmp_path):
    row = spark.createDataFrame([(1, "f.xlsx")], "batch_id long, source_file string")
    rows = row.select(*[row[f.name] if f.name in row.columns
                        else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in SHEETS_SCHEMA])
    path = str(tmp_path / f"{SHEETS}.parquet")
    rows.write.parquet(path)
    assert read_table(spark, str(tmp_path), SHEETS).count() == 1
    rows.write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), SHEETS).count() == 2


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_load_times_ignore_the_zone_of_the_process(spark, monkeypatch, zone):
    noon = dt.datetime(2025, 1, 2, 12)
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        text = spark.range(1).select(ntz_literal(noon).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-01-02 12:00:00"
