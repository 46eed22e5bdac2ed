"""CSV and JSON readers give back the rows written, with their positions."""

from __future__ import annotations

import datetime as dt
import json

from climstar.sources import files

LOAD = dt.datetime(2024, 1, 8, 9, 0, 0)


def test_csv_lines_keep_positions_and_text(spark, tmp_path):
    # Invented readings: padding, an empty field, a missing last field, a
    # blank line and a line with an extra field.
    lines = ["reading_time,st_id,temp_c,hum_pct,wind_speed",
             "2024-01-01 00:00:00,20017, 12.5,80,3",
             "2024-01-01 01:00:00,20017.0,,N/A,4",
             "",
             "2024-01-01T02:00:00,x,13,81",
             "2024-01-01 03:00:00,20017,1,2,3,extra"]
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "r1.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "r2.csv").write_text(lines[0] + "\n" + lines[1] + "\n")
    got = files.read_readings_csv(spark, str(tmp_path), 7, LOAD)
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sorted([
        (7, "a/r1.csv", 2, LOAD, "2024-01-01 00:00:00", "20017", " 12.5",
         "80", "3"),
        (7, "a/r1.csv", 3, LOAD, "2024-01-01 01:00:00", "20017.0", "", "N/A",
         "4"),
        (7, "a/r1.csv", 5, LOAD, "2024-01-01T02:00:00", "x", "13", "81",
         None),
        (7, "a/r1.csv", 6, LOAD, "2024-01-01 03:00:00", "20017", "1", "2",
         "3"),
        (7, "r2.csv", 2, LOAD, "2024-01-01 00:00:00", "20017", " 12.5", "80",
         "3"),
    ])


def test_csv_line_numbers_span_file_blocks(spark, tmp_path):
    n = 30000
    body = "\n".join(f"2024-01-01 00:00:00,{i},1,2,3" for i in range(n))
    (tmp_path / "big.csv").write_text("h,h,h,h,h\n" + body + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = files.read_readings_csv(spark, str(tmp_path), 1, LOAD)
        pairs = {(r.line_no, r.st_id) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert pairs == {(i + 2, str(i)) for i in range(n)}


def test_json_array_elements_keep_positions(spark, tmp_path):
    # Invented notices: a number, a null, a pipe and a tab in the message.
    items = [{"notice_date": "2024-01-02", "station_code": "20017",
              "precip_mm": 3.5, "type_precip": "Pluie",
              "severity_index": "RAS", "alert_msg": "a | b\t"},
             {"notice_date": None, "station_code": " 20018 ",
              "precip_mm": "-1", "type_precip": "brume",
              "severity_index": "?", "alert_msg": ""}]
    (tmp_path / "n.json").write_text(json.dumps(items, indent=2))
    got = files.read_notifications_json(spark, str(tmp_path), 3, LOAD)
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [
        (3, "n.json", 0, LOAD, "2024-01-02", "20017", "3.5", "Pluie", "RAS",
         "a | b\t"),
        (3, "n.json", 1, LOAD, None, " 20018 ", "-1", "brume", "?", ""),
    ]
