"""Checks and KPIs over a small star worked out by hand.

The star is made up for the test and damaged on purpose, so that every check
has something to find.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from climstar.plans import checks
from climstar.plans.warehouse import Star, table_counts

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
FACTS = [  # date, station, alert, highest and lowest temperature, humidity, score
    (1, 1, 1, "10.00", "1.00", "50.00", 40),
    (1, 2, 2, "20.00", "2.00", "50.00", 90),
    (1, 3, 1, "61.00", "3.00", "101.00", 90),
    (2, 1, None, "30.00", "-51.00", "-1.00", 10),
    (2, 1, 1, None, None, None, None),
    (9, 1, 1, "1.00", "1.00", "1.00", 5),
    (None, 8, 7, "60.00", "-50.00", "100.00", 99),
]


@pytest.fixture(scope="module")
def star(spark):
    facts = [(d, s, a, *(t and Decimal(t) for t in measures), score)
             for d, s, a, *measures, score in FACTS]
    return Star(
        spark.createDataFrame([(1, JAN), (2, FEB)], "id_temps int, date_complete date"),
        spark.createDataFrame([(1, "A", "X", "north"), (2, "B", "Y", "south"),
                               (3, "C", None, "south")],
                              "id_station int, nom_station string, ville string,"
                              " zone_geo string"),
        spark.createDataFrame([(1, "RAS"), (2, "Rouge")],
                              "id_alerte int, severity_index string"),
        spark.createDataFrame(facts, "id_temps int, id_station int, id_alerte int,"
                              " temperature_max decimal(6,2), temperature_min decimal(6,2),"
                              " humidite_moyenne decimal(6,2), score_risque int"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_every_check_finds_the_damage(star):
    assert dict(rows(table_counts(star))) == {
        "dim_temps": 2, "dim_station": 3, "dim_alerte": 2, "fait_releves_climatiques": 7}
    assert dict(rows(checks.missing_foreign_keys(star))) == {
        "temps": 2, "station": 1, "alerte": 1}
    assert rows(checks.grain_duplicates(star)) == [(2, 1, 2)]
    assert dict(rows(checks.domain_violations(star))) == {"temperature": 2, "humidite": 2}
