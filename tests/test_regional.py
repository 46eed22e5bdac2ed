"""Drought events against links followed one by one; distances against every pair."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from climstar.operators.nearby import cubes_within, pairs_within, with_cube
from climstar.plans import regional
from climstar.plans.warehouse import daily_table
from climstar.sources.tables import LOCATIONS, read_table
from tests.compare import assert_same_rows

DAY = dt.timedelta(days=1)


def km_between(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    h = (math.sin((lat_b - lat_a) / 2) ** 2
         + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2)
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def is_valid(place):
    lat, lon = place
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def events_by_walking(days, places):
    """``days``: (station, day, dry streak). Follows every link between single rows."""
    before, series = {}, {}
    for station, day, streak in sorted(days):
        before[station, day] = series.get(station)
        series[station] = day
    severe = {(s, d) for s, d, streak in days if streak > 20}
    near = {s: [t for t in series if t != s and all(
        t in places and is_valid(places[t]) for t in (s, t))
        and km_between(places[s], places[t]) <= 100] for s in series}
    links = {row: set() for row in severe}
    for s, d in severe:
        touching = [(s, before[s, d])] + [(t, d + n * DAY) for t in near[s] for n in (-1, 0, 1)]
        for other in severe.intersection(touching):
            links[s, d].add(other)
            links[other].add((s, d))
    out, left = [], set(severe)
    while left:
        event, ahead = set(), [left.pop()]
        while ahead:
            row = ahead.pop()
            event.add(row)
            ahead += links[row] & left
            left -= links[row]
        per_day = {}
        for s, d in event:
            per_day.setdefault(d, []).append(s)
        first = min(per_day)
        out.append((first, min(per_day[first]), max(per_day), len({s for s, _ in event}),
                    len(event), max(map(len, per_day.values()))))
    return sorted(out)


def test_events_of_made_up_droughts(spark):
    rng = random.Random(5)
    start = dt.date(2023, 11, 20)
    places = {s: (31 + rng.random() * 3, -8 + rng.random() * 3) for s in range(1, 13)}
    places[13], places[14] = (None, -7.0), (31.0, 181.0)
    days = []
    for s in range(1, 16):  # station 15 has no position at all
        streak = rng.randrange(30)
        for n in range(160):
            if rng.random() < 0.1:
                continue    # a missing day, which leaves the streak as it was
            streak = 0 if rng.random() < 0.04 else streak + 1
            days.append((s, start + n * DAY, streak))
    daily = spark.createDataFrame(days, "station_id int, day date, jours_sans_pluie int")
    at = spark.createDataFrame([(s, *p) for s, p in places.items()],
                               "code_station long, latitude double, longitude double")
    want = events_by_walking(days, places)
    assert len(want) > 5
    assert sorted(map(tuple, regional.drought_events(daily, at).collect())) == want
    assert regional.drought_events(daily.where("false"), at).count() == 0


def made_up_daily(spells):
    """Severe droughts from ``(station, first day, days)``, each with the day before it."""
    return [(s, first + n * DAY, 21 + n) for s, first, days in spells for n in range(-1, days)]


def test_events_of_crowded_stations(spark):
    rng = random.Random(8)
    start = dt.date(2023, 6, 1)
    places = {s: (31 + rng.random() * 5, -9 + rng.random() * 5) for s in range(1, 71)}
    days = made_up_daily([(s, start + (50 * k + rng.randrange(40)) * DAY,
                                  rng.randrange(1, 7)) for s in places for k in range(2)])
    daily = spark.createDataFrame(days, "station_id int, day date, jours_sans_pluie int")
    at = spark.createDataFrame([(s, *p) for s, p in places.items()],
                               "code_station long, latitude double, longitude double")
    want = events_by_walking(days, places)
    assert len(want) > 5 and max(w[3] for w in want) > 3
    assert sorted(map(tuple, regional.drought_events(daily, at).collect())) == want


def test_links_do_not_grow_with_pairs_of_stations(spark, monkeypatch):
    start, n, seen = dt.date(2023, 6, 1), 120, []
    follow = regional.connected_components
    monkeypatch.setattr(regional, "connected_components",
                        lambda links: seen.append(links.count()) or follow(links))
    daily = spark.createDataFrame(
        made_up_daily([(s, start + s % 3 * DAY, 4) for s in range(n)]),
        "station_id int, day date, jours_sans_pluie int")
    at = spark.createDataFrame([(s, 31 + s % 10 / 100, -7 + s // 10 / 100) for s in range(n)],
                               "code_station long, latitude double, longitude double")
    assert [r.nb_stations for r in regional.drought_events(daily, at).collect()] == [n]
    assert sum(seen) < 2 * n


def test_events_of_the_warehouse(spark, sf001):
    days = [tuple(r) for r in daily_table(spark, sf001).select(
        "station_id", "day", "jours_sans_pluie").collect()]
    places = {r.code_station: (r.latitude, r.longitude)
              for r in read_table(spark, sf001, LOCATIONS).collect()}
    got = sorted(map(tuple, regional.drought_events_job(spark, sf001).collect()))
    assert got == events_by_walking(days, places)


def test_missing_days_match_sql(spark, sf001, duck001):
    assert_same_rows(regional.fill_missing_days_job(spark, sf001), duck001,
                     regional.FILL_MISSING_DAYS_SQL)


@pytest.mark.parametrize("km", [100.0, 2500.0])
def test_pairs_equal_every_distance(spark, km):
    rng = random.Random(3)
    places = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)]
    places += [(200, 10.0, 179.9), (201, 10.0, -179.9), (202, 89.9, 0.0), (203, 89.9, 180.0),
               (204, 45.0, 7.0), (205, 45.0, 7.0), (206, None, 7.0), (207, 91.0, 7.0)]
    table = spark.createDataFrame(places, "id int, latitude double, longitude double")
    got = {(r.id, r.near) for r in pairs_within(table, "id", km).collect()}
    assert got == {(a, b) for a, *p in places for b, *q in places
                   if a != b and is_valid(p) and is_valid(q) and km_between(p, q) <= km}
    assert {(200, 201), (202, 203), (205, 204)} <= got


@pytest.mark.parametrize("km", [100.0, 2500.0])
def test_cubes_tell_which_places_to_compare(spark, km):
    rng = random.Random(4)
    places = {i: (31 + rng.random() * km / 60, -7 + rng.random() * km / 60) for i in range(120)}
    table = with_cube(spark.createDataFrame(
        [(i, *p) for i, p in places.items()], "id int, latitude double, longitude double"), km)
    cube = {r.id: tuple(r.cube) for r in table.collect()}
    told = {frozenset((tuple(r.cube), tuple(r.near_cube))): r.all_near
            for r in cubes_within(table, km).collect()}
    assert {True, False} == set(told.values())
    for a in places:
        for b in range(a):
            near = km_between(places[a], places[b]) <= km
            same = cube[a] == cube[b]
            all_near = same or told.get(frozenset((cube[a], cube[b])))
            assert near if all_near else not near or all_near is False
