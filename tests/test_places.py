"""Storms, weather at places and records per place, against plain Python over all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from test_geo_bruteforce import haversine
from wxarchive.operators import storms
from wxarchive.operators.places import place_records, weather_at
from wxarchive.operators.storms import storm_events
from wxarchive.operators.versions import current_values

OBSERVED = "id string, date date, element string, value int, loaded_at timestamp"
LOADED = dt.datetime(2020, 1, 1)
DAY = dt.date(1969, 12, 30)


def _stations(spark, places):
    return spark.createDataFrame([(i, str(a), str(b)) for i, (a, b) in places.items()], "id string, latitude string, longitude string")


def _storms(heavy, places, radius):
    """``heavy`` has a value per (date, id)."""
    by_day, storm = defaultdict(list), {k: k for k in heavy}
    for day, name in heavy:
        by_day[day].append(name)

    def top(k):
        while storm[k] != k:
            storm[k] = k = storm[storm[k]]
        return k

    for day, name in heavy:
        for other_day in (day, day + dt.timedelta(days=1)):
            for other in by_day[other_day]:
                if name == other or haversine(places[name], places[other]) <= radius:
                    a, b = top((day, name)), top((other_day, other))
                    storm[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for k in heavy:
        groups[top(k)].append(k)
    rows = set()
    for first, keys in groups.items():
        peak = min(keys, key=lambda k: (-heavy[k], k))
        rows.add((*first, max(keys)[0], len(keys), len({i for _, i in keys}), heavy[peak], *peak))
    return rows


@pytest.mark.parametrize("radius", [60.0, 2500.0])
def test_storms_on_made_up_rain(spark, radius):
    rng = random.Random(int(radius))
    places = {f"S{i:03d}": (round(rng.uniform(50, 62), 2), round((rng.uniform(170, 190) + 180) % 360 - 180, 2)) for i in range(60)}
    places |= {"P1": (90.0, 0.0), "P2": (89.9, 180.0), "TWIN": places["S000"], "LOST": ("", ""), "OFF": (95.0, 0.0)}
    rows = [(i, DAY + dt.timedelta(days=rng.randrange(40)), "PRCP", rng.choice([99, 100, 250, 250, 400]), LOADED) for i in places for _ in range(6)]
    latest = {}
    for name, day, _, value, _ in rows:
        latest[day, name] = max(value, latest.get((day, name), 0))
    heavy = {k: v for k, v in latest.items() if v >= 100 and k[1] not in ("LOST", "OFF")}
    rows += [("S001", None, "PRCP", 900, LOADED), ("S001", DAY, "SNOW", 900, LOADED), ("NONE", DAY, "PRCP", 900, LOADED)]
    observed = spark.createDataFrame(rows, OBSERVED)
    found = [tuple(r) for r in storm_events(observed, _stations(spark, places), 100, radius).collect()]
    assert len(found) == len(set(found)) and set(found) == _storms(heavy, places, radius)
    assert storm_events(observed.limit(0), _stations(spark, places)).count() == 0


def test_storm_neighbours_are_mostly_known_from_one_place(spark, monkeypatch):
    """Made-up rain: a day's two groups are linked by one place of each; only the far pair needs all of its places."""
    tables = {}
    keep = storms.saved
    monkeypatch.setattr(storms, "saved", lambda df, name: tables.setdefault(name, keep(df, name)))
    places = {"A": (0.1, 0.1), "B": (0.1, 1.2), "C": (0.1, 3.1)}
    observed = spark.createDataFrame([(i, DAY, "PRCP", 200, LOADED) for i in places], OBSERVED)
    assert {r.heavy_days for r in storm_events(observed, _stations(spark, places)).collect()} == {1, 2}
    met = tables["heavy-neighbours"]
    assert "places" not in " ".join(met.columns) and [r.linked for r in met.orderBy("src", "dst").collect()].count(True) == 1


def test_storms_of_the_archive(spark, data_dir):
    observed, stations = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("observations", "stations"))
    places = {r.id: (float(r.latitude), float(r.longitude)) for r in stations.where("latitude <> ''").collect()}
    heavy = {(r.date, r.id): r.value for r in current_values(observed, ["PRCP"]).where("value >= 100").collect() if r.id in places}
    assert {tuple(r) for r in storm_events(observed, stations).collect()} == _storms(heavy, places, 200.0)


def test_weather_keeps_every_place(spark):
    """Made-up places: repeated, without a date or position, on a day without reports, and far from all stations."""
    stations = _stations(spark, {"B": (10.0, 179.0), "A": (10.0, 179.0), "FAR": (-80.0, 0.0), "LOST": ("", "")})
    observed = spark.createDataFrame(
        [("A", DAY, "TMAX", 5, LOADED), ("B", DAY, "TMAX", 7, LOADED), ("B", DAY, "PRCP", 3, LOADED), ("FAR", DAY, "TMAX", -300, LOADED),
         ("FAR", DAY, "TMIN", -9999, LOADED), ("LOST", DAY, "TMIN", 1, LOADED)], OBSERVED)
    spots = [(1, DAY, 10.0, -179.0), (1, DAY, 10.0, -179.0), (2, None, 10.0, 0.0), (3, DAY, None, 0.0), (4, dt.date(1900, 1, 1), 0.0, 0.0), (5, DAY, -90.0, 12.0)]
    places = spark.createDataFrame(spots, "key long, date date, latitude double, longitude double")
    found = sorted((r.key, r.tmax, r.tmin, r.prcp, r.prcp_km and round(r.prcp_km)) for r in weather_at(places, observed, stations).collect())
    near, far = (round(haversine((10.0, 179.0), spot[2:])) for spot in (spots[0], spots[5]))
    assert found == [(1, 5, None, 3, near), (1, 5, None, 3, near), (2, *[None] * 4), (3, *[None] * 4), (4, *[None] * 4), (5, -300, None, 3, far)]
    nothing = weather_at(places, observed.limit(0), stations)
    assert nothing.columns == weather_at(places, observed, stations).columns and nothing.where("tmax IS NULL").count() == len(spots)


def test_weather_of_many_places_on_few_dates(spark, monkeypatch):
    """Made-up places and reports; a date's places are dealt out in blocks, and nothing is gathered to find the answers."""
    monkeypatch.setattr("wxarchive.operators.places.PLACES_PER_BLOCK", 7)
    rng = random.Random(5)
    spot = lambda: (round(rng.uniform(-90, 90), 1), round(rng.uniform(-180, 180), 1))
    stations = {f"S{i:02d}": spot() for i in range(40)} | {"T1": (0.0, 5.0), "T0": (0.0, -5.0)}
    values = {(i, DAY + dt.timedelta(days=d)): rng.randrange(300) for i in stations for d in range(3) if i[0] == "T" or rng.random() < 0.5}
    observed = spark.createDataFrame([(i, day, "TMAX", v, LOADED) for (i, day), v in values.items()], OBSERVED)
    places = [(k, DAY + dt.timedelta(days=k % 4), *(spot() if k > 3 else (0.0, 0.0))) for k in range(150)]
    spark.sparkContext.setJobGroup("weather of many places", "")
    found = weather_at(spark.createDataFrame(places, "key long, date date, latitude double, longitude double"), observed, _stations(spark, stations), ["TMAX"])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("weather of many places")
    for row in found.collect():
        near = min(((round(haversine(stations[i], (row.latitude, row.longitude)), 6), i) for i, day in values if day == row.date), default=None)
        assert (row.tmax, row.tmax_km and round(row.tmax_km, 6)) == ((values[near[1], row.date], near[0]) if near else (None, None))
    assert found.count() == len(places)


def _record(stations):
    """The record of one place from ``{id: {date: value}}``: ``{date: (value, id, shift)}``."""
    record, left = {}, dict(stations)
    while left:
        name = min(left, key=lambda i: (-len(left[i].keys() & record.keys()), -len(left[i]), i))
        values = left.pop(name)
        shared = [record[d][0] - values[d] for d in values if d in record]
        shift = sum(shared) / len(shared) if shared else 0.0
        record |= {d: (v + shift, name, shift) for d, v in values.items() if d not in record}
    return record


def test_records_per_place(spark):
    rng = random.Random(3)
    places = {f"S{i:02d}": (round(40 + 0.03 * (i // 6), 4), 20.0 + i % 6) for i in range(36)} | {"LOST": ("", "")}
    values = {}
    for name in [*places, "NONE"]:
        start, length = rng.randrange(300), rng.choice([5, 40, 40, 150])
        values[name] = {DAY + dt.timedelta(days=start + i): rng.randrange(-200, 300) for i in range(length) if rng.random() < 0.8}
    values["S01"][dt.date(1763, 1, 1)] = 4  # day bits of another century
    groups = defaultdict(dict)
    for name, of in values.items():
        groups[f"S{int(name[1:]) % 6:02d}" if name[1:].isdigit() else name][name] = of
    expected = {(place, date): row for place, stations in groups.items() for date, row in _record(stations).items()}
    rows = spark.createDataFrame([(i, "TMAX", d, v) for i, of in values.items() for d, v in of.items()], "id string, element string, date date, value int")
    found = {(r.place_id, r.date): (r.value, r.source_id, r.shift) for r in place_records(rows, _stations(spark, places)).collect()}
    assert found.keys() == expected.keys()
    for key, (value, source, shift) in expected.items():
        assert found[key][1] == source and found[key][0] == pytest.approx(value) and found[key][2] == pytest.approx(shift)
    assert place_records(rows.limit(0), _stations(spark, places)).count() == 0
