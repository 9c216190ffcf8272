"""Hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wxarchive.functions.geo import haversine_km
from wxarchive.operators import catalog, climate, observations as obs_ops, versions
from wxarchive.sources.fixed_width import STATIONS_LAYOUT, parse_fixed_width

OBS_SCHEMA = ("id string, date date, element string, value int, measurement_flag string, quality_flag string, "
              "source_flag string, observation_time string, loaded_at timestamp")
D = dt.date
T = dt.datetime


def obs_rows(spark, rows):
    """Observation rows given as (id, date, element, value[, loaded_at]) tuples."""
    full = []
    for r in rows:
        sid, day, element, value = r[:4]
        loaded = r[4] if len(r) > 4 else T(2020, 1, 1)
        full.append((sid, day, element, value, None, None, "S", None, loaded))
    return spark.createDataFrame(full, OBS_SCHEMA)


def stations_df(spark, rows):
    """Stations as text fields: (id, latitude, longitude) plus blanks elsewhere."""
    return spark.createDataFrame(
        [(i, la, lo, "1.0", "", "NAME", "", "", "") for i, la, lo in rows],
        "id string, latitude string, longitude string, elevation string, state string, name string, "
        "gsn_flag string, hcn_crn_flag string, wmo_id string",
    )


def test_southern_uses_numeric_latitude(spark):
    st = stations_df(spark, [("A", "-0.5", "0"), ("B", "0", "0"), ("C", "0.5", "0"), ("D", "", ""), ("E", "x", "1")])
    assert [r.id for r in catalog.southern_hemisphere(st).collect()] == ["A"]


def test_fixed_width_short_line_and_bad_number(spark):
    def line(fields):
        out = [" "] * 85
        for (start, text) in fields:
            out[start - 1:start - 1 + len(text)] = list(text)
        return "".join(out).rstrip()

    full = line([(1, "NZ000000001"), (13, "-41.2500"), (22, "174.7500"), (34, "12.0"), (42, "HARBOUR POINT"),
                 (73, "GSN"), (81, "00001")])
    short = line([(1, "US000000025"), (14, "40.5000"), (22, "-105.0000"), (35, "abc"), (39, "S1"),
                  (42, "PRAIRIE RIDGE")])
    lines = spark.createDataFrame([(full,), (short,)], "value string")
    rows = {r.id: r for r in parse_fixed_width(lines, STATIONS_LAYOUT).collect()}
    assert rows["NZ000000001"].wmo_id == "00001" and rows["NZ000000001"].gsn_flag == "GSN"
    assert rows["NZ000000001"].latitude == -41.25 and rows["NZ000000001"].state is None
    assert rows["US000000025"].elevation is None and rows["US000000025"].wmo_id is None
    assert rows["US000000025"].state == "S1" and rows["US000000025"].name == "PRAIRIE RIDGE"


@pytest.mark.parametrize("a,b,expected", [
    ((0.0, 0.0), (0.0, 1.0), 111.230),
    ((0.0, 179.5), (0.0, -179.5), 111.230),
    ((0.0, 0.0), (0.0, 180.0), 20021.370),
    ((10.0, 20.0), (10.0, 20.0), 0.0),
])
def test_haversine_values(spark, a, b, expected):
    d = spark.range(1).select(haversine_km(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])).alias("d")).first().d
    assert not math.isnan(d) and round(d, 3) == expected


def test_haversine_null_is_null(spark):
    d = spark.range(1).select(
        haversine_km(F.lit(None).cast("double"), F.lit(1.0), F.lit(0.0), F.lit(0.0)).alias("d")).first().d
    assert d is None


def test_pair_distances_equator_and_same_place(spark):
    from wxarchive.operators.geo import pair_distances

    st = stations_df(spark, [("XX1", "0", "0"), ("XX2", "0", "1"), ("XX3", "0", "2"), ("XX4", "0", "2"),
                             ("YY1", "5", "5")])
    for blocks in (1, 3, 8):
        rows = pair_distances(st, "XX", blocks=blocks).collect()
        assert len(rows) == 6 and all(r.id1 < r.id2 for r in rows)
        got = {(r.id1, r.id2): round(r.distance, 3) for r in rows}
        assert got[("XX1", "XX2")] == 111.230 and got[("XX3", "XX4")] == 0.0


def test_precipitation_only_counts_repeated_rows_once(spark):
    inv = spark.createDataFrame([("A", "PRCP"), ("A", "PRCP"), ("B", "PRCP"), ("B", "TMAX")], "id string, element string")
    assert [r.id for r in catalog.collecting_only(inv).collect()] == ["A"]


def test_unpaired_counts_station_days_by_presence(spark):
    rows = obs_rows(spark, [("A", D(2000, 1, 1), "TMIN", 1), ("A", D(2000, 1, 1), "TMIN", 2),
                            ("B", D(2000, 1, 1), "TMIN", 1), ("B", D(2000, 1, 1), "TMAX", None),
                            ("C", None, "TMIN", 1)])
    got = sorted((r.id, r.date) for r in obs_ops.unpaired(rows).collect())
    assert got == [("A", D(2000, 1, 1)), ("C", None)]


def test_active_span_counts_gap_years(spark):
    st = stations_df(spark, [("A", "1", "1")])
    inv = spark.createDataFrame([("A", "PRCP", "1990", "1995"), ("A", "TMAX", "2005", "2010")],
                                "id string, element string, first_year string, last_year string")
    for year in (1990, 2000, 2010):
        assert catalog.active_in(st, inv, year).count() == 1
    assert catalog.active_in(st, inv, 2011).count() == 0


def test_rainfall_is_plain_mean_over_rows(spark):
    rows = obs_rows(spark, [("NZ1", D(2000, 1, d), "PRCP", 0) for d in (1, 2, 3)] +
                    [("NZ2", D(2000, 1, 1), "PRCP", 40), ("NZ2", D(2000, 1, 2), "PRCP", None)])
    st = stations_df(spark, [("NZ1", "1", "1"), ("NZ2", "1", "1")])
    countries = spark.createDataFrame([("NZ", "New Zealand")], "code string, name string")
    r = obs_ops.mean_by_country_year(rows, st, countries).collect()
    assert len(r) == 1 and r[0].average_rainfall == 10.0 and r[0].country_name == "New Zealand"


def test_rainfall_unknown_stations_pool_in_null_country(spark):
    rows = obs_rows(spark, [("ZZ1", D(2000, 1, 1), "PRCP", 10), ("QQ1", D(2000, 1, 1), "PRCP", 30),
                            ("NZ1", None, "PRCP", 5)])
    st = stations_df(spark, [("NZ1", "1", "1")])
    countries = spark.createDataFrame([("NZ", "New Zealand")], "code string, name string")
    got = {(r.country_code, r.year): r.average_rainfall for r in
           obs_ops.mean_by_country_year(rows, st, countries).collect()}
    assert got == {(None, 2000): 20.0, ("NZ", None): 5.0}


def test_top_k_is_repeatable_with_ties(spark):
    means = spark.createDataFrame([("B", "b", 2000, 5.0), ("A", "a", 2001, 5.0), ("A", "a", 2000, 5.0),
                                   (None, None, 2000, 5.0), ("C", "c", 2000, None)],
                                  "country_code string, country_name string, year int, average_rainfall double")
    first = [tuple(r) for r in obs_ops.top_country_years(means, 3).collect()]
    assert first == [(1, None, None, 2000, 5.0), (2, "A", "a", 2000, 5.0), (3, "A", "a", 2001, 5.0)]


def test_latest_version_rules(spark):
    rows = obs_rows(spark, [
        ("A", D(2000, 1, 1), "TMAX", 10, T(2000, 1, 2)),
        ("A", D(2000, 1, 1), "TMAX", 12, T(2001, 1, 1)),
        ("A", D(2000, 1, 2), "TMAX", 5, T(2000, 1, 3)),
        ("A", D(2000, 1, 2), "TMAX", 7, T(2000, 1, 3)),
        ("A", D(2000, 1, 3), "TMAX", 9, T(2000, 1, 4)),
        ("A", D(2000, 1, 3), "TMAX", -9999, T(2000, 2, 4)),
        ("A", None, "TMAX", 1, T(2000, 1, 4)),
    ])
    got = {r.date: r.value for r in versions.current_values(rows).collect()}
    assert got == {D(2000, 1, 1): 12, D(2000, 1, 2): 7}
    assert versions.latest_versions(rows).count() == 3


def test_dry_spell_and_gaps(spark):
    days = [(1, 0), (2, 0), (3, 5), (4, 0), (5, 0), (6, 0), (8, 0)]
    rows = obs_rows(spark, [("A", D(2000, 1, d), "PRCP", v) for d, v in days])
    r = climate.longest_dry_spell(rows).first()
    assert (r.longest_dry_days, r.start_date) == (3, D(2000, 1, 4))
    gaps = climate.record_gaps(rows, min_gap_days=1).collect()
    assert [(g.gap_start, g.gap_end, g.gap_days) for g in gaps] == [(D(2000, 1, 7), D(2000, 1, 7), 1)]


def test_heatwave_spell_crosses_years(spark):
    days = [D(1999, 12, 30), D(1999, 12, 31), D(2000, 1, 1), D(2000, 1, 3)]
    rows = obs_rows(spark, [("A", d, "TMAX", 360) for d in days])
    got = [(r.start_date, r.end_date, r.days) for r in climate.heatwaves(rows).collect()]
    assert got == [(D(1999, 12, 30), D(2000, 1, 1), 3)]


def test_rolling_window_is_by_calendar_day(spark):
    rows = obs_rows(spark, [("A", D(2000, 1, 1), "PRCP", 1), ("A", D(2000, 1, 7), "PRCP", 2),
                            ("A", D(2000, 1, 8), "PRCP", 4)])
    got = {r.date: (r.total_7d, r.days_7d) for r in climate.rolling_precipitation(rows).collect()}
    assert got == {D(2000, 1, 1): (1, 1), D(2000, 1, 7): (3, 2), D(2000, 1, 8): (6, 2)}


def test_nearest_rank_percentile(spark):
    rows = obs_rows(spark, [("A", D(2000, 1, 1) + dt.timedelta(days=d), "PRCP", d) for d in range(1, 201)])
    got = climate.extreme_precipitation(rows).collect()
    assert sorted(r.prcp for r in got) == [199, 200] and got[0].threshold == 198


def test_vectorized_metric_matches_native(spark):
    import numpy as np

    from wxarchive.operators.geo import pair_distances, vectorized_metric

    def numpy_haversine(la1, lo1, la2, lo2):
        la1, lo1, la2, lo2 = map(np.radians, (la1, lo1, la2, lo2))
        h = np.sin((la2 - la1) / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin((lo2 - lo1) / 2) ** 2
        h = np.minimum(h, 1.0)
        return 2 * 6373.0 * np.arctan2(np.sqrt(h), np.sqrt(1 - h))

    st = stations_df(spark, [("XX1", "0", "0"), ("XX2", "10", "20"), ("XX3", "-45", "170"), ("XX4", "", "")])
    native = {(r.id1, r.id2): r.distance for r in pair_distances(st, "XX").collect()}
    custom = {(r.id1, r.id2): r.distance for r in pair_distances(st, "XX", vectorized_metric(numpy_haversine)).collect()}
    assert native.keys() == custom.keys() and len(native) == 6
    for k, v in native.items():
        assert (v is None and (custom[k] is None or math.isnan(custom[k]))) or math.isclose(v, custom[k], rel_tol=1e-9)


def test_outlier_uses_even_count_medians(spark):
    days = [D(2000, 1, 1), D(2001, 1, 1), D(2002, 1, 1), D(2003, 1, 1)]
    rows = obs_rows(spark, [("A", d, "TMAX", v) for d, v in zip(days, (10, 12, 14, 100))])
    got = climate.value_outliers(rows).collect()
    assert [(r.value, r.median) for r in got] == [(100, 13.0)]
    assert math.isclose(got[0].score, 87 / (1.4826 * 2.0), rel_tol=1e-12)
