"""What jobs keep in a task's memory and send over the network, read from their plans."""

from __future__ import annotations

import re

import pytest

from wxarchive.operators import climate, extremes, geo, places, versions

OBSERVED = "id string, date date, element string, value int, quality_flag string, loaded_at timestamp"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_points_in_all_their_cubes_are_not_broadcast(spark):
    points = spark.range(9).selectExpr("concat('S', id) AS id", "double(id) AS latitude", "double(id) AS longitude")
    assert "Broadcast" not in _plan(geo.candidate_pairs(points, 0.1))
    assert geo.candidate_pairs(points, 0.1).where("id1 < id2 AND distance < 200").count() == 8


def test_gaps_are_filled_from_pairs_of_one_date(spark):
    current = spark.createDataFrame([], OBSERVED)
    stations = spark.createDataFrame([], "id string, latitude string, longitude string")
    keys = re.findall(r"SortMergeJoin \[(.*?)\]", _plan(geo.tmax_gap_fill(current, stations)))
    in_cubes = [k for k in keys if "_cx" in k]
    assert in_cubes and all("date" in k for k in in_cubes) and not any("donor" in k for k in keys)


@pytest.mark.parametrize("summary", [versions.current_values, climate.year_completeness])
def test_observations_are_grouped_once(spark, summary):
    assert _plan(summary(spark.createDataFrame([], OBSERVED))).count("Exchange") == 1


def test_current_values_at_the_ends_of_their_range(spark):
    """Made-up values: the least and greatest number, instants before 1970, and NULL beside a value."""
    rows = spark.sql("""SELECT id, DATE '1960-01-01' AS date, 'TMAX' AS element, value, timestamp_micros(at) AS loaded_at FROM VALUES
        ('a', -2147483648, -5), ('a', 7, -6), ('b', 2147483647, -62135596800000000), ('c', -2147483648, 253402300799999999), ('c', NULL, 253402300799999999),
        ('d', 1, 1), ('d', NULL, 2), ('e', 3, 4), ('e', -3, 4), ('f', 5, NULL) AS t(id, value, at)""")
    assert {r.id: r.value for r in versions.current_values(rows).collect()} == {"a": -2147483648, "b": 2147483647, "c": -2147483648, "e": 3}


def test_yearly_indices_read_observations_once(spark):
    plan = _plan(extremes.annual_indices(spark.createDataFrame([], OBSERVED)))
    assert plan.count("Exchange") == 2 and len(re.findall(r"\bSort \[", plan)) == 1


def test_places_are_dealt_out_to_many_tasks(spark):
    """Made-up values: a station that moved, one that is alone, and one that has no position."""
    values = spark.sql("""SELECT id, 'TMAX' AS element, make_date(2001, 1, day) AS date, value FROM VALUES
        ('a', 1, 10), ('a', 2, 20), ('b', 2, 25), ('b', 3, 35), ('c', 1, 7), ('d', 1, 8) AS t(id, day, value)""")
    stations = spark.sql("SELECT * FROM VALUES ('a', '1', '1'), ('b', '1', '1'), ('c', '50', '50'), ('d', '', '') AS t(id, latitude, longitude)")
    records = places.place_records(values, stations)
    assert "REPARTITION_BY_NUM" in _plan(records)
    assert sorted((r.place_id, r.date.day, r.value, r.source_id, r.shift) for r in records.collect()) == [
        ("a", 1, 10.0, "a", 0.0), ("a", 2, 20.0, "a", 0.0), ("a", 3, 30.0, "b", -5.0), ("c", 1, 7.0, "c", 0.0), ("d", 1, 8.0, "d", 0.0)]
