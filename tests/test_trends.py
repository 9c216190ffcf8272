"""Trends, extremes, estimates, sketches and changes over hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxarchive.operators import copies, extremes, sketches, trends
from wxarchive.operators.versions import release_changes
from wxarchive.plans import trend_jobs

COLUMNS = ("id string, date date, element string, value int, measurement_flag string, quality_flag string, source_flag string, "
           "observation_time string, loaded_at timestamp")
UTC = dt.timezone.utc


def _observations(spark, rows):
    """Made-up rows ``(id, date, element, value[, loaded day of 2020[, quality flag]])``."""
    full = []
    for name, date, element, value, *more in rows:
        loaded = dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(days=more[0] if more else 0)
        full.append((name, date and dt.date.fromisoformat(date), element, value, None, more[1] if len(more) > 1 else None, "7", None, loaded))
    return spark.createDataFrame(full, COLUMNS)


def test_changes_between_two_states(spark):
    rows = [("A", "2019-01-01", "TMAX", 10, 0), ("A", "2019-01-01", "TMAX", 11, 5), ("A", "2019-01-01", "TMAX", 12, 9), ("B", "2019-01-01", "TMAX", None, 0),
            ("B", "2019-01-01", "TMAX", None, 5), ("C", "2019-01-01", "PRCP", 3, 0), ("C", "2019-01-01", "PRCP", 3, 5, "X"), ("D", "2019-01-01", "PRCP", -9999, 5),
            ("E", None, "PRCP", 1, 5), ("F", "2019-01-01", "PRCP", 1, 0), ("F", "2019-01-01", "PRCP", 2, 3), ("F", "2019-01-01", "PRCP", 1, 4)]
    observations = _observations(spark, rows)
    day = lambda n: dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)
    found = {r.id: tuple(r[3:]) for r in release_changes(observations, day(0), day(5)).collect()}
    assert found == {"A": ("revised", 10, 11, None, None), "C": ("revised", 3, 3, None, "X"), "D": ("added", None, -9999, None, None)}
    assert release_changes(observations, day(5), day(5)).count() == 0


def test_trend_equals_least_squares(spark):
    """Made-up monthly values over missing months, some stations with too few for a trend."""
    rng = random.Random(2)
    series = {"A": [(y, m) for y in range(1990, 2005) for m in range(1, 13) if rng.random() < 0.6], "B": [(2000, 1), (2000, 2)], "C": [(2000, 1), (2001, 1)]}
    rows = [(name, f"{y}-{m:02d}-15", "TMAX", 10 * m + 2 * y - 3900 + rng.randrange(20)) for name, months in series.items() for y, m in months]
    found = {r.id: r for r in trends.temperature_trends(_observations(spark, rows)).collect()}
    years = np.array([int(r[1][:4]) for r in rows if r[0] == "A"]) - 1995
    months = np.array([int(r[1][5:7]) for r in rows if r[0] == "A"])
    design = np.column_stack([years, *(months == m for m in range(1, 13))]).astype(float)
    values = np.array([r[3] for r in rows if r[0] == "A"], float)
    fit, rest = np.linalg.lstsq(design, values)[:2]
    error = np.sqrt(rest[0] / (len(values) - 13) * np.linalg.inv(design.T @ design)[0, 0])
    assert (found["A"].trend_per_decade, found["A"].std_error) == pytest.approx((10 * fit[0], 10 * error))
    assert (found["B"].trend_per_decade, found["B"].std_error, found["C"].std_error) == (None, None, None)
    assert found["C"].trend_per_decade == 10 * (rows[-1][3] - rows[-2][3])


def test_droughts_across_new_year(spark):
    """The season December to February, one year of it without January, two years equally dry."""
    rain = {2001: (10, 20, 30), 2002: (10, None, 30), 2003: (1, 1, 1), 2004: (20, 20, 20)}
    rows = [("XA1", f"{y - (k == 0)}-{(12, 1, 2)[k]:02d}-10", "PRCP", v) for y, values in rain.items() for k, v in enumerate(values) if v is not None]
    stations = spark.createDataFrame([("XA1",)], "id string")
    found = {r.year: (r.mean_prcp, r.years, round(r.dry_percentile, 6)) for r in
             trends.drought_monitor(_observations(spark, rows + [("XA2", "2003-01-01", "PRCP", 500)]), stations).where("month = 2").collect()}
    assert found == {2001: (20.0, 3, 100.0), 2003: (1.0, 3, 33.333333), 2004: (20.0, 3, 100.0)}


def test_cells_at_the_edges(spark):
    stations = [("A", "90", "180"), ("B", "85", "-180"), ("C", "0", "5"), ("D", "-0.1", "4.9"), ("E", "91", "0"), ("F", "", "")]
    rows = [(name, f"{y}-06-01", "TMAX", y - 1990) for name, _, _ in stations for y in (1991, 1993)]
    frame = spark.createDataFrame(stations, "id string, latitude string, longitude string")
    cells = {(r.south, r.west): (r.stations, r.anomaly) for r in trends.gridded_anomalies(_observations(spark, rows), frame).where("year = 1993").collect()}
    assert cells == {(85, -180): (2, 1.0), (0, 5): (1, 1.0), (-5, 0): (1, 1.0)}
    assert trends.gridded_anomalies(_observations(spark, rows), frame, min_years=3).count() == 0


def test_estimates_leave_the_station_out(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    observations, stations = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("observations", "stations"))
    found = trend_jobs.station_temperature_estimates(spark, root).toPandas()
    assert found.estimated_tmax.notna().all() and (found.groupby("id").size() == 12).all()
    known = found.dropna()
    plain = known.observed_tmax - known.groupby("month").observed_tmax.transform("mean")
    assert (known.estimated_tmax - known.observed_tmax).abs().mean() <= 0.3 * plain.abs().mean()
    own = known.id.iloc[0]
    changed = observations.withColumn("value", F.when(F.col("id") == own, 900).otherwise(F.col("value")))
    again = trends.temperature_estimates(changed, stations).where(F.col("id") == own).toPandas().set_index("month").estimated_tmax
    assert (again == found[found.id == own].set_index("month").estimated_tmax).all()


def test_station_counts_from_sketches(spark, data_dir, scratch):
    observations = spark.read.parquet(f"{data_dir}/sf0.01/observations.parquet")
    late = F.year("loaded_at") > 2010
    for part in (observations.where(~late), observations.where(late), observations.where(late)):
        sketches.add_to_sketches(part, f"{scratch}/days")
    days = sketches.daily_sketches(spark, f"{scratch}/days")
    found = sketches.trailing_counts(days).toPandas().set_index("date")
    rows = observations.where("date is not null").select("id", "date").distinct().toPandas()
    assert set(found.index) == set(rows.date)
    for date in random.Random(1).sample(sorted(found.index), 60):
        for n in (1, 30, 365):
            exact = rows.id[(rows.date <= date) & (rows.date > date - dt.timedelta(days=n))].nunique()
            assert abs(found.loc[date, f"stations_{n}_day{'s' * (n > 1)}"] - exact) <= 0.05 * exact + 1
    exact = rows.id[(rows.date >= dt.date(1999, 5, 3)) & (rows.date <= dt.date(2003, 1, 1))].nunique()
    assert abs(sketches.stations_between(days, "1999-05-03", "2003-01-01") - exact) <= 0.05 * exact + 1
    assert sketches.stations_between(days, "1900-01-01", "1900-01-02") == 0


@pytest.mark.parametrize("k", [-0.6, -0.1, -1e-9, 0.0, 1e-4, 0.3, 2.0])
def test_return_levels_of_known_distributions(k):
    from math import gamma, log

    if abs(k) < 1e-6:
        moments, level = (50 + 7 * np.euler_gamma, 7 * log(2), 2 * log(3) / log(2) - 3), lambda p: 50 - 7 * log(-log(1 - p))
    else:
        scale = 7 * (1 - 2 ** -k) * gamma(1 + k) / k
        moments = 50 + 7 * (1 - gamma(1 + k)) / k, scale, 2 * (1 - 3 ** -k) / (1 - 2 ** -k) - 3
        level = lambda p: 50 + 7 * (1 - (-log(1 - p)) ** k) / k
    found = extremes.return_levels(*(np.array([m]) for m in moments)).iloc[0].tolist()
    assert found == pytest.approx([level(1 / 10), level(1 / 50), level(1 / 100)], rel=1e-7)


def test_stations_with_few_or_equal_maxima(spark):
    maxima = {"A": [5] * 12, "B": [5] * 11 + [9], "C": [9] * 11 + [5], "D": list(range(9)), "E": [3, 8, 5, 9, 4, 4, 7, 6, 12, 30], "F": [6, 16, 10, 18, 8, 8, 14, 12, 24, 60]}
    rows = [(name, f"{1990 + i}-07-0{d}", "PRCP", v if d == 1 else 0) for name, values in maxima.items() for i, v in enumerate(values) for d in (1, 2)]
    rows += [("E", "1990-08-01", "PRCP", 5000, 0, "X")]
    found = {r.id: r for r in extremes.rain_return_levels(_observations(spark, rows)).collect()}
    assert [found[i].years for i in "ABCDEF"] == [12, 12, 12, 9, 10, 10] and all(found[i].level_10 is None for i in "ABCD")
    assert 12 < found["E"].level_10 < found["E"].level_50 < found["E"].level_100
    assert [2 * found["E"][c] for c in extremes.CHANCES] == pytest.approx([found["F"][c] for c in extremes.CHANCES])


def test_copied_records_match_comparing_all_pairs(spark):
    """Made-up records: B copies part of A with an error, C all of A a degree off, D reports the same days by itself."""
    rng = random.Random(7)
    days = [dt.date(2000, 1, 1) + dt.timedelta(days=d) for d in range(0, 900, 3)]
    own = {name: {day: rng.randrange(400) for day in days} for name in "AD"}
    own["B"] = {day: own["A"][day] + (i == 9) for i, day in enumerate(days[100:140])} | {day + dt.timedelta(days=1): 5 for day in days[200:]}
    own["C"] = {day: value + 10 for day, value in own["A"].items()}
    own["E"] = dict(list(own["A"].items())[:29])
    rows = [(name, day, "TMAX", value) for name, values in own.items() for day, value in values.items()]
    values = spark.createDataFrame(rows, "id string, date date, element string, value int")
    expected = []
    for a in own:
        for b in own:
            shared = own[a].keys() & own[b].keys()
            equal = [day for day in shared if own[a][day] == own[b][day]]
            if a < b and len(shared) >= 30 and len(equal) >= 0.9 * len(shared):
                expected.append((a, b, len(shared), len(equal), min(equal), max(equal)))
    assert sorted(map(tuple, copies.copied_records(values).collect())) == expected and len(expected) == 1
    assert copies.copied_records(values.limit(0)).count() == 0
