"""Long-term questions: the world's temperature, each station's trend, droughts, and temperatures to expect.

All start from sums per station and month of current values, which are small
beside the observations and can be merged in any order.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.columns import to_double
from wxarchive.operators.geo import placed_stations
from wxarchive.operators.versions import current_values

#: Side of a grid cell in degrees; cells begin at multiples of it.
CELL = 5


def monthly_sums(observations: DataFrame, elements: list[str]) -> DataFrame:
    """``id, element, year, month, total, days`` of current values."""
    return current_values(observations, elements).groupBy("id", "element", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("days"))


def gridded_anomalies(
    observations: DataFrame, stations: DataFrame, min_years: int = 2, first_year: int = 1991, last_year: int = 2020
) -> DataFrame:
    """Mean anomaly of the stations in each grid cell, element, year and month.

    An anomaly is a station-month's mean less the station's mean of that calendar
    month over the baseline years. It counts if the baseline has values from at
    least ``min_years`` different years; a single year would be compared with
    itself. Returns ``element, year, month, south, west`` (the cell's edges),
    ``stations, anomaly``. A station on an edge lies in the cell north or east of it.
    """
    monthly = monthly_sums(observations, ["TMAX", "TMIN"])
    normals = monthly.where(F.col("year").between(first_year, last_year)).groupBy("id", "element", "month").agg(
        (F.sum("total").cast("double") / F.sum("days")).alias("normal"), F.count(F.lit(1)).alias("_years")).where(F.col("_years") >= min_years)
    south = F.least(F.floor(F.col("latitude") / CELL) * CELL, F.lit(90 - CELL)).cast("int")
    west = F.when(F.col("longitude") == 180, -180).otherwise(F.floor(F.col("longitude") / CELL) * CELL).cast("int")
    cells = placed_stations(stations).select("id", south.alias("south"), west.alias("west"))
    return (
        monthly.join(normals, ["id", "element", "month"]).join(cells, "id")
        .groupBy("element", "year", "month", "south", "west")
        .agg(F.count(F.lit(1)).alias("stations"), F.avg(F.col("total") / F.col("days") - F.col("normal")).alias("anomaly"))
    )


def global_index(gridded: DataFrame) -> DataFrame:
    """World mean of gridded anomalies per element, year and month, each cell weighted by its area."""
    weight = F.cos(F.radians(F.col("south") + F.lit(CELL / 2)))
    return gridded.groupBy("element", "year", "month").agg(
        F.sum("stations").alias("stations"), F.count(F.lit(1)).alias("cells"), (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"))


def temperature_trends(observations: DataFrame) -> DataFrame:
    """Trend of each station's monthly mean TMAX and TMIN, in tenths of a degree per decade.

    The least-squares fit has one slope and a level of its own for each calendar
    month, so missing months don't tilt it. Both figures follow from sums of squares
    about the means of each calendar month. Without two different years of one
    calendar month there is no trend, and without a spare month no error.
    """
    monthly = monthly_sums(observations, ["TMAX", "TMIN"]).withColumn("mean", F.col("total") / F.col("days"))
    calendar = monthly.groupBy("id", "element", "month").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"),
        F.regr_sxx("mean", "year").alias("xx"), F.regr_sxy("mean", "year").alias("xy"), F.regr_syy("mean", "year").alias("yy"))
    fitted = calendar.groupBy("id", "element").agg(
        F.sum("n").alias("months"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        (F.sum("n") - F.count(F.lit(1)) - 1).alias("free"), *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")])
    rest = F.greatest(F.lit(0.0), F.col("yy") - F.col("xy") * F.col("xy") / F.col("xx"))
    return fitted.select(
        "id", "element", "months", "first_year", "last_year",
        F.when(F.col("xx") > 0, 10 * F.col("xy") / F.col("xx")).alias("trend_per_decade"),
        F.when((F.col("xx") > 0) & (F.col("free") > 0), 10 * F.sqrt(rest / F.col("free") / F.col("xx"))).alias("std_error"))


def drought_monitor(observations: DataFrame, stations: DataFrame, period: int = 3) -> DataFrame:
    """How dry the last ``period`` months were in each country, among the same months of its other years.

    One row per country and month for which each month of the period has a PRCP
    value. ``dry_percentile`` is the share of the country's years, this one included,
    whose mean over the same months is no higher.
    """
    known = stations.select("id").distinct()
    monthly = monthly_sums(observations, ["PRCP"]).join(known, "id", "left_semi").groupBy(
        F.substring("id", 1, 2).alias("country_code"), "year", "month").agg(F.sum("total").alias("total"), F.sum("days").alias("days"))
    number = F.col("year") * 12 + F.col("month")
    recent = Window.partitionBy("country_code").orderBy(number).rangeBetween(1 - period, 0)
    season = Window.partitionBy("country_code", "month")
    means = monthly.select(
        "country_code", "year", "month", (F.sum("total").over(recent).cast("double") / F.sum("days").over(recent)).alias("mean_prcp"),
        F.count(F.lit(1)).over(recent).alias("_months")).where(F.col("_months") == period)
    return means.select("country_code", "year", "month", "mean_prcp", F.count(F.lit(1)).over(season).alias("years"),
                        (100 * F.cume_dist().over(season.orderBy("mean_prcp"))).alias("dry_percentile"))


#: Groups of stations that are estimated from all the others.
FOLDS = 10


def _influences() -> list[Column]:
    """What a month's temperature depends on: latitude, distance from the equator and height, each with the season."""
    latitude, season = F.col("latitude") / 90, F.col("month") * F.lit(math.pi / 6)
    height = F.coalesce("elevation", F.lit(0.0)) / 10_000
    return [place * time for place in (F.lit(1.0), latitude, F.abs(latitude), latitude * latitude, height)
            for time in (F.lit(1.0), F.cos(season), F.sin(season))]


def temperature_estimates(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Usual TMAX of every station and calendar month, measured and as other stations suggest.

    Stations fall into :data:`FOLDS` groups. Each group's estimates come from a
    regression over the stations of all other groups, so a station's own values never
    reach its estimates, and one that measured nothing gets them too. The regression
    needs a fixed number of sums per group; they are whole numbers (millionths), so
    the order of rows doesn't change them. ``observed_tmax`` is NULL without values.
    """
    usual = monthly_sums(observations, ["TMAX"]).groupBy("id", "month").agg((F.sum("total").cast("double") / F.sum("days")).alias("observed_tmax"))
    height = F.when(to_double("elevation") != -999.9, to_double("elevation")).alias("elevation")
    places = placed_stations(stations).join(stations.select("id", height), "id").withColumn("_fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int"))
    rows = places.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(usual, ["id", "month"], "left").withColumn(
        "_x", F.array(*_influences()))
    size = len(_influences())
    exact = lambda x: F.sum(F.round(x * 1_000_000).cast("long"))
    products = [exact(F.col("_x")[i] * F.col("_x")[j]) for i in range(size) for j in range(size)]
    sums = rows.where(F.col("observed_tmax").isNotNull()).groupBy("_fold").agg(
        F.array(*products).alias("xx"), F.array(*[exact(F.col("_x")[i] * F.col("observed_tmax")) for i in range(size)]).alias("xy")).collect()
    weights = []
    for fold in range(FOLDS):
        others = [r for r in sums if r["_fold"] != fold]
        square = np.array([r.xx for r in others], np.int64).sum(0).reshape(-1, size) if others else np.zeros((size, size))
        target = np.array([r.xy for r in others], np.int64).sum(0) if others else np.zeros(size)
        weights.append(np.linalg.solve(square / 1e6 + 0.01 * np.eye(size), target / 1e6).tolist())
    own = F.get(F.lit(weights), F.col("_fold"))
    estimate = F.aggregate(F.zip_with("_x", own, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    return rows.select("id", "month", "observed_tmax", estimate.alias("estimated_tmax"))
