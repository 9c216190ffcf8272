"""Extremes of single years: rain to design for, and the standard yearly climate indices."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.columns import reported
from wxarchive.operators.versions import current_values, latest_versions

#: Chances per year that the returned levels are exceeded with: once in 10, 50 and 100 years.
CHANCES = {"level_10": 1 / 10, "level_50": 1 / 50, "level_100": 1 / 100}

#: Values of the Riemann zeta function at 2 to 6.
ZETA = (1.6449340668482264, 1.2020569031595943, 1.0823232337111382, 1.0369277551433699, 1.0173430619844491)


def _log_gamma_1p(k: np.ndarray) -> np.ndarray:
    """log(Gamma(1 + k)), by its series where k is small, so that it keeps its relative precision."""
    small = -np.euler_gamma * k + sum(z * (-k) ** n / n for n, z in enumerate(ZETA, 2))
    return np.where(np.abs(k) < 1e-3, small, [math.lgamma(1 + x) for x in np.maximum(k, -1 + 1e-15)])


def _over_k(power: np.ndarray, k: np.ndarray, limit: np.ndarray | float) -> np.ndarray:
    """``(1 - exp(power)) / k``, or its limit where k is 0."""
    return np.where(k == 0, limit, -np.expm1(power) / np.where(k == 0, 1, k))


def return_levels(mean: np.ndarray, scale: np.ndarray, skewness: np.ndarray) -> pd.DataFrame:
    """Levels of the generalised extreme-value distribution with the given L-moments.

    ``skewness`` is the third L-moment over the second. It falls from 1 to -1 as the
    shape k grows from -1, so halving the interval finds k to full precision.
    """
    low, high = np.full(len(mean), -1.0), np.full(len(mean), 200.0)
    for _ in range(70):
        k = (low + high) / 2
        ratio = _over_k(-k * math.log(3), k, math.log(3)) / _over_k(-k * math.log(2), k, math.log(2))
        above = 2 * ratio - 3 > skewness
        low, high = np.where(above, k, low), np.where(above, high, k)
    k = (low + high) / 2
    log_gamma = _log_gamma_1p(k)
    spread = scale / (_over_k(-k * math.log(2), k, math.log(2)) * np.exp(log_gamma))
    centre = mean - spread * _over_k(log_gamma, k, np.euler_gamma)
    logs = {name: math.log(-math.log1p(-chance)) for name, chance in CHANCES.items()}
    return pd.DataFrame({name: centre + spread * _over_k(k * log, k, -log) for name, log in logs.items()})


def rain_return_levels(observations: DataFrame, min_days: int = 1, min_years: int = 10) -> DataFrame:
    """Daily rain that each station exceeds once in 10, 50 and 100 years, in tenths of mm.

    A generalised extreme-value distribution is fitted to the greatest PRCP value of
    each year with at least ``min_days`` values, by L-moments, which a single freak
    value sways less than ordinary moments. Flagged values are left out. ``years``
    counts the years; levels are NULL for fewer than ``min_years`` of them, or where
    all of their maxima, or all but one, are equal.
    """
    rain = latest_versions(observations.where("element = 'PRCP'")).where(reported("value") & F.col("quality_flag").isNull())
    greatest = rain.groupBy("id", F.year("date").alias("year")).agg(
        F.max("value").cast("long").alias("x"), F.count(F.lit(1)).alias("days")).where(F.col("days") >= min_days)
    own = Window.partitionBy("id")
    i = F.row_number().over(own.orderBy("x")) - 1
    ranked = greatest.select("id", "x", i.alias("i"), F.min("x").over(own).alias("least"), F.max("x").over(own).alias("most"))
    sums = ranked.groupBy("id").agg(
        F.count(F.lit(1)).alias("years"), F.sum("x").alias("s0"), F.sum(F.col("i") * F.col("x")).alias("s1"),
        F.sum(F.col("i") * (F.col("i") - 1) * F.col("x")).alias("s2"),
        F.greatest(F.count_if(F.col("x") == F.col("least")), F.count_if(F.col("x") == F.col("most"))).alias("alike"))
    n = F.col("years")
    b0, b1, b2 = F.col("s0") / n, F.col("s1") / (n * (n - 1)), F.col("s2") / (n * (n - 1) * (n - 2))
    fits = (n >= max(3, min_years)) & (F.col("alike") < n - 1)
    moments = sums.select("id", "years", *[F.when(fits, m).alias(name) for name, m in (
        ("mean", b0), ("scale", 2 * b1 - b0), ("skewness", (6 * b2 - 6 * b1 + b0) / (2 * b1 - b0)))])

    @F.pandas_udf(", ".join(f"{name} double" for name in CHANCES))
    def levels(mean: pd.Series, scale: pd.Series, skewness: pd.Series) -> pd.DataFrame:
        return return_levels(mean.to_numpy(float), scale.to_numpy(float), skewness.to_numpy(float))

    fitted = moments.withColumn("_levels", levels("mean", "scale", "skewness"))
    return fitted.select("id", "years", *[F.when(F.col("mean").isNotNull(), F.col(f"_levels.{name}")).alias(name) for name in CHANCES])


def annual_indices(observations: DataFrame) -> DataFrame:
    """Frost, heat, heavy rain and wet spells of each station and year.

    Thresholds are in tenths: frost days have TMIN below 0, icing days TMAX below 0,
    summer days TMAX over 25 degrees, tropical nights TMIN over 20 degrees, heavy rain
    days at least 20 mm, wet days at least 1 mm. Spells and five-day sums stay within
    the year. A column is NULL if the year has no value of its element.
    """
    # All further steps are within a station's year, so its values are dealt out once, to many tasks that each sort few.
    tasks = int(observations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = current_values(observations, ["TMAX", "TMIN", "PRCP"]).select(
        "id", "element", F.year("date").alias("year"), F.unix_date("date").alias("day"), "value").repartition(tasks, "id", "year")
    day, own = F.col("day"), Window.partitionBy("id", "year", "element").orderBy("day")
    wet = (F.col("element") == "PRCP") & (F.col("value") >= 10)
    goes_on = F.lag(F.when(wet, day)).over(own) == day - 1
    values = values.withColumn("five_days", F.sum("value").over(own.rangeBetween(-4, 0))).withColumn(
        "begins", F.when(wet & ~F.coalesce(goes_on, F.lit(False)), day))
    spell = F.when(wet, day - F.max("begins").over(own.rowsBetween(Window.unboundedPreceding, 0)) + 1)

    has = lambda element: F.count_if(F.col("element") == element) > 0
    days = lambda element, holds: F.when(has(element), F.count_if((F.col("element") == element) & holds))
    value = F.col("value")
    return values.withColumn("spell", spell).groupBy("id", "year").agg(
        days("TMIN", value < 0).alias("frost_days"), days("TMAX", value < 0).alias("icing_days"),
        days("TMAX", value > 250).alias("summer_days"), days("TMIN", value > 200).alias("tropical_nights"),
        days("PRCP", value >= 200).alias("heavy_rain_days"), F.avg(F.when(wet, value)).alias("wet_day_intensity"),
        F.when(has("PRCP"), F.coalesce(F.max("spell"), F.lit(0))).alias("longest_wet_spell"),
        F.max(F.when(F.col("element") == "PRCP", F.col("five_days"))).alias("max_5day_prcp"))
