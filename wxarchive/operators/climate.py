"""Climate summaries built on current daily values.

Every summary starts from :func:`current_values`, so repeated rows and
corrections count once. Runs of days (dry spells, heatwaves, gaps) use the
gaps-and-islands rule: within one station, ``day number - row number`` is
constant along a run of consecutive calendar days. Window partitions are one
station (or station-year) of distinct days, so their size is bounded by the
calendar, not by the number of raw rows. Exact percentiles go through a value
histogram, which is bounded by the number of distinct raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.columns import CORE_ELEMENTS, country_code, reported, to_double
from wxarchive.operators.catalog import country_lookup
from wxarchive.operators.versions import current_values, station_day_values


def _mean(total: str, n: str):
    return F.col(total).cast("double") / F.col(n)


def year_element_summary(observations: DataFrame) -> DataFrame:
    """Per (id, year, element): days, min, max, mean and total of current values."""
    return (
        current_values(observations)
        .groupBy("id", F.year("date").alias("year"), "element")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("total_value"),
        )
        .select("id", "year", "element", "days", "min_value", "max_value",
                _mean("total_value", "days").alias("mean_value"), "total_value")
    )


def annual_precipitation(observations: DataFrame) -> DataFrame:
    """Per station and year: total PRCP, days with a value and wet days."""
    return (
        current_values(observations, ["PRCP"])
        .groupBy("id", F.year("date").alias("year"))
        .agg(
            F.sum("value").alias("total_prcp"),
            F.count(F.lit(1)).alias("days_reported"),
            F.count_if(F.col("value") > 0).alias("wet_days"),
        )
    )


def year_completeness(observations: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Share of the year's days on which a station reported each element.

    The days of a year are bits of six numbers, so repeats count once and a task holds
    one row per station, year and element instead of one per day.
    """
    days = observations.where(F.col("element").isin(list(elements)) & F.col("date").isNotNull() & reported("value"))
    day = F.dayofyear("date") - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day % 64)
    sixths = [F.bit_or(F.when(F.floor(day / 64) == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(6)]
    days_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return (
        days.groupBy("id", F.year("date").alias("year"), "element")
        .agg(sum(F.bit_count(bits) for bits in sixths).cast("long").alias("days_reported"))
        .withColumn("days_in_year", days_in_year)
        .withColumn("completeness", F.col("days_reported") / F.col("days_in_year"))
    )


def _monthly_temperature(observations: DataFrame) -> DataFrame:
    return (
        current_values(observations, ["TMAX", "TMIN"])
        .groupBy("id", "element", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.sum("value").alias("_total"), F.count(F.lit(1)).alias("_n"))
    )


def _normals_from_monthly(monthly: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return (
        monthly.where(F.col("year").between(first_year, last_year))
        .groupBy("id", "element", "month")
        .agg(F.sum("_total").alias("_total"), F.sum("_n").alias("days_used"))
        .select("id", "element", "month", _mean("_total", "days_used").alias("normal"), "days_used")
    )


def monthly_normals(observations: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Mean daily TMAX and TMIN per station and calendar month over the baseline years."""
    return _normals_from_monthly(_monthly_temperature(observations), first_year, last_year)


def monthly_anomalies(observations: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Each station-month's mean temperature against its baseline normal.

    Normals are derived from the monthly sums and counts, so the daily values
    are aggregated once.
    """
    monthly = _monthly_temperature(observations)
    normals = _normals_from_monthly(monthly, first_year, last_year).select("id", "element", "month", "normal")
    return (
        monthly.join(normals, ["id", "element", "month"], "left")
        .select("id", "element", "year", "month", _mean("_total", "_n").alias("monthly_mean"), "normal")
        .withColumn("anomaly", F.col("monthly_mean") - F.col("normal"))
    )


def station_day_wide(observations: DataFrame) -> DataFrame:
    """One row per station-day with a current value per core element."""
    return station_day_values(current_values(observations, CORE_ELEMENTS), CORE_ELEMENTS)


def diurnal_range(observations: DataFrame) -> DataFrame:
    """TMAX - TMIN per station-day where both current values exist; negatives kept."""
    both = station_day_values(current_values(observations, ["TMAX", "TMIN"]), ["TMAX", "TMIN"]).where(
        F.col("tmax").isNotNull() & F.col("tmin").isNotNull()
    )
    return both.withColumn("temperature_range", F.col("tmax") - F.col("tmin"))


def record_extremes(observations: DataFrame) -> DataFrame:
    """Record TMAX (highest), TMIN (lowest) and PRCP (highest) per station.

    Flagged rows are set aside before the latest version is chosen. Values are
    first reduced to a histogram per station and element (count and earliest
    date of each value), then the extreme entry is picked from it.
    """
    unflagged = observations.where(F.col("quality_flag").isNull())
    histogram = (
        current_values(unflagged, ["TMAX", "TMIN", "PRCP"])
        .groupBy("id", "element", "value")
        .agg(F.min("date").alias("first_date"), F.count(F.lit(1)).alias("occurrences"))
    )
    extremity = F.when(F.col("element") == "TMIN", -F.col("value")).otherwise(F.col("value"))
    return (
        histogram.groupBy("id", "element")
        .agg(F.max(F.struct(extremity.alias("_x"), "value", "first_date", "occurrences")).alias("_r"))
        .select("id", "element", F.col("_r.value").alias("record_value"),
                F.col("_r.first_date").alias("record_date"), F.col("_r.occurrences").alias("occurrences"))
    )


def _runs(days: DataFrame, partition: list[str]) -> DataFrame:
    """Label runs of consecutive days within ``partition`` with ``_run``."""
    order = Window.partitionBy(*partition).orderBy("date")
    return days.withColumn("_run", F.unix_date("date") - F.row_number().over(order))


def longest_dry_spell(observations: DataFrame) -> DataFrame:
    """Longest run of consecutive dry (value 0) days per station and year."""
    prcp = current_values(observations, ["PRCP"]).withColumn("year", F.year("date"))
    dry = _runs(prcp.where(F.col("value") == 0), ["id", "year"])
    runs = dry.groupBy("id", "year", "_run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("date").alias("start_date")
    )
    best = runs.groupBy("id", "year").agg(
        F.max(F.struct("length", (-F.unix_date("start_date")).alias("_neg_start"))).alias("_b")
    )
    station_years = prcp.select("id", "year").distinct()
    return station_years.join(best, ["id", "year"], "left").select(
        "id", "year",
        F.coalesce(F.col("_b.length"), F.lit(0)).alias("longest_dry_days"),
        F.date_from_unix_date(-F.col("_b._neg_start")).alias("start_date"),
    )


def heatwaves(observations: DataFrame, threshold: int = 350, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with TMAX >= ``threshold``."""
    hot = _runs(current_values(observations, ["TMAX"]).where(F.col("value") >= threshold), ["id"])
    return (
        hot.groupBy("id", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("value").alias("peak"),
        )
        .where(F.col("days") >= min_days)
        .drop("_run")
    )


def rolling_precipitation(observations: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day PRCP total and count of reported days."""
    trailing = Window.partitionBy("id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return current_values(observations, ["PRCP"]).select(
        "id", "date", F.col("value").alias("prcp"),
        F.sum("value").over(trailing).alias("total_7d"),
        F.count("value").over(trailing).cast("int").alias("days_7d"),
    )


def snow_seasons(observations: DataFrame) -> DataFrame:
    """First and last snowfall day, snow days and total per station and July-June season."""
    snow = current_values(observations, ["SNOW"])
    season = F.year("date") - F.when(F.month("date") < 7, 1).otherwise(0)
    snowy = F.col("value") > 0
    return (
        snow.groupBy("id", season.alias("season"))
        .agg(
            F.min(F.when(snowy, F.col("date"))).alias("first_snow_date"),
            F.max(F.when(snowy, F.col("date"))).alias("last_snow_date"),
            F.count_if(snowy).alias("snow_days"),
            F.sum("value").alias("total_snow"),
        )
        .where(F.col("snow_days") > 0)
    )


def growing_degree_days(observations: DataFrame, base: float = 10.0) -> DataFrame:
    """Yearly sum of max(0, mean of TMAX and TMIN in degrees - base) per station."""
    both = station_day_values(current_values(observations, ["TMAX", "TMIN"]), ["TMAX", "TMIN"]).where(
        F.col("tmax").isNotNull() & F.col("tmin").isNotNull()
    )
    mean_deg = (F.col("tmax") / 10.0 + F.col("tmin") / 10.0) / 2.0
    gdd = F.greatest(F.lit(0.0), mean_deg - F.lit(float(base)))
    return both.groupBy("id", F.year("date").alias("year")).agg(
        F.sum(gdd).alias("gdd_total"), F.count(F.lit(1)).alias("days_used")
    )


def _nearest_rank(histogram: DataFrame, group: list[str], percents: dict[str, int]) -> DataFrame:
    """Nearest-rank percentiles from a (group, value, n) histogram.

    The p-th percentile is the smallest value v with at least p% of the values
    <= v, tested in exact integer arithmetic.
    """
    upto = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = histogram.select(
        *group, "value",
        F.sum("n").over(upto).alias("_cum"),
        F.sum("n").over(Window.partitionBy(*group)).alias("_total"),
    )
    return cumulative.groupBy(*group).agg(
        F.first("_total").alias("_total"),
        *[F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col("value"))).alias(name)
          for name, p in percents.items()],
    )


def precipitation_percentiles(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Nearest-rank 50th, 90th and 99th percentiles of wet-day PRCP per country."""
    wet = current_values(observations, ["PRCP"]).where(F.col("value") > 0)
    per_station = wet.groupBy("id", "value").agg(F.count(F.lit(1)).alias("n"))
    histogram = (
        per_station.join(stations.select("id"), "id", "left_semi")
        .groupBy(country_code("id").alias("country_code"), "value")
        .agg(F.sum("n").alias("n"))
    )
    return _nearest_rank(histogram, ["country_code"], {"p50": 50, "p90": 90, "p99": 99}).select(
        "country_code", F.col("_total").alias("wet_days"), "p50", "p90", "p99"
    )


def extreme_precipitation(observations: DataFrame, percent: int = 99, min_wet_days: int = 100) -> DataFrame:
    """Days whose PRCP exceeds the station's own nearest-rank wet-day percentile."""
    prcp = current_values(observations, ["PRCP"])
    histogram = prcp.where(F.col("value") > 0).groupBy("id", "value").agg(F.count(F.lit(1)).alias("n"))
    thresholds = (
        _nearest_rank(histogram, ["id"], {"threshold": percent})
        .where(F.col("_total") >= min_wet_days)
        .select("id", "threshold")
    )
    return prcp.join(thresholds, "id", "inner").where(F.col("value") > F.col("threshold")).select(
        "id", "date", F.col("value").alias("prcp"), "threshold"
    )


def frost_dates(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Last spring (Jan-Jun) and first autumn (Jul-Dec) frost per northern station and year."""
    frost = current_values(observations, ["TMIN"]).where(F.col("value") < 0)
    per_year = frost.groupBy("id", F.year("date").alias("year")).agg(
        F.max(F.when(F.month("date") <= 6, F.col("date"))).alias("last_spring_frost"),
        F.min(F.when(F.month("date") >= 7, F.col("date"))).alias("first_autumn_frost"),
        F.count(F.lit(1)).alias("frost_days"),
    )
    northern = stations.where(to_double("latitude") >= 0).select("id")
    return per_year.join(northern, "id", "left_semi")


def country_annual_tmax(
    observations: DataFrame, stations: DataFrame, countries: DataFrame, min_days: int = 1
) -> DataFrame:
    """Country-year mean of station-year mean TMAX, each station counted once."""
    station_years = (
        current_values(observations, ["TMAX"])
        .groupBy("id", F.year("date").alias("year"))
        .agg(F.sum("value").alias("_total"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_days)
        .join(stations.select("id"), "id", "left_semi")
    )
    per_country = station_years.groupBy(country_code("id").alias("country_code"), "year").agg(
        F.count(F.lit(1)).alias("stations"), F.avg(_mean("_total", "_n")).alias("mean_tmax")
    )
    return per_country.join(country_lookup(countries), "country_code", "left").select(
        "country_code", "country_name", "year", "stations", "mean_tmax"
    )


def record_gaps(observations: DataFrame, min_gap_days: int = 30) -> DataFrame:
    """Runs of at least ``min_gap_days`` unreported days between reported PRCP days."""
    days = (
        observations.where((F.col("element") == "PRCP") & F.col("date").isNotNull() & reported("value"))
        .select("id", "date")
        .distinct()
    )
    following = F.lead("date").over(Window.partitionBy("id").orderBy("date"))
    return (
        days.withColumn("_next", following)
        .withColumn("gap_days", (F.datediff("_next", "date") - 1).cast("int"))
        .where(F.col("gap_days") >= min_gap_days)
        .select("id", F.date_add("date", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"), "gap_days")
    )


def source_precedence(observations: DataFrame, priority=("7", "N", "W", "Z", "E", "K")) -> DataFrame:
    """One value per (id, date, element) from the best-ranked source.

    Unlisted sources rank after the listed ones, by character. Among rows of
    the chosen source the latest ``loaded_at`` wins, then the greatest value.
    The best row of each source is found first (map-side, so copies collapse
    before the shuffle), then the best source, which also counts the sources.
    """
    priority = list(priority)
    keys = ["id", "date", "element"]
    position = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col("source_flag"))
    rank = F.when(position > 0, position).otherwise(F.lit(len(priority) + 1))
    per_source = (
        observations.where(F.col("date").isNotNull() & F.col("value").isNotNull())
        .groupBy(*keys, "source_flag")
        .agg(F.max(F.struct("loaded_at", "value")).alias("_s"))
    )
    best = F.min(F.struct(rank.alias("_rank"), F.col("source_flag"), F.col("_s")))
    return (
        per_source.groupBy(*keys)
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("sources"))
        .select(
            *keys,
            F.col("_b._s.value").alias("value"),
            F.col("_b.source_flag").alias("source_flag"),
            F.col("_b._s.loaded_at").alias("loaded_at"),
            "sources",
        )
    )


def tmax_on_tmin(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Per country, least-squares line of TMAX on the same day's TMIN."""
    both = (
        station_day_values(current_values(observations, ["TMAX", "TMIN"]), ["TMAX", "TMIN"])
        .where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
        .join(stations.select("id"), "id", "left_semi")
    )
    x, y = F.col("tmin").cast("double"), F.col("tmax").cast("double")
    return (
        both.groupBy(country_code("id").alias("country_code"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_r2(y, x).alias("r2"),
            F.min("tmin").alias("_lo"),
            F.max("tmin").alias("_hi"),
        )
        .where((F.col("n") >= 3) & (F.col("_lo") < F.col("_hi")))
        .select("country_code", "n", "slope", "intercept", "r2")
    )


def value_outliers(observations: DataFrame, limit: float = 5.0) -> DataFrame:
    """Current TMAX and TMIN values far from their station's usual values for the month.

    Per (id, element, calendar month): the median m of the values and the
    median absolute deviation MAD (medians of an even count are the mean of
    the two middle values). The score is |value - m| / (1.4826 * MAD); values
    scoring above ``limit`` with MAD > 0 are returned. A group holds at most one
    value per calendar day, so both medians are taken over one window partition.
    """
    group = Window.partitionBy("id", "element", "_month")
    values = current_values(observations, ["TMAX", "TMIN"]).withColumn("_month", F.month("date"))
    centred = values.withColumn("median", F.median("value").over(group)).withColumn(
        "_dev", F.abs(F.col("value") - F.col("median")))
    scored = centred.withColumn("_mad", F.median("_dev").over(group)).withColumn(
        "score", F.col("_dev") / (F.lit(1.4826) * F.col("_mad")))
    return scored.where((F.col("_mad") > 0) & (F.col("score") > limit)).select(
        "id", "date", "element", "value", "median", "score")
