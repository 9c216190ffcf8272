"""Counting questions over the observation archive and the rainfall ranking.

Each question is one aggregation pass. Country-level answers first reduce the
observations per station and year (partial aggregation absorbs even the
busiest station), and only then meet the station list; a mean is carried as an
exact integer sum and a count so that it is never an average of averages.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.columns import CORE_ELEMENTS, country_code, reported, to_double
from wxarchive.operators.catalog import country_lookup

DEFAULT_YEAR_RANGES = ((2015, 2015), (2021, 2021), (2015, 2021))
EXTRACT_COLUMNS = (
    "id", "latitude", "longitude", "date", "element", "value", "measurement_flag", "quality_flag", "source_flag",
    "observation_time",
)


def count_by_year_ranges(observations: DataFrame, ranges: Sequence[tuple[int, int]] = DEFAULT_YEAR_RANGES) -> DataFrame:
    """Rows whose year of date lies in each inclusive range, plus all rows (NULL bounds).

    All counts come from a single pass over the table.
    """
    year = F.year("date")
    counts = observations.agg(
        *[F.count_if(year.between(a, b)).alias(f"_r{i}") for i, (a, b) in enumerate(ranges)],
        F.count(F.lit(1)).alias("_all"),
    )
    rows = [F.struct(F.lit(a).cast("int").alias("first_year"), F.lit(b).cast("int").alias("last_year"),
                     F.col(f"_r{i}").alias("row_count")) for i, (a, b) in enumerate(ranges)]
    rows.append(F.struct(F.lit(None).cast("int").alias("first_year"), F.lit(None).cast("int").alias("last_year"),
                         F.col("_all").alias("row_count")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def element_counts(observations: DataFrame, elements: Iterable[str] = CORE_ELEMENTS) -> DataFrame:
    """Rows per element for the given elements, repeats and NULL values included."""
    return (
        observations.where(F.col("element").isin(list(elements)))
        .groupBy("element")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def unpaired(observations: DataFrame, present: str = "TMIN", absent: str = "TMAX") -> DataFrame:
    """Station-days with a ``present`` row and no ``absent`` row (presence only).

    A NULL date is one station-day per id. Two boolean flags keep the
    aggregation on the hash path.
    """
    return (
        observations.where(F.col("element").isin(present, absent))
        .groupBy("id", "date")
        .agg(F.bool_or(F.col("element") == present).alias("_p"), F.bool_or(F.col("element") == absent).alias("_a"))
        .where(F.col("_p") & ~F.col("_a"))
        .select("id", "date")
    )


def unpaired_summary(station_days: DataFrame) -> DataFrame:
    """One row: number of station-days and of distinct stations among them."""
    return station_days.agg(
        F.count(F.lit(1)).alias("station_days"), F.count_distinct("id").alias("stations")
    )


def inverted_days(observations: DataFrame) -> DataFrame:
    """Station-days whose greatest TMIN exceeds the least TMAX (valid values only)."""
    valid = observations.where(
        F.col("element").isin("TMAX", "TMIN") & F.col("date").isNotNull() & reported("value")
    )
    return (
        valid.groupBy("id", "date")
        .agg(
            F.min(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
            F.max(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
        )
        .where(F.col("tmin") > F.col("tmax"))
    )


def country_extract(
    observations: DataFrame, stations: DataFrame, country: str, elements: Iterable[str] = ("TMIN", "TMAX")
) -> DataFrame:
    """Observation rows of one country's known stations for ``elements``, with coordinates.

    The prefix test on the id reaches the Parquet scan on both sides.
    """
    in_country = F.col("id").startswith(country)
    coords = stations.where(in_country).select(
        "id", to_double("latitude").alias("latitude"), to_double("longitude").alias("longitude")
    )
    rows = observations.where(in_country & F.col("element").isin(list(elements)))
    return rows.join(coords, "id", "inner").select(*EXTRACT_COLUMNS)


def extract_coverage(extract: DataFrame) -> DataFrame:
    """One row: rows of an extract and the number of distinct years present."""
    return extract.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.year("date")).alias("distinct_years")
    )


def mean_by_country_year(
    observations: DataFrame, stations: DataFrame, countries: DataFrame, element: str = "PRCP"
) -> DataFrame:
    """Plain mean of ``element`` values per country and year, over rows.

    Every row counts (repeats, zeros and -9999 included); NULL values are
    skipped. The country comes from the station list, so rows of unknown
    stations pool in a NULL country, and a NULL date forms a NULL year.
    """
    per_station_year = (
        observations.where(F.col("element") == element)
        .groupBy("id", F.year("date").alias("year"))
        .agg(F.sum("value").alias("_total"), F.count("value").alias("_n"))
    )
    known = stations.select("id", country_code("id").alias("country_code"))
    per_country_year = (
        per_station_year.join(known, "id", "left")
        .groupBy("country_code", "year")
        .agg(F.sum("_total").alias("_total"), F.sum("_n").alias("_n"))
    )
    mean = F.when(F.col("_n") > 0, F.col("_total").cast("double") / F.col("_n"))
    return per_country_year.join(country_lookup(countries), "country_code", "left").select(
        "country_code", "country_name", "year", mean.alias("average_rainfall")
    )


def rainfall_order() -> list:
    """Highest mean first (NULL means last), then code and year with NULL first."""
    return [
        F.col("average_rainfall").desc_nulls_last(),
        F.col("country_code").asc_nulls_first(),
        F.col("year").asc_nulls_first(),
    ]


def top_country_years(means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest means, ties broken by code then year, with their rank."""
    top = means.orderBy(*rainfall_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*rainfall_order())).alias("rank"),
        "country_code", "country_name", "year", "average_rainfall",
    )


def rank_within_year(means: DataFrame) -> DataFrame:
    """Rank countries by mean within each year; ties share a rank and leave gaps."""
    valid = means.where(
        F.col("country_code").isNotNull() & F.col("year").isNotNull() & F.col("average_rainfall").isNotNull()
    )
    by_year = Window.partitionBy("year").orderBy(F.col("average_rainfall").desc())
    return valid.select("year", "country_code", "average_rainfall", F.rank().over(by_year).alias("rank"))


def year_over_year(means: DataFrame) -> DataFrame:
    """Each country's mean against the same country's mean of the previous calendar year."""
    valid = means.where(F.col("country_code").isNotNull() & F.col("year").isNotNull())
    by_country = Window.partitionBy("country_code").orderBy("year")
    previous = F.when(F.lag("year").over(by_country) == F.col("year") - 1, F.lag("average_rainfall").over(by_country))
    return valid.select("country_code", "year", "average_rainfall", previous.alias("previous_rainfall")).withColumn(
        "change", F.col("average_rainfall") - F.col("previous_rainfall")
    )
