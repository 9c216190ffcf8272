"""Station catalog and questions about the station metadata.

The metadata tables hold trimmed text in which a blank field is ``""``. The
catalog types them once (coordinates and elevation as doubles, blanks as
NULL), attaches the country and state names and a per-station summary of the
inventory, and the station questions are small filters and aggregates over it.

Lookup tables (countries, states) are keyed by unique two-character codes, so
they can never hold more than a few thousand rows and are always broadcast.
Station-sized inputs are joined without hints: Spark measures them at run time
(adaptive execution) and only broadcasts what is actually small.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.columns import (
    CORE_ELEMENTS,
    blank_as_null,
    country_code,
    is_blank,
    to_double,
    to_int,
)

STATION_COLUMNS = (
    "id", "latitude", "longitude", "elevation", "state", "name", "gsn_flag", "hcn_crn_flag", "wmo_id",
)
CATALOG_COLUMNS = STATION_COLUMNS + (
    "country_code", "country_name", "state_name", "start_year", "end_year", "element_count", "core_element_count",
)


def typed_stations(stations: DataFrame) -> DataFrame:
    """Stations with numeric coordinates and elevation and blank text as NULL."""
    return stations.select(
        F.col("id"),
        to_double("latitude").alias("latitude"),
        to_double("longitude").alias("longitude"),
        to_double("elevation").alias("elevation"),
        *[blank_as_null(c).alias(c) for c in ("state", "name", "gsn_flag", "hcn_crn_flag", "wmo_id")],
    )


def country_lookup(countries: DataFrame) -> DataFrame:
    """Countries as a broadcast lookup of ``country_code`` to ``country_name``."""
    return F.broadcast(countries.select(F.col("code").alias("country_code"), F.col("name").alias("country_name")))


def with_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_code`` (first two characters of the id) and its name, NULL if unlisted."""
    return stations.withColumn("country_code", country_code("id")).join(
        country_lookup(countries), "country_code", "left"
    )


def with_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_name`` for the station's state code, whatever its country."""
    lookup = F.broadcast(states.select(F.col("code").alias("_state_code"), F.col("name").alias("state_name")))
    return stations.join(lookup, F.col("state") == F.col("_state_code"), "left").drop("_state_code")


def inventory_profile(inventory: DataFrame, core: Iterable[str] = CORE_ELEMENTS) -> DataFrame:
    """One row per inventory id: year span, sorted distinct elements and counts.

    ``start_year`` and ``end_year`` compare the years as numbers. Repeated
    inventory rows count once. The element set of one station is bounded by
    the number of element codes, so collecting it is safe.
    """
    core_array = F.array(*[F.lit(e) for e in core])
    return (
        inventory.groupBy("id")
        .agg(
            F.min(to_int("first_year")).alias("start_year"),
            F.max(to_int("last_year")).alias("end_year"),
            F.sort_array(F.collect_set("element")).alias("elements"),
        )
        .withColumn("element_count", F.size("elements").cast("long"))
        .withColumn("core_element_count", F.size(F.array_intersect("elements", core_array)).cast("long"))
    )


def build_catalog(
    stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Every station with country, state, active years and element counts.

    The inventory summary is NULL for a station without inventory rows, and
    ``core_element_count`` is NULL (not 0) when the station collects no core
    element. Inventory ids that are not stations are ignored.
    """
    profile = inventory_profile(inventory).select(
        "id", "start_year", "end_year", "element_count",
        F.nullif(F.col("core_element_count"), F.lit(0)).alias("core_element_count"),
    )
    enriched = with_state(with_country(typed_stations(stations), countries), states)
    return enriched.join(profile, "id", "left").select(*CATALOG_COLUMNS)


def station_spans(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """``id, start_year, end_year`` of stations that have inventory rows."""
    spans = inventory.groupBy("id").agg(
        F.min(to_int("first_year")).alias("start_year"),
        F.max(to_int("last_year")).alias("end_year"),
    )
    return stations.select("id").join(spans, "id", "inner")


def active_in(stations: DataFrame, inventory: DataFrame, year: int) -> DataFrame:
    """Stations whose inventory span (all elements together) covers ``year``."""
    return station_spans(stations, inventory).where(F.lit(year).between(F.col("start_year"), F.col("end_year")))


def active_per_year(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Number of stations active in each year from the first start to the last end.

    Each span contributes +1 at its start and -1 after its end; a running sum
    over the (few hundred) distinct years gives the count, so the work does not
    grow with the length of the spans.
    """
    spans = station_spans(stations, inventory).where(
        F.col("start_year").isNotNull() & F.col("end_year").isNotNull() & (F.col("start_year") <= F.col("end_year"))
    )
    deltas = (
        spans.select(F.explode(F.array(
            F.struct(F.col("start_year").alias("year"), F.lit(1).alias("delta")),
            F.struct((F.col("end_year") + 1).alias("year"), F.lit(-1).alias("delta")),
        )).alias("e"))
        .groupBy(F.col("e.year").alias("year"))
        .agg(F.sum("e.delta").alias("delta"))
    )
    years = spans.agg(F.min("start_year").alias("lo"), F.max("end_year").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("year")
    )
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        years.join(deltas, "year", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            F.coalesce(F.sum(F.coalesce("delta", F.lit(0))).over(running), F.lit(0)).cast("long").alias("active_stations"),
        )
    )


def count_by_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Station count for every listed country; NULL for a country without stations."""
    counts = stations.groupBy(country_code("id").alias("code")).agg(F.count(F.lit(1)).alias("station_count"))
    return countries.join(counts, "code", "left").select("code", "name", "station_count")


def count_by_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Station count for every listed state, whatever the country; NULL when none."""
    counts = (
        stations.where(~is_blank("state"))
        .groupBy(F.col("state").alias("code"))
        .agg(F.count(F.lit(1)).alias("station_count"))
    )
    return states.join(counts, "code", "left").select("code", "name", "station_count")


def network_summary(stations: DataFrame) -> DataFrame:
    """One row: stations in GSN, in HCN and in CRN (0 when none)."""
    return stations.agg(
        F.count_if(F.trim("gsn_flag") == "GSN").alias("gsn"),
        F.count_if(F.trim("hcn_crn_flag") == "HCN").alias("hcn"),
        F.count_if(F.trim("hcn_crn_flag") == "CRN").alias("crn"),
    )


def multi_network(stations: DataFrame) -> DataFrame:
    """Stations flagged both for GSN and for HCN or CRN (one shared column)."""
    return stations.where(~is_blank("gsn_flag") & ~is_blank("hcn_crn_flag")).select("id", "gsn_flag", "hcn_crn_flag")


def missing_wmo(stations: DataFrame) -> DataFrame:
    """Stations whose WMO id is blank, with their name (NULL if blank)."""
    return stations.where(is_blank("wmo_id")).select("id", F.when(~is_blank("name"), F.col("name")).alias("name"))


def southern_hemisphere(stations: DataFrame) -> DataFrame:
    """Stations whose numeric latitude is below 0."""
    return stations.select("id", to_double("latitude").alias("latitude")).where(F.col("latitude") < 0)


def territories_of(stations: DataFrame, countries: DataFrame, name_text: str, code: str) -> DataFrame:
    """Stations of countries whose name contains ``name_text`` but whose code is not ``code``."""
    lookup = country_lookup(countries).where(
        F.col("country_name").contains(name_text) & (F.col("country_code") != code)
    )
    return stations.select("id", country_code("id").alias("country_code")).join(lookup, "country_code", "inner").select(
        "id", "country_code", "country_name"
    )


def collecting_all(inventory: DataFrame, elements: Iterable[str] = CORE_ELEMENTS) -> DataFrame:
    """Inventory ids with at least one row for every one of ``elements``."""
    elements = list(elements)
    flags = [F.bool_or(F.col("element") == e).alias(f"_has{i}") for i, e in enumerate(elements)]
    every = reduce(lambda a, b: a & b, [F.col(f"_has{i}") for i in range(len(elements))])
    return inventory.where(F.col("element").isin(elements)).groupBy("id").agg(*flags).where(every).select("id")


def collecting_only(inventory: DataFrame, element: str = "PRCP") -> DataFrame:
    """Inventory ids whose distinct elements are exactly ``{element}``."""
    return (
        inventory.groupBy("id")
        .agg(F.bool_and(F.col("element") == element).alias("_only"))
        .where(F.col("_only"))
        .select("id")
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeated rows included."""
    rows = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)


def element_coverage(
    stations: DataFrame, inventory: DataFrame, countries: DataFrame, elements: Iterable[str] = CORE_ELEMENTS
) -> DataFrame:
    """Distinct stations of each country collecting each of ``elements``."""
    collected = (
        inventory.where(F.col("element").isin(list(elements)))
        .select("id", "element")
        .distinct()
        .join(stations.select("id"), "id", "left_semi")
    )
    counts = collected.groupBy(country_code("id").alias("country_code"), "element").agg(
        F.count(F.lit(1)).alias("stations")
    )
    return counts.join(country_lookup(countries), "country_code", "left").select(
        "country_code", "country_name", "element", "stations"
    )


def co_located(stations: DataFrame) -> DataFrame:
    """Coordinate pairs held by two or more stations, with the sorted ids."""
    typed = stations.select("id", to_double("latitude").alias("latitude"), to_double("longitude").alias("longitude"))
    return (
        typed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("station_count"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("station_count") >= 2)
    )
