"""Audits of the observation archive against the station metadata.

All joins against the station list are semi or anti joins on the id, or left
joins against a station list with unique ids, so no observation row is ever
multiplied. The busiest station can hold a large share of all rows; adaptive
execution splits such a skewed join partition at run time, and every
aggregation below is partial (map-side) before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.functions.columns import MICROS_PER_DAY, delay_micros
from wxarchive.operators.versions import KEY, OBSERVATION_COLUMNS
from wxarchive.plans.workspace import saved


def orphans(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Observation rows whose id is not a station id (rows, not stations)."""
    return observations.join(stations.select("id"), "id", "left_anti").select(*OBSERVATION_COLUMNS)


def without_inventory(observations: DataFrame, stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Observation rows whose station is unknown or has no inventory row.

    Inventory rows of ids that are not stations do not rescue a row. The ids with
    inventory are written down first: then both sides of the join come from plain
    exchanges, and adaptive execution can split the partition of a busy station.
    """
    inventoried = saved(stations.select("id").join(inventory.select("id"), "id", "left_semi"), "inventoried-stations")
    return observations.join(inventoried, "id", "left_anti").select(*OBSERVATION_COLUMNS)


def quarantine_labels(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Every observation row with a ``reason`` it is rejected, NULL when accepted.

    Reasons, first match wins: ``null_date``, ``null_value``,
    ``unknown_station``. Station ids are unique, so the left join keeps the
    row count.
    """
    known = stations.select("id", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_known").isNull(), F.lit("unknown_station"))
    )
    return observations.join(known, "id", "left").select(*OBSERVATION_COLUMNS, reason.alias("reason"))


def duplicate_keys(observations: DataFrame) -> DataFrame:
    """(id, date, element) keys with two or more rows and whether the copies disagree.

    A first hash aggregate counts the rows of each distinct value of a key
    (map-side, so exact copies collapse before the shuffle, however many), a
    second one counts the values of the key; both stay on the hash path.
    """
    per_value = (
        observations.where(F.col("date").isNotNull())
        .groupBy(*KEY, "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_value.groupBy(*KEY)
        .agg(
            F.sum("_n").alias("row_count"),
            F.count("value").alias("distinct_values"),
            F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("_nulls"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            *KEY, "row_count", "distinct_values",
            ((F.col("distinct_values") > 1) | ((F.col("_nulls") > 0) & (F.col("distinct_values") > 0)))
            .alias("conflicting"),
        )
    )


def first_last_observation(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Per observed id: known or not, first and last date, rows and distinct elements."""
    per_id = observations.groupBy("id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("element")).cast("long").alias("elements"),
    )
    known = stations.select("id", F.lit(True).alias("_known"))
    return per_id.join(known, "id", "left").select(
        "id", F.coalesce("_known", F.lit(False)).alias("known"), "first_date", "last_date", "rows", "elements"
    )


def inventory_vs_observed(inventory: DataFrame, observations: DataFrame) -> DataFrame:
    """Each inventory (id, element) span against the years present in the observations.

    Observations are first reduced to row counts per (id, element, year), so
    the join meets at most one row per year and key.
    """
    spans = inventory.groupBy("id", "element").agg(
        F.min(F.trim("first_year").try_cast("int")).alias("first_year"),
        F.max(F.trim("last_year").try_cast("int")).alias("last_year"),
    )
    years = (
        observations.where(F.col("date").isNotNull())
        .groupBy("id", "element", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    outside = (F.col("year") < F.col("first_year")) | (F.col("year") > F.col("last_year"))
    return (
        spans.join(years, ["id", "element"], "left")
        .groupBy("id", "element", "first_year", "last_year")
        .agg(
            F.min("year").alias("observed_first_year"),
            F.max("year").alias("observed_last_year"),
            F.coalesce(F.sum(F.when(outside, F.col("n")).otherwise(F.lit(0))), F.lit(0)).cast("long")
            .alias("rows_outside"),
        )
    )


def late_arrivals(observations: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per year of date: rows, rows later than ``threshold_days``, share and longest delay."""
    delay = delay_micros("loaded_at", "date")
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(delay > F.lit(threshold_days * MICROS_PER_DAY)).alias("late_rows"),
            F.max(delay).alias("_max_delay"),
        )
        .select(
            "year", "row_count", "late_rows",
            (F.col("late_rows") / F.col("row_count")).alias("late_share"),
            F.floor(F.col("_max_delay") / F.lit(MICROS_PER_DAY)).cast("int").alias("max_delay_days"),
        )
    )


def quality_flag_shares(observations: DataFrame) -> DataFrame:
    """Rows per (element, quality_flag), NULL flag included, and share of the element's rows."""
    from pyspark.sql import Window

    counts = observations.groupBy("element", "quality_flag").agg(F.count(F.lit(1)).alias("row_count"))
    per_element = Window.partitionBy("element")
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(per_element))
