"""Storms: heavy rain on neighbouring stations and days, joined into events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.functions.geo import chord_for_km, haversine_km, unit_vector
from wxarchive.operators.components import connected_components
from wxarchive.operators.geo import placed_stations
from wxarchive.operators.versions import current_values
from wxarchive.plans.workspace import saved


def storm_events(observations: DataFrame, stations: DataFrame, min_prcp: int = 100, radius_km: float = 200.0) -> DataFrame:
    """One row per storm: its first and last day, heavy days, stations and peak.

    A station's day is heavy if its current PRCP is at least ``min_prcp``. Heavy days at
    most one day and ``radius_km`` apart belong to one storm, and so do chains of them.

    Rain falls on many stations of a region at once, so pairs of heavy days are never
    listed. Cubes over the unit sphere are so small that all heavy days of a cube and date
    belong together; only such groups are linked. Two groups need one pair of
    places within reach. One place of each often is such a pair; only the other
    groups that met exchange all their places, and the search ends at the first pair.
    """
    side = max(chord_for_km(radius_km) * (1 - 1e-9), 1e-12) / math.sqrt(3)
    cube = F.array(*[F.floor(axis / side) for axis in unit_vector("latitude", "longitude")])
    points = placed_stations(stations).select("id", "latitude", "longitude", cube.alias("cube"))
    heavy = saved(current_values(observations, ["PRCP"]).where(F.col("value") >= min_prcp).join(points, "id"), "heavy-days")
    groups = saved(
        heavy.groupBy("cube", "date").agg(
            F.concat_ws(" ", F.col("date").cast("string"), F.min("id")).alias("first"),
            F.collect_set(F.struct("latitude", "longitude")).alias("places")),
        "heavy-groups",
    )

    cubes = heavy.select("cube").distinct()
    steps = F.sequence(F.lit(-2), F.lit(2))  # farther cubes are out of reach
    near = cubes
    for axis in "xyz":
        near = near.withColumn(axis, F.explode(steps))
    near = near.select("cube", F.array(*[F.col("cube")[i] + F.col(axis) for i, axis in enumerate("xyz")]).alias("other"))
    near = near.join(cubes.withColumnRenamed("cube", "other"), "other", "left_semi")

    spots = groups.select("cube", "date", "first", F.col("places")[0].alias("spot"))
    days = F.when(F.col("other") > F.col("cube"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    ahead = spots.join(near, "cube").withColumn("_days", F.explode(days)).select(
        F.col("first").alias("src"), F.col("spot").alias("here"), F.col("cube").alias("_from"), F.col("other").alias("cube"),
        F.date_add("date", F.col("_days")).alias("date"))
    reach = lambda a, b: haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) <= radius_km
    met = saved(ahead.join(spots, ["cube", "date"]).select(
        "src", F.col("first").alias("dst"), ((F.col("_from") == F.col("cube")) | reach(F.col("here"), F.col("spot"))).alias("linked")), "heavy-neighbours")
    places = lambda end, name: groups.select(F.col("first").alias(end), F.col("places").alias(name))
    within = F.exists("here", lambda a: F.exists("there", lambda b: reach(a, b)))
    searched = met.where(~F.col("linked")).join(places("src", "here"), "src").join(places("dst", "there"), "dst").where(within)
    links = met.where("linked").unionByName(searched.select("src", "dst", "linked")).select("src", "dst")
    storms = connected_components(links)

    members = groups.select("cube", "date", "first").join(storms.withColumnRenamed("id", "first"), "first", "left").select(
        "cube", "date", F.coalesce("label", "first").alias("storm"))
    start, peak = F.min(F.struct("date", "id")), F.min(F.struct(-F.col("value"), "date", "id"))
    return heavy.join(members, ["cube", "date"]).groupBy("storm").agg(
        start.alias("start"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("heavy_days"),
        F.count_distinct("id").alias("stations"), F.max("value").alias("max_prcp"), peak.alias("peak"),
    ).select(F.col("start.date").alias("first_date"), F.col("start.id").alias("first_id"), "last_date", "heavy_days", "stations", "max_prcp",
             F.col("peak.date").alias("peak_date"), F.col("peak.id").alias("peak_id"))
