"""Weather where people need it: at places and dates of a table, and as one long record per place."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.geo import haversine_km
from wxarchive.operators.geo import haversine_of_arrays, placed_stations, proximity_clusters
from wxarchive.operators.versions import current_values
from wxarchive.plans.workspace import saved


#: Places of one date that are searched by one task; more are dealt out to several.
PLACES_PER_BLOCK = 100_000


def _nearest_reports(elements: list[str]):
    """A ``mapInPandas`` function finding each place's nearest report of every element.

    Rows come by date and block, the reports first, by id. Only these are held; the
    places after them pass in batches.
    """

    def vectors(rows: pd.DataFrame) -> np.ndarray:
        lat, lon = np.radians(rows["latitude"].to_numpy(float)), np.radians(rows["longitude"].to_numpy(float))
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    def nearest(places: pd.DataFrame, reports: pd.DataFrame) -> np.ndarray:
        spots, others, found = vectors(places), vectors(reports).T, []
        step = max(1, 4_000_000 // len(reports))
        for start in range(0, len(places), step):
            closeness = spots[start:start + step] @ others
            # Rounding can swap reports that are about equally near, so those are told apart by their distance.
            place, report = np.nonzero(closeness >= closeness.max(axis=1, keepdims=True) - 1e-12)
            here, there = places.iloc[start + place], reports.iloc[report]
            km = haversine_of_arrays(*[side[c].to_numpy(float) for side in (here, there) for c in ("latitude", "longitude")])
            order = np.lexsort((report, km, place))
            found.append(report[order][np.unique(place[order], return_index=True)[1]])
        return np.concatenate(found)

    def find(frames):
        current, held = None, []
        for frame in frames:
            for key, rows in frame.groupby(["date", "block"], sort=False):
                if key != current:
                    current, held = key, []
                is_place = rows["element"].isna()
                held.append(rows[~is_place])
                places = rows[is_place]
                if places.empty:
                    continue
                held = [pd.concat(held)]
                answer = places[["date", "latitude", "longitude"]].reset_index(drop=True)
                for e in elements:
                    reports = held[0][held[0]["element"] == e]
                    best = reports.iloc[nearest(places, reports)] if len(reports) else reports.reindex(range(len(places)))
                    for c, kind in (("value", "Int32"), ("latitude", "Float64"), ("longitude", "Float64")):
                        answer[f"{e}_{c}"] = best[c].astype(kind).array
                yield answer

    return find


def weather_at(
    places: DataFrame, observations: DataFrame, stations: DataFrame, elements: Iterable[str] = ("TMAX", "TMIN", "PRCP")
) -> DataFrame:
    """``places`` with the day's weather: for each element its value and ``<element>_km``, how far away it was measured.

    ``places`` has ``date, latitude, longitude`` and any other columns. Each element's
    value comes from the nearest station that reported it that day, at equal distance
    from the smallest id. Both columns are NULL if no station did, or if the date
    or position is NULL; no row of ``places`` is lost or doubled.

    Each different place and date is searched once. It meets the reports of its date in
    one task, where they are compared as arrays, so pairs never become rows. A date with
    very many places is dealt out in blocks, each with a copy of the date's reports.
    """
    elements, spot = list(elements), ["date", "latitude", "longitude"]
    spots = places.select(*spot).dropna().distinct()
    dates = spots.groupBy("date").agg(F.ceil(F.count(F.lit(1)) / PLACES_PER_BLOCK).cast("int").alias("blocks"))
    reports = current_values(observations, elements).join(placed_stations(stations), "id").join(dates, "date").select(
        *spot, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "element", "id", "value")
    asked = spots.join(dates, "date").select(*spot, F.pmod(F.xxhash64("latitude", "longitude"), "blocks").cast("int").alias("block"))
    together = reports.unionByName(asked, allowMissingColumns=True).repartition("date", "block").sortWithinPartitions(
        "date", "block", F.col("element").isNull(), "id")
    found = together.mapInPandas(_nearest_reports(elements), "date date, latitude double, longitude double, " + ", ".join(
        f"{e}_value int, {e}_latitude double, {e}_longitude double" for e in elements))
    weather = [c for e in elements for c in (
        F.col(f"{e}_value").alias(e.lower()), haversine_km("latitude", "longitude", f"{e}_latitude", f"{e}_longitude").alias(f"{e.lower()}_km"))]
    answers = found.select(*spot, *weather)
    return places.join(answers, spot, "left").select(*[places[c] for c in places.columns], *[answers[c] for c in answers.columns[3:]])


def _joining_order(stations: pd.DataFrame) -> pd.DataFrame:
    """The order in which one place's stations join its record, from the days that each has values on."""
    ids = np.sort(stations["id"].unique())
    parts = {part: i for i, part in enumerate(stations["part"].unique())}
    days = np.zeros((len(ids), len(parts), 4096), np.uint8)
    for row, part, bits in zip(np.searchsorted(ids, stations["id"]), stations["part"], stations["days"]):
        days[row, parts[part]] = np.frombuffer(bits, np.uint8)
    days = days.reshape(len(ids), -1).view(np.uint64)
    size = np.bitwise_count(days).sum(axis=1, dtype=np.int64)
    left, record, order = np.arange(len(ids)), np.zeros(days.shape[1], np.uint64), []
    while len(left):
        shared = np.bitwise_count(days[left] & record).sum(axis=1, dtype=np.int64)
        at = np.lexsort((left, -size[left], -shared))[0]
        order.append(left[at])
        record |= days[left[at]]
        left = np.delete(left, at)
    return pd.DataFrame({"place_id": stations["place_id"].iloc[0], "element": stations["element"].iloc[0],
                         "id": ids[order], "rank": np.arange(len(ids))})


def _shifts(overlaps: pd.DataFrame) -> pd.DataFrame:
    """What is added to each joining station of one place, from its overlaps with those before it."""
    shifts: dict[int, float] = {}
    for rank, group in overlaps.sort_values(["rank", "before"]).groupby("rank"):
        raised = sum(n * shifts.get(before, 0.0) for before, n in zip(group["before"], group["days"]))
        shifts[rank] = float((group["difference"].sum() + raised) / group["days"].sum())
    return pd.DataFrame({"place_id": overlaps["place_id"].iloc[0], "element": overlaps["element"].iloc[0],
                         "rank": list(shifts), "shift": list(shifts.values())})


def place_records(values: DataFrame, stations: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """One long record per place and element: ``place_id, element, date, value, source_id, shift``.

    ``values`` has one ``value`` per ``id, element, date``. Stations chained by links of at
    most ``radius_km`` are one place, named by its smallest id; a station without a
    position is a place of its own. The record starts as the station with most
    values. The one that shares most dates with the record joins next, shifted by the
    mean difference on those dates (0 if there are none), and fills the missing dates.

    Every date's value comes from the first station to join that has one, so the values
    themselves are only grouped by date. One task sees a place's stations as a few
    kilobytes of day bits each, and later the sums of their overlaps, never their values.
    A station alone at its place is its record, so its values are returned as they are.
    """
    clusters = saved(proximity_clusters(stations, radius_km).select("id", F.col("cluster_id").alias("place_id")), "places")
    joined = clusters.join(clusters.groupBy("place_id").agg((F.count(F.lit(1)) > 1).alias("joined")), "place_id")
    everything = saved(values.join(joined, "id", "left").select(
        F.coalesce("place_id", "id").alias("place_id"), "element", "id", "date", "value", F.coalesce("joined", F.lit(False)).alias("joined")), "placed-values")
    alone, placed = everything.where(~F.col("joined")), everything.where("joined").drop("joined")
    place, day = ["place_id", "element"], F.unix_date("date") + 1_000_000  # bit numbers begin at 1
    # Values are smaller than the bits that each task would make of its share of them, so they are dealt out first.
    bits = placed.repartition(*place, "id").groupBy(*place, "id", F.bitmap_bucket_number(day).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("days"))
    # A place takes long for its few bytes, so places go to a fixed number of tasks, not one for so many bytes.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = bits.repartition(tasks, *place).groupBy(*place).applyInPandas(_joining_order, "place_id string, element string, id string, rank int")

    first = F.min(F.struct("rank", "value")).over(Window.partitionBy(*place, "date"))
    ranked = saved(placed.join(order, [*place, "id"]).withColumn("first", first), "ranked-values")
    overlaps = ranked.where(F.col("rank") > F.col("first.rank")).groupBy(*place, "rank", F.col("first.rank").alias("before")).agg(
        F.sum(F.col("first.value") - F.col("value")).alias("difference"), F.count(F.lit(1)).alias("days"))
    shifts = overlaps.repartition(tasks, *place).groupBy(*place).applyInPandas(_shifts, "place_id string, element string, rank int, shift double")
    shift = F.coalesce("shift", F.lit(0.0))
    records = ranked.where(F.col("rank") == F.col("first.rank")).join(shifts, [*place, "rank"], "left").withColumn("shift", shift)
    return records.unionByName(alone.withColumn("shift", F.lit(0.0)), allowMissingColumns=True).select(
        *place, "date", (F.col("value") + F.col("shift")).alias("value"), F.col("id").alias("source_id"), "shift")
