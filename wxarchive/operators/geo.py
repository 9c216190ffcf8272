"""Station geography: pair distances, nearest neighbours, radius searches, clusters.

Distances follow the haversine rule of :func:`wxarchive.functions.haversine_km`
(R = 6373 km).

All-pairs output is inherently quadratic, so :func:`pair_distances` spreads it
over a grid of (row block, column block) join keys: every station is copied
once per block, and each task meets only two blocks, never one whole country.

Every other search avoids all-pairs work with a grid over the unit vectors of
the stations (see :mod:`wxarchive.functions.geo`): an equi-join of each point's
27 neighbouring cubes with the points' home cubes finds every pair closer than
the cube side. Searches whose answer can be far away (nearest neighbour,
closest pairs) run level by level with cubes growing by ``growth`` and stop as
soon as the answer found is provably within the current cube side. Stations at
identical coordinates are reduced first to the few smallest ids per coordinate
(Spark keeps that top-n per task before shuffling), so a coordinate shared by
very many stations never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.columns import EARTH_RADIUS_KM, to_double
from wxarchive.functions.geo import chord_for_km, haversine_km, km_for_chord, unit_vector
from wxarchive.operators.components import connected_components

Metric = Callable[[Column, Column, Column, Column], Column]

# Relative margin kept between a cube side and the distance it guarantees.
_MARGIN = 1e-9


def station_points(stations: DataFrame) -> DataFrame:
    """``id, latitude, longitude`` of stations with numeric coordinates."""
    return stations.select(
        "id", to_double("latitude").alias("latitude"), to_double("longitude").alias("longitude")
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def placed_stations(stations: DataFrame) -> DataFrame:
    """:func:`station_points` that lie on the globe: latitude within 90 and longitude within 180 degrees."""
    return station_points(stations).where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def vectorized_metric(fn) -> Metric:
    """Turn a NumPy function ``fn(lat1, lon1, lat2, lon2) -> array`` into a column metric.

    The function runs on Arrow batches in a pandas UDF, never row by row. Pairs
    with a missing coordinate get NULL and are kept from it.
    """

    @F.pandas_udf("double")
    def _metric(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        sides = pd.concat([a, b, c, d], axis=1).astype("float64")
        known = sides.notna().all(axis=1).to_numpy()
        out = np.full(len(sides), np.nan)
        if known.any():
            out[known] = fn(*sides.to_numpy()[known].T)
        return pd.Series(out).astype("Float64").where(known, pd.NA)

    return lambda lat1, lon1, lat2, lon2: _metric(lat1, lon1, lat2, lon2)


def haversine_of_arrays(lat1, lon1, lat2, lon2):
    """Great-circle distance in km between points given as arrays of degrees."""
    a, b, c, d = np.radians([lat1, lon1, lat2, lon2])
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def pair_blocks(stations_in_country: int, per_block: int = 1000) -> int:
    """Number of hash blocks so that one block holds about ``per_block`` stations."""
    return max(1, -(-stations_in_country // per_block))


def pair_distances(
    stations: DataFrame, country: str, metric: Metric | None = None, blocks: int | None = None
) -> DataFrame:
    """Every unordered pair of one country's stations (id1 < id2) with its distance.

    Coordinates are doubles (blank gives NULL, and so a NULL distance). Pairs
    are formed on an equi-join of block keys: a station of block a is sent to
    keys (a, j) as left side and (i, a) as right side for j >= a and i <= a, so
    that each pair of blocks meets in exactly one key and one task computes at
    most one block times one block of pairs. By default the number of blocks
    follows the country's station count (about a thousand stations a block).
    """
    metric = metric or haversine_km
    in_country = stations.where(F.col("id").startswith(country))
    if blocks is None:
        blocks = pair_blocks(in_country.count())
    pts = in_country.select(
        "id", to_double("latitude").alias("lat"), to_double("longitude").alias("lon")
    ).withColumn("_b", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = pts.select(
        F.col("id").alias("id1"), F.col("lat").alias("latitude1"), F.col("lon").alias("longitude1"),
        F.col("_b").alias("_b1"), F.explode(F.filter(others, lambda j: j >= F.col("_b"))).alias("_b2"),
    )
    right = pts.select(
        F.col("id").alias("id2"), F.col("lat").alias("latitude2"), F.col("lon").alias("longitude2"),
        F.col("_b").alias("_b2"), F.explode(F.filter(others, lambda i: i <= F.col("_b"))).alias("_b1"),
    )
    joined = left.join(right, ["_b1", "_b2"]).where((F.col("_b1") < F.col("_b2")) | (F.col("id1") < F.col("id2")))
    swap = F.col("id1") > F.col("id2")

    def pick(a: str, b: str) -> Column:
        return F.when(swap, F.col(b)).otherwise(F.col(a))

    ordered = joined.select(
        pick("id1", "id2").alias("id1"), pick("latitude1", "latitude2").alias("latitude1"),
        pick("longitude1", "longitude2").alias("longitude1"), pick("id2", "id1").alias("id2"),
        pick("latitude2", "latitude1").alias("latitude2"), pick("longitude2", "longitude1").alias("longitude2"),
    )
    return ordered.withColumn("distance", metric(F.col("latitude1"), F.col("longitude1"),
                                                 F.col("latitude2"), F.col("longitude2")))


def _cells(points: DataFrame, side: float) -> DataFrame:
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    return points.select(
        "*",
        F.floor(x / side).alias("_cx"), F.floor(y / side).alias("_cy"), F.floor(z / side).alias("_cz"),
    )


def _neighbour_cells(points: DataFrame, side: float) -> DataFrame:
    """Each point once per cube of its 3x3x3 neighbourhood that the unit sphere passes through, as ``_cx, _cy, _cz``."""
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    home = _cells(points, side)
    # Along an axis, cube c reaches from c to c + 1 sides; other cubes hold no point.
    axes = [F.col(c) for c in ("_cx", "_cy", "_cz")]
    nearest = sum(F.pow(F.greatest(F.lit(0), c, -c - 1) * side, 2) for c in axes)
    farthest = sum(F.pow(F.greatest(c + 1, -c) * side, 2) for c in axes)
    return (
        home.withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .withColumn("_cx", F.col("_cx") + F.col("_dx")).withColumn("_cy", F.col("_cy") + F.col("_dy"))
        .withColumn("_cz", F.col("_cz") + F.col("_dz")).drop("_dx", "_dy", "_dz")
        .where((nearest <= 1 + _MARGIN) & (farthest >= 1 - _MARGIN))
    )


def _prefixed(df: DataFrame, suffix: str, keep: tuple[str, ...] = ("_cx", "_cy", "_cz")) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keep else f"{c}{suffix}") for c in df.columns])


def candidate_pairs(points: DataFrame, side: float, left: DataFrame | None = None, on: tuple[str, ...] = ()) -> DataFrame:
    """Pairs (id1 from ``left`` or ``points``, id2 from ``points``) in neighbouring cubes.

    Returns ``id1, latitude1, longitude1, id2, latitude2, longitude2, distance``
    for every pair closer than chord ``side`` and some farther ones. Both sides of a
    pair have equal values in the columns ``on``, which are returned too.

    Points are many times more once they stand in all their cubes, which a plan's size
    estimates don't see. A merge join keeps either side from being broadcast.
    """
    keys = ("_cx", "_cy", "_cz", *on)
    probe = _prefixed(_neighbour_cells(left if left is not None else points, side), "1", keys)
    build = _prefixed(_cells(points, side), "2", keys)
    joined = probe.hint("merge").join(build, list(keys)).drop("_cx", "_cy", "_cz")
    return joined.withColumn(
        "distance", haversine_km("latitude1", "longitude1", "latitude2", "longitude2")
    )


def _reach(radius_km: float) -> float:
    """A cube side with which neighbouring cubes hold every pair at most ``radius_km`` apart."""
    return chord_for_km(radius_km) * (1 + _MARGIN) + 1e-12


def others_within(points: DataFrame, radius_km: float, left: DataFrame | None = None) -> DataFrame:
    """Pairs of a point of ``left`` (all ``points`` by default) and any other point at most ``radius_km`` away."""
    return candidate_pairs(points, _reach(radius_km), left).where((F.col("id1") != F.col("id2")) & (F.col("distance") <= radius_km))


def pairs_within(points: DataFrame, radius_km: float) -> DataFrame:
    """Unordered pairs (id1 < id2) of points at most ``radius_km`` apart."""
    return others_within(points, radius_km).where(F.col("id1") < F.col("id2"))


def _smallest_ids_per_place(points: DataFrame, n: int) -> DataFrame:
    """Points whose id is among the ``n`` smallest at their exact coordinates."""
    place = Window.partitionBy("latitude", "longitude").orderBy("id")
    return points.withColumn("_rn", F.row_number().over(place)).where(F.col("_rn") <= n).drop("_rn")


def _start_side(start_km: float) -> float:
    return chord_for_km(start_km)


def mean_spacing_km(n: int, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Typical distance between ``n`` points spread evenly over the sphere."""
    import math

    return math.sqrt(4 * math.pi * radius_km * radius_km / max(n, 1))


def nearest_neighbours(
    points: DataFrame, start_km: float | None = None, growth: float = 4.0, checkpoint: bool = True
) -> DataFrame:
    """For every point, the nearest other point (ties to the smallest id) and its distance.

    Candidates are the two smallest ids of each coordinate, which is enough:
    a point's nearest other point is either a co-located one (distance 0) or
    the smallest id of its nearest coordinate. The first cube side is a quarter
    of the mean spacing of the points; queries still unanswered at one level
    move to a level with cubes ``growth`` times larger. A chord of 2 covers the
    whole sphere, so the search always ends. Each level's answers are
    checkpointed, which keeps the lineage short and a lost executor cheap.
    """
    if start_km is None:
        start_km = mean_spacing_km(points.count()) / 4
    candidates = _smallest_ids_per_place(points, 2)
    if checkpoint:
        candidates = candidates.checkpoint()
    pending = points
    results = []
    side = _start_side(start_km)
    while True:
        final = side >= 2.0
        side = min(side, 2.0 + 1e-9)
        guaranteed = km_for_chord(side) * (1 - _MARGIN)
        pairs = candidate_pairs(candidates, side, left=pending).where(F.col("id1") != F.col("id2"))
        best = pairs.groupBy("id1").agg(F.min(F.struct("distance", "id2")).alias("_b")).select(
            F.col("id1").alias("id"), F.col("_b.id2").alias("neighbour_id"), F.col("_b.distance").alias("distance")
        )
        if not final:
            best = best.where(F.col("distance") <= guaranteed)
        if checkpoint:
            best = best.checkpoint()
        results.append(best)
        if final:
            break
        pending = pending.join(best.select("id"), "id", "left_anti")
        if pending.isEmpty():
            break
        side *= growth
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def closest_pairs(points: DataFrame, k: int = 1, start_km: float = 1.0, growth: float = 8.0) -> DataFrame:
    """The ``k`` closest pairs (id1 < id2), ties by id1 then id2, ranked from 1.

    At each level the pairs found within the guaranteed distance are complete
    up to that distance, so once ``k`` of them exist the top ``k`` is exact.
    Only the ``k + 1`` smallest ids of each coordinate can be among the answer.
    """
    members = _smallest_ids_per_place(points, k + 1).checkpoint()
    side = _start_side(start_km)
    while True:
        final = side >= 2.0
        side = min(side, 2.0 + 1e-9)
        guaranteed = km_for_chord(side) * (1 - _MARGIN)
        pairs = candidate_pairs(members, side).where(F.col("id1") < F.col("id2"))
        if not final:
            pairs = pairs.where(F.col("distance") <= guaranteed)
        order = [F.col("distance"), F.col("id1"), F.col("id2")]
        top = pairs.orderBy(*order).limit(k)
        if final or top.count() >= k:
            return top.select(
                F.row_number().over(Window.orderBy(*order)).alias("rank"), "id1", "id2", "distance"
            )
        side *= growth


def within_radius(stations: DataFrame, latitude: float, longitude: float, radius_km: float) -> DataFrame:
    """Stations with numeric coordinates at most ``radius_km`` from a point."""
    d = haversine_km(F.lit(float(latitude)), F.lit(float(longitude)), F.col("latitude"), F.col("longitude"))
    return station_points(stations).select("id", d.alias("distance")).where(F.col("distance") <= radius_km)


def proximity_clusters(stations: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Connected components of stations linked when at most ``radius_km`` apart.

    Stations at the same coordinates are always linked, so the graph is built
    on one vertex per coordinate (its smallest id) and expanded afterwards.
    """
    pts = station_points(stations)
    place = pts.groupBy("latitude", "longitude").agg(F.min("id").alias("vertex"))
    reps = place.select(F.col("vertex").alias("id"), "latitude", "longitude")
    edges = pairs_within(reps, radius_km).select(F.col("id1").alias("src"), F.col("id2").alias("dst"))
    labels = connected_components(edges).select(F.col("id").alias("vertex"), "label")
    membership = pts.join(place, ["latitude", "longitude"]).join(labels, "vertex", "left").withColumn(
        "cluster_id", F.coalesce("label", "vertex"))
    sizes = membership.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return membership.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")


def coordinate_mismatch(inventory: DataFrame, stations: DataFrame) -> DataFrame:
    """Inventory (id, element) whose coordinates differ from the station's, or one side is NULL."""
    inv = inventory.select(
        "id", "element", to_double("latitude").alias("inventory_latitude"),
        to_double("longitude").alias("inventory_longitude"),
    )
    st = stations.select(
        "id", to_double("latitude").alias("station_latitude"), to_double("longitude").alias("station_longitude")
    )
    same = F.col("inventory_latitude").eqNullSafe(F.col("station_latitude")) & F.col(
        "inventory_longitude").eqNullSafe(F.col("station_longitude"))
    return (
        inv.join(st, "id", "inner")
        .where(~same)
        .withColumn("distance", haversine_km("inventory_latitude", "inventory_longitude",
                                             "station_latitude", "station_longitude"))
        .distinct()
    )


def tmax_gap_fill(current: DataFrame, stations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Estimate missing TMAX from other stations within ``radius_km`` that reported it that day.

    ``current`` holds current values (id, date, element, value). Targets are
    station-days with a TMIN and no TMAX. The estimate is the
    inverse-distance-squared weighted mean of donor TMAX values, or the plain
    mean of the donors at distance 0 when there are any.

    Targets meet the reports of their date in neighbouring cubes, so only stations
    that have something to give are paired, however dense the network is.
    """
    day = current.where(F.col("element").isin("TMAX", "TMIN")).groupBy("id", "date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.max(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    ).join(station_points(stations), "id")
    targets = day.where(F.col("tmin").isNotNull() & F.col("tmax").isNull()).drop("tmax", "tmin")
    donors = day.where(F.col("tmax").isNotNull()).drop("id", "tmin")
    offers = candidate_pairs(donors, _reach(radius_km), targets, ("date",)).where(F.col("distance") <= radius_km).select(
        F.col("id1").alias("id"), "date", "distance", F.col("tmax2").alias("tmax"))
    at_zero = F.col("distance") == 0
    weight = F.lit(1.0) / F.pow(F.col("distance"), 2)
    agg = offers.groupBy("id", "date").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(at_zero).alias("_zero"),
        F.avg(F.when(at_zero, F.col("tmax").cast("double"))).alias("_zero_mean"),
        F.sum(F.when(~at_zero, weight * F.col("tmax"))).alias("_wv"),
        F.sum(F.when(~at_zero, weight)).alias("_w"),
    )
    estimate = F.when(F.col("_zero") > 0, F.col("_zero_mean")).otherwise(F.col("_wv") / F.col("_w"))
    return agg.select("id", "date", estimate.alias("tmax_estimate"), "donors")

