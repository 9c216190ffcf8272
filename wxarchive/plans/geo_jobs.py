"""Jobs over station positions: distances, neighbours, radius searches and clusters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.operators import geo, storms
from wxarchive.operators.versions import current_values
from wxarchive.plans.sql import CURRENT_VALUES_SQL, haversine_sql
from wxarchive.plans.workspace import ensure_checkpoint_dir, job_path
from wxarchive.sources.sinks import write_export
from wxarchive.sources.tables import read_table

PAIR_ORDER = ("distance", "id1", "id2")


def country_pair_distance_rows(spark: SparkSession, root: str, country: str = "TK", metric=None) -> DataFrame:
    """Every pair of one country's stations with its distance (not exported)."""
    return geo.pair_distances(read_table(spark, root, "stations"), country, metric)


def country_pair_distances(spark: SparkSession, root: str) -> DataFrame:
    """All 'TK' station pairs, exported as headerless CSV in 2 parts ordered by distance, id1, id2."""
    pairs = country_pair_distance_rows(spark, root)
    pairs, _ = write_export(pairs, job_path(spark, "exports", "distances"), parts=2, order_by=list(PAIR_ORDER))
    return pairs


def station_pair_distances_udf(
    spark: SparkSession, root: str, country: str = "TK", metric: Callable = geo.haversine_of_arrays
) -> DataFrame:
    """One country's station pairs with the distance by a user's ``metric``, beside the built-in one.

    ``metric`` takes four NumPy arrays (latitude and longitude of the first and the
    second station) and returns one distance per pair; it never sees a pair with a
    missing coordinate.
    """
    pairs = country_pair_distance_rows(spark, root, country).withColumnRenamed("distance", "native_distance")
    sides = ("latitude1", "longitude1", "latitude2", "longitude2")
    return pairs.withColumn("distance", geo.vectorized_metric(metric)(*map(F.col, sides))).select(
        "id1", "latitude1", "longitude1", "id2", "latitude2", "longitude2", "distance", "native_distance")


_PTS = ("(SELECT id, TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lon "
        "FROM stations)")

COUNTRY_PAIR_DISTANCES_SQL = f"""
SELECT a.id AS id1, a.lat AS latitude1, a.lon AS longitude1, b.id AS id2, b.lat AS latitude2, b.lon AS longitude2,
       {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance
FROM {_PTS} a JOIN {_PTS} b ON a.id < b.id
WHERE starts_with(a.id, 'TK') AND starts_with(b.id, 'TK')
"""


STATION_PAIR_DISTANCES_UDF_SQL = f"SELECT *, distance AS native_distance FROM ({COUNTRY_PAIR_DISTANCES_SQL})"


def closest_station_pair(spark: SparkSession, root: str, country: str = "TK", k: int = 1) -> DataFrame:
    """The ``k`` closest pairs of one country's stations (default 'TK', k = 1)."""
    ensure_checkpoint_dir(spark)
    pts = geo.station_points(read_table(spark, root, "stations")).where(F.col("id").startswith(country))
    return geo.closest_pairs(pts, k)


CLOSEST_STATION_PAIR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distance, id1, id2) AS INTEGER) AS rank, id1, id2, distance
FROM ({COUNTRY_PAIR_DISTANCES_SQL}) WHERE distance IS NOT NULL
QUALIFY rank <= 1
"""


def stations_within_radius(
    spark: SparkSession, root: str, latitude: float = 38.4137, longitude: float = -101.2276, radius_km: float = 250.0
) -> DataFrame:
    """Stations within 250 km of (38.4137, -101.2276)."""
    return geo.within_radius(read_table(spark, root, "stations"), latitude, longitude, radius_km)


STATIONS_WITHIN_RADIUS_SQL = f"""
SELECT id, distance FROM (
  SELECT id, {haversine_sql('38.4137', '-101.2276', 'lat', 'lon')} AS distance FROM {_PTS}
  WHERE lat IS NOT NULL AND lon IS NOT NULL)
WHERE distance <= 250
"""


def nearest_neighbour_station(spark: SparkSession, root: str) -> DataFrame:
    """Every station's nearest other station, across all countries."""
    ensure_checkpoint_dir(spark)
    return geo.nearest_neighbours(geo.station_points(read_table(spark, root, "stations")))


NEAREST_NEIGHBOUR_STATION_SQL = f"""
WITH p AS (SELECT * FROM {_PTS} WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT id, neighbour_id, distance FROM (
  SELECT a.id, b.id AS neighbour_id, {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance
  FROM p a JOIN p b ON a.id <> b.id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) = 1
"""


def station_proximity_clusters(spark: SparkSession, root: str, radius_km: float = 25.0) -> DataFrame:
    """Clusters of stations chained by links of at most 25 km."""
    ensure_checkpoint_dir(spark)
    return geo.proximity_clusters(read_table(spark, root, "stations"), radius_km)


STATION_PROXIMITY_CLUSTERS_SQL = f"""
WITH RECURSIVE p AS (SELECT * FROM {_PTS} WHERE lat IS NOT NULL AND lon IS NOT NULL),
e AS (SELECT a.id AS src, b.id AS dst FROM p a JOIN p b
      ON {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 25),
r(src, dst) AS (SELECT id, id FROM p UNION SELECT r.src, e.dst FROM r JOIN e ON e.src = r.dst)
SELECT src AS id, min(dst) AS cluster_id, count(*) AS cluster_size FROM r GROUP BY src
"""


def inventory_coordinate_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Inventory entries whose coordinates disagree with the station list."""
    return geo.coordinate_mismatch(read_table(spark, root, "inventory"), read_table(spark, root, "stations"))


INVENTORY_COORDINATE_MISMATCH_SQL = f"""
SELECT DISTINCT i.id, i.element, i.lat AS inventory_latitude, i.lon AS inventory_longitude,
       s.lat AS station_latitude, s.lon AS station_longitude,
       {haversine_sql('i.lat', 'i.lon', 's.lat', 's.lon')} AS distance
FROM (SELECT id, element, TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lon
      FROM inventory) i
JOIN {_PTS} s ON s.id = i.id
WHERE i.lat IS DISTINCT FROM s.lat OR i.lon IS DISTINCT FROM s.lon
"""


def neighbour_tmax_gap_fill(spark: SparkSession, root: str, radius_km: float = 100.0) -> DataFrame:
    """TMAX estimates for station-days with TMIN only, from stations within 100 km."""
    obs = read_table(spark, root, "observations")
    return geo.tmax_gap_fill(current_values(obs, ["TMAX", "TMIN"]), read_table(spark, root, "stations"), radius_km)


NEIGHBOUR_TMAX_GAP_FILL_SQL = f"""
WITH p AS (SELECT * FROM {_PTS} WHERE lat IS NOT NULL AND lon IS NOT NULL),
links AS (SELECT a.id, b.id AS donor, {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS d
          FROM p a JOIN p b ON a.id <> b.id),
near AS (SELECT * FROM links WHERE d <= 100),
day AS (SELECT id, date, max(value) FILTER (WHERE element = 'TMAX') AS tmax,
               max(value) FILTER (WHERE element = 'TMIN') AS tmin
        FROM ({CURRENT_VALUES_SQL}) WHERE element IN ('TMAX', 'TMIN') GROUP BY id, date),
offers AS (
  SELECT t.id, t.date, n.d, dn.tmax FROM day t JOIN near n ON n.id = t.id
  JOIN day dn ON dn.id = n.donor AND dn.date = t.date AND dn.tmax IS NOT NULL
  WHERE t.tmin IS NOT NULL AND t.tmax IS NULL)
SELECT id, date,
       CASE WHEN count_if(d = 0) > 0 THEN avg(tmax) FILTER (WHERE d = 0)
            ELSE sum(tmax / (d * d)) / sum(1 / (d * d)) END AS tmax_estimate,
       count(*) AS donors
FROM offers GROUP BY id, date
"""


def storm_events(spark: SparkSession, root: str, min_prcp: int = 100, radius_km: float = 200.0) -> DataFrame:
    """Storms: days with 10 mm of rain or more, chained over neighbouring days and stations within 200 km."""
    return storms.storm_events(read_table(spark, root, "observations"), read_table(spark, root, "stations"), min_prcp, radius_km)
