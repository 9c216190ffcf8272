"""Jobs over the station metadata: the catalog export and station questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxarchive.operators import catalog as cat
from wxarchive.plans.workspace import job_path
from wxarchive.sources.sinks import write_export
from wxarchive.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def station_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """The enriched station catalog, 16 columns, one row per station."""
    return cat.build_catalog(_t(spark, root, "stations"), _t(spark, root, "countries"),
                             _t(spark, root, "states"), _t(spark, root, "inventory"))


def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build the catalog and write it as the headerless CSV catalog export in 4 parts."""
    catalog = station_catalog_table(spark, root)
    catalog, _ = write_export(catalog, job_path(spark, "exports", "catalog"), parts=4)
    return catalog


STATION_CATALOG_SQL = """
WITH prof AS (
  SELECT id, min(TRY_CAST(trim(first_year) AS INTEGER)) AS start_year,
         max(TRY_CAST(trim(last_year) AS INTEGER)) AS end_year,
         CAST(count(DISTINCT element) AS BIGINT) AS element_count,
         CAST(NULLIF(count(DISTINCT CASE WHEN element IN ('PRCP','SNOW','SNWD','TMAX','TMIN') THEN element END), 0)
              AS BIGINT) AS core_element_count
  FROM inventory GROUP BY id)
SELECT s.id,
       TRY_CAST(trim(s.latitude) AS DOUBLE) AS latitude, TRY_CAST(trim(s.longitude) AS DOUBLE) AS longitude,
       TRY_CAST(trim(s.elevation) AS DOUBLE) AS elevation,
       NULLIF(trim(s.state), '') AS state, NULLIF(trim(s.name), '') AS name,
       NULLIF(trim(s.gsn_flag), '') AS gsn_flag, NULLIF(trim(s.hcn_crn_flag), '') AS hcn_crn_flag,
       NULLIF(trim(s.wmo_id), '') AS wmo_id,
       substring(s.id, 1, 2) AS country_code, c.name AS country_name, st.name AS state_name,
       p.start_year, p.end_year, p.element_count, p.core_element_count
FROM stations s
LEFT JOIN countries c ON c.code = substring(s.id, 1, 2)
LEFT JOIN states st ON st.code = NULLIF(trim(s.state), '')
LEFT JOIN prof p ON p.id = s.id
"""


def station_inventory_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per inventory id: year span, sorted distinct elements and core element count."""
    return cat.inventory_profile(_t(spark, root, "inventory")).select(
        "id", "start_year", "end_year", "elements", "element_count", "core_element_count"
    )


STATION_INVENTORY_PROFILE_SQL = """
SELECT id, min(TRY_CAST(trim(first_year) AS INTEGER)) AS start_year,
       max(TRY_CAST(trim(last_year) AS INTEGER)) AS end_year,
       list_sort(list(DISTINCT element)) AS elements,
       CAST(count(DISTINCT element) AS BIGINT) AS element_count,
       CAST(count(DISTINCT CASE WHEN element IN ('PRCP','SNOW','SNWD','TMAX','TMIN') THEN element END) AS BIGINT)
         AS core_element_count
FROM inventory GROUP BY id
"""


def stations_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Station count per listed country, exported as headerless CSV in 2 parts."""
    counts = cat.count_by_country(_t(spark, root, "stations"), _t(spark, root, "countries"))
    counts, _ = write_export(counts, job_path(spark, "exports", "countries"), parts=2)
    return counts


STATIONS_PER_COUNTRY_SQL = """
SELECT c.code, c.name, n.station_count
FROM countries c
LEFT JOIN (SELECT substring(id, 1, 2) AS code, count(*) AS station_count FROM stations GROUP BY 1) n
  ON n.code = c.code
"""


def stations_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Station count per listed state, exported as headerless CSV in 2 parts."""
    counts = cat.count_by_state(_t(spark, root, "stations"), _t(spark, root, "states"))
    counts, _ = write_export(counts, job_path(spark, "exports", "states"), parts=2)
    return counts


STATIONS_PER_STATE_SQL = """
SELECT st.code, st.name, n.station_count
FROM states st
LEFT JOIN (SELECT state AS code, count(*) AS station_count FROM stations
           WHERE trim(state) <> '' GROUP BY 1) n ON n.code = st.code
"""


def metadata_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four metadata tables."""
    return cat.table_counts({name: _t(spark, root, name) for name in ("stations", "countries", "states", "inventory")})


METADATA_TABLE_COUNTS_SQL = """
SELECT 'stations' AS table_name, count(*) AS row_count FROM stations
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'states', count(*) FROM states
UNION ALL SELECT 'inventory', count(*) FROM inventory
"""


def stations_missing_wmo(spark: SparkSession, root: str) -> DataFrame:
    """Stations with a blank WMO id."""
    return cat.missing_wmo(_t(spark, root, "stations"))


STATIONS_MISSING_WMO_SQL = """
SELECT id, CASE WHEN trim(name) <> '' THEN name END AS name FROM stations
WHERE wmo_id IS NULL OR trim(wmo_id) = ''
"""


def network_membership_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stations in GSN, HCN and CRN."""
    return cat.network_summary(_t(spark, root, "stations"))


NETWORK_MEMBERSHIP_COUNTS_SQL = """
SELECT CAST(count_if(trim(gsn_flag) = 'GSN') AS BIGINT) AS gsn,
       CAST(count_if(trim(hcn_crn_flag) = 'HCN') AS BIGINT) AS hcn,
       CAST(count_if(trim(hcn_crn_flag) = 'CRN') AS BIGINT) AS crn
FROM stations
"""


def multi_network_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations in GSN and also in HCN or CRN."""
    return cat.multi_network(_t(spark, root, "stations"))


MULTI_NETWORK_STATIONS_SQL = """
SELECT id, gsn_flag, hcn_crn_flag FROM stations
WHERE trim(gsn_flag) <> '' AND trim(hcn_crn_flag) <> ''
"""


def stations_active_in_year(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Stations whose inventory span covers ``year`` (default 2020)."""
    return cat.active_in(_t(spark, root, "stations"), _t(spark, root, "inventory"), year)


STATIONS_ACTIVE_IN_YEAR_SQL = """
SELECT s.id, p.start_year, p.end_year FROM stations s
JOIN (SELECT id, min(TRY_CAST(trim(first_year) AS INTEGER)) AS start_year,
             max(TRY_CAST(trim(last_year) AS INTEGER)) AS end_year FROM inventory GROUP BY id) p ON p.id = s.id
WHERE p.start_year <= 2020 AND 2020 <= p.end_year
"""


def active_stations_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Stations active in each year between the first start and the last end."""
    return cat.active_per_year(_t(spark, root, "stations"), _t(spark, root, "inventory"))


ACTIVE_STATIONS_PER_YEAR_SQL = """
WITH spans AS (
  SELECT s.id, min(TRY_CAST(trim(i.first_year) AS INTEGER)) AS start_year,
         max(TRY_CAST(trim(i.last_year) AS INTEGER)) AS end_year
  FROM stations s JOIN inventory i ON i.id = s.id GROUP BY s.id),
years AS (SELECT CAST(unnest(range(min(start_year), max(end_year) + 1)) AS INTEGER) AS year FROM spans)
SELECT y.year, CAST(count(sp.id) AS BIGINT) AS active_stations
FROM years y LEFT JOIN spans sp ON sp.start_year <= y.year AND y.year <= sp.end_year
GROUP BY y.year
"""


def southern_hemisphere_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations with a numeric latitude below 0."""
    return cat.southern_hemisphere(_t(spark, root, "stations"))


SOUTHERN_HEMISPHERE_STATIONS_SQL = """
SELECT id, TRY_CAST(trim(latitude) AS DOUBLE) AS latitude FROM stations
WHERE TRY_CAST(trim(latitude) AS DOUBLE) < 0
"""


def territory_stations(spark: SparkSession, root: str, name_text: str = "Norvania", code: str = "NV") -> DataFrame:
    """Stations of the dependent territories of a country (default Norvania, NV)."""
    return cat.territories_of(_t(spark, root, "stations"), _t(spark, root, "countries"), name_text, code)


TERRITORY_STATIONS_SQL = """
SELECT s.id, c.code AS country_code, c.name AS country_name
FROM stations s JOIN countries c ON c.code = substring(s.id, 1, 2)
WHERE contains(c.name, 'Norvania') AND c.code <> 'NV'
"""


def stations_all_core_elements(spark: SparkSession, root: str) -> DataFrame:
    """Inventory ids that collect all five core elements."""
    return cat.collecting_all(_t(spark, root, "inventory"))


STATIONS_ALL_CORE_ELEMENTS_SQL = """
SELECT id FROM inventory WHERE element IN ('PRCP','SNOW','SNWD','TMAX','TMIN')
GROUP BY id HAVING count(DISTINCT element) = 5
"""


def stations_precipitation_only(spark: SparkSession, root: str) -> DataFrame:
    """Inventory ids whose only element is PRCP."""
    return cat.collecting_only(_t(spark, root, "inventory"), "PRCP")


STATIONS_PRECIPITATION_ONLY_SQL = """
SELECT id FROM inventory GROUP BY id HAVING bool_and(element = 'PRCP')
"""


def country_element_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stations of each country collecting each core element."""
    return cat.element_coverage(_t(spark, root, "stations"), _t(spark, root, "inventory"),
                                _t(spark, root, "countries"))


COUNTRY_ELEMENT_COVERAGE_SQL = """
SELECT substring(s.id, 1, 2) AS country_code, c.name AS country_name, i.element,
       CAST(count(DISTINCT s.id) AS BIGINT) AS stations
FROM stations s JOIN inventory i ON i.id = s.id
LEFT JOIN countries c ON c.code = substring(s.id, 1, 2)
WHERE i.element IN ('PRCP','SNOW','SNWD','TMAX','TMIN')
GROUP BY 1, 2, 3
"""


def co_located_stations(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates shared by two or more stations, with the sorted ids."""
    return cat.co_located(_t(spark, root, "stations"))


CO_LOCATED_STATIONS_SQL = """
SELECT TRY_CAST(trim(latitude) AS DOUBLE) AS latitude, TRY_CAST(trim(longitude) AS DOUBLE) AS longitude,
       count(*) AS station_count, list_sort(list(id)) AS ids
FROM stations
WHERE TRY_CAST(trim(latitude) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(longitude) AS DOUBLE) IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""
