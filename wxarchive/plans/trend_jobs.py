"""Jobs on how the archive and the climate it records change over time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wxarchive.operators import extremes, sketches, trends
from wxarchive.operators.versions import release_changes
from wxarchive.plans.sql import CURRENT_VALUES_SQL, LATEST_VERSIONS_SQL
from wxarchive.plans.workspace import fresh_path, saved
from wxarchive.sources.tables import read_table

CUR = f"({CURRENT_VALUES_SQL})"


def archive_release_diff(
    spark: SparkSession,
    root: str,
    old_time: datetime = datetime(2015, 1, 1, tzinfo=timezone.utc),
    new_time: datetime = datetime(2021, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Values added and revised between two states of the archive, to explain why a report's figures moved."""
    return release_changes(read_table(spark, root, "observations"), old_time, new_time)


def _state_sql(day: str) -> str:
    return LATEST_VERSIONS_SQL.replace("WHERE date IS NOT NULL", f"WHERE date IS NOT NULL AND loaded_at <= TIMESTAMP '{day}'")


ARCHIVE_RELEASE_DIFF_SQL = f"""
SELECT n.id, n.date, n.element, CASE WHEN o.id IS NULL THEN 'added' ELSE 'revised' END AS change,
       o.value AS old_value, n.value AS new_value, o.quality_flag AS old_quality_flag, n.quality_flag AS new_quality_flag
FROM ({_state_sql("2021-01-01")}) n LEFT JOIN ({_state_sql("2015-01-01")}) o ON o.id = n.id AND o.date = n.date AND o.element = n.element
WHERE o.id IS NULL OR o.value IS DISTINCT FROM n.value OR o.quality_flag IS DISTINCT FROM n.quality_flag
"""


def station_temperature_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Usual TMAX of every station and month, measured and as estimated from other stations."""
    return trends.temperature_estimates(read_table(spark, root, "observations"), read_table(spark, root, "stations"))


def global_temperature_index(spark: SparkSession, root: str, min_years: int = 2) -> DataFrame:
    """Worldwide monthly temperature anomalies weighted by area; the grid they come from is written first."""
    gridded = trends.gridded_anomalies(read_table(spark, root, "observations"), read_table(spark, root, "stations"), min_years)
    return trends.global_index(saved(gridded, "gridded-anomalies"))


GLOBAL_TEMPERATURE_INDEX_SQL = f"""
WITH m AS (
  SELECT id, element, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, sum(value) AS t, count(*) AS n
  FROM {CUR} WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL),
b AS (
  SELECT id, element, month, CAST(sum(t) AS DOUBLE) / sum(n) AS normal FROM m
  WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL HAVING count(*) >= 2),
s AS (
  SELECT id, least(floor(lat / 5), 17) AS r, CASE WHEN lon = 180 THEN -36 ELSE floor(lon / 5) END AS c
  FROM (SELECT id, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon FROM stations)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
g AS (
  SELECT element, year, month, r, c, count(*) AS k, avg(CAST(t AS DOUBLE) / n - normal) AS a
  FROM m JOIN b USING (id, element, month) JOIN s USING (id) GROUP BY ALL)
SELECT element, year, month, CAST(sum(k) AS BIGINT) AS stations, count(*) AS cells,
       sum(a * cos(radians(r * 5 + 2.5))) / sum(cos(radians(r * 5 + 2.5))) AS anomaly
FROM g GROUP BY element, year, month
"""


def station_temperature_trends(spark: SparkSession, root: str) -> DataFrame:
    """Warming or cooling of every station in tenths of a degree per decade, with its standard error."""
    return trends.temperature_trends(read_table(spark, root, "observations"))


STATION_TEMPERATURE_TRENDS_SQL = f"""
WITH m AS (
  SELECT id, element, year(date) AS y, month(date) AS month, CAST(sum(value) AS DOUBLE) / count(*) AS v
  FROM {CUR} WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL),
d AS (SELECT *, y - avg(y) OVER w AS dy, v - avg(v) OVER w AS dv FROM m WINDOW w AS (PARTITION BY id, element, month)),
t AS (
  SELECT id, element, count(*) AS months, min(y) AS y1, max(y) AS y2, count(*) - count(DISTINCT month) - 1 AS f,
         sum(dy * dy) AS s, sum(dy * dv) AS p FROM d GROUP BY id, element),
r AS (
  SELECT id, element, sum(pow(dv - p / s * dy, 2)) AS rest FROM d JOIN t USING (id, element) WHERE s > 0 GROUP BY id, element)
SELECT id, element, months, CAST(y1 AS INTEGER) AS first_year, CAST(y2 AS INTEGER) AS last_year,
       CASE WHEN s > 0 THEN 10 * p / s END AS trend_per_decade, CASE WHEN s > 0 AND f > 0 THEN 10 * sqrt(rest / f / s) END AS std_error
FROM t LEFT JOIN r USING (id, element)
"""


def country_drought_monitor(spark: SparkSession, root: str, period: int = 3) -> DataFrame:
    """Each country's last months of precipitation, ranked among the same months of its other years."""
    return trends.drought_monitor(read_table(spark, root, "observations"), read_table(spark, root, "stations"), period)


COUNTRY_DROUGHT_MONITOR_SQL = f"""
WITH m AS (
  SELECT substring(id, 1, 2) AS country_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         sum(value) AS t, count(*) AS n
  FROM {CUR} WHERE element = 'PRCP' AND id IN (SELECT id FROM stations) GROUP BY ALL),
p AS (
  SELECT a.country_code, a.year, a.month, CAST(sum(b.t) AS DOUBLE) / sum(b.n) AS mean_prcp
  FROM m a JOIN m b ON a.country_code = b.country_code AND a.year * 12 + a.month - b.year * 12 - b.month BETWEEN 0 AND 2
  GROUP BY ALL HAVING count(*) = 3)
SELECT a.country_code, a.year, a.month, a.mean_prcp, count(*) AS years, 100.0 * count_if(b.mean_prcp <= a.mean_prcp) / count(*) AS dry_percentile
FROM p a JOIN p b ON a.country_code = b.country_code AND a.month = b.month GROUP BY ALL
"""


def archive_sketches(spark: SparkSession, root: str) -> DataFrame:
    """About how many stations reported in the 1, 30 and 365 days that end with each day, from stored daily summaries alone."""
    table = fresh_path(spark, "tables", "station-sketches")
    sketches.add_to_sketches(read_table(spark, root, "observations"), table)
    return sketches.trailing_counts(sketches.daily_sketches(spark, table))


def extreme_rain_return_levels(spark: SparkSession, root: str, min_days: int = 1, min_years: int = 10) -> DataFrame:
    """Daily rain to be expected once in 10, 50 and 100 years at each station."""
    return extremes.rain_return_levels(read_table(spark, root, "observations"), min_days, min_years)


def annual_climate_indices(spark: SparkSession, root: str) -> DataFrame:
    """Standard yearly climate extremes indices of every station."""
    return extremes.annual_indices(read_table(spark, root, "observations"))


ANNUAL_CLIMATE_INDICES_SQL = f"""
WITH v AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM {CUR} WHERE element IN ('TMAX', 'TMIN', 'PRCP')),
p AS (
  SELECT *, sum(value) OVER (PARTITION BY id, year ORDER BY date RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW) AS five
  FROM v WHERE element = 'PRCP'),
w AS (
  SELECT id, year, date_diff('day', DATE '1970-01-01', date) - row_number() OVER (PARTITION BY id, year ORDER BY date) AS spell
  FROM p WHERE value >= 10),
l AS (SELECT id, year, max(n) AS longest FROM (SELECT id, year, spell, count(*) AS n FROM w GROUP BY ALL) GROUP BY id, year),
r AS (
  SELECT id, year, count_if(value >= 200) AS heavy, avg(value) FILTER (WHERE value >= 10) AS intensity, max(five) AS five
  FROM p GROUP BY id, year),
a AS (SELECT id, year, count_if(value < 0) AS icing, count_if(value > 250) AS summer FROM v WHERE element = 'TMAX' GROUP BY id, year),
i AS (SELECT id, year, count_if(value < 0) AS frost, count_if(value > 200) AS tropical FROM v WHERE element = 'TMIN' GROUP BY id, year)
SELECT id, year, CAST(frost AS BIGINT) AS frost_days, CAST(icing AS BIGINT) AS icing_days, CAST(summer AS BIGINT) AS summer_days,
       CAST(tropical AS BIGINT) AS tropical_nights, CAST(heavy AS BIGINT) AS heavy_rain_days, intensity AS wet_day_intensity,
       CASE WHEN heavy IS NOT NULL THEN coalesce(longest, 0) END AS longest_wet_spell, CAST(five AS BIGINT) AS max_5day_prcp
FROM (SELECT DISTINCT id, year FROM v) LEFT JOIN r USING (id, year) LEFT JOIN a USING (id, year) LEFT JOIN i USING (id, year)
LEFT JOIN l USING (id, year)
"""
