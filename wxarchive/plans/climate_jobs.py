"""Jobs computing climate summaries from current daily values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxarchive.operators import climate
from wxarchive.plans.sql import CURRENT_VALUES_SQL
from wxarchive.sources.tables import read_table


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


CUR = f"({CURRENT_VALUES_SQL})"


def station_year_element_summary(spark: SparkSession, root: str) -> DataFrame:
    """Days, min, max, mean and total of current values per station, year and element."""
    return climate.year_element_summary(_obs(spark, root))


STATION_YEAR_ELEMENT_SUMMARY_SQL = f"""
SELECT id, CAST(year(date) AS INTEGER) AS year, element, count(*) AS days, min(value) AS min_value,
       max(value) AS max_value, CAST(sum(value) AS DOUBLE) / count(*) AS mean_value,
       CAST(sum(value) AS BIGINT) AS total_value
FROM {CUR} GROUP BY id, year(date), element
"""


def annual_precipitation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly PRCP total, reporting days and wet days per station."""
    return climate.annual_precipitation(_obs(spark, root))


ANNUAL_PRECIPITATION_TOTALS_SQL = f"""
SELECT id, CAST(year(date) AS INTEGER) AS year, CAST(sum(value) AS BIGINT) AS total_prcp,
       count(*) AS days_reported, CAST(count_if(value > 0) AS BIGINT) AS wet_days
FROM {CUR} WHERE element = 'PRCP' GROUP BY id, year(date)
"""


def station_year_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's days with a reported value, per station and core element."""
    return climate.year_completeness(_obs(spark, root))


STATION_YEAR_COMPLETENESS_SQL = """
WITH d AS (
  SELECT DISTINCT id, element, date FROM observations
  WHERE element IN ('PRCP','SNOW','SNWD','TMAX','TMIN') AND date IS NOT NULL
    AND value IS NOT NULL AND value <> -9999)
SELECT id, CAST(year(date) AS INTEGER) AS year, element, count(*) AS days_reported,
       CAST(dayofyear(make_date(CAST(year(date) AS INTEGER), 12, 31)) AS INTEGER) AS days_in_year,
       count(*) / dayofyear(make_date(CAST(year(date) AS INTEGER), 12, 31)) AS completeness
FROM d GROUP BY id, year(date), element
"""


def station_monthly_normals(spark: SparkSession, root: str) -> DataFrame:
    """1991-2020 monthly mean TMAX and TMIN per station."""
    return climate.monthly_normals(_obs(spark, root))


STATION_MONTHLY_NORMALS_SQL = f"""
SELECT id, element, CAST(month(date) AS INTEGER) AS month, CAST(sum(value) AS DOUBLE) / count(*) AS normal,
       count(*) AS days_used
FROM {CUR} WHERE element IN ('TMAX', 'TMIN') AND year(date) BETWEEN 1991 AND 2020
GROUP BY id, element, month(date)
"""


def monthly_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Station-month mean TMAX and TMIN against the 1991-2020 normal."""
    return climate.monthly_anomalies(_obs(spark, root))


MONTHLY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH m AS (
  SELECT id, element, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(sum(value) AS DOUBLE) / count(*) AS monthly_mean
  FROM {CUR} WHERE element IN ('TMAX', 'TMIN') GROUP BY 1, 2, 3, 4),
n AS ({STATION_MONTHLY_NORMALS_SQL})
SELECT m.id, m.element, m.year, m.month, m.monthly_mean, n.normal, m.monthly_mean - n.normal AS anomaly
FROM m LEFT JOIN n ON n.id = m.id AND n.element = m.element AND n.month = m.month
"""


def station_day_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per station-day with a column per core element."""
    return climate.station_day_wide(_obs(spark, root))


STATION_DAY_WIDE_SQL = f"""
SELECT id, date, max(value) FILTER (WHERE element = 'PRCP') AS prcp, max(value) FILTER (WHERE element = 'SNOW') AS snow,
       max(value) FILTER (WHERE element = 'SNWD') AS snwd, max(value) FILTER (WHERE element = 'TMAX') AS tmax,
       max(value) FILTER (WHERE element = 'TMIN') AS tmin
FROM {CUR} WHERE element IN ('PRCP','SNOW','SNWD','TMAX','TMIN') GROUP BY id, date
"""


def diurnal_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    """TMAX - TMIN per station-day with both."""
    return climate.diurnal_range(_obs(spark, root))


DIURNAL_TEMPERATURE_RANGE_SQL = f"""
SELECT id, date, tmax, tmin, tmax - tmin AS temperature_range FROM (
  SELECT id, date, max(value) FILTER (WHERE element = 'TMAX') AS tmax, max(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM {CUR} WHERE element IN ('TMAX', 'TMIN') GROUP BY id, date)
WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""


def station_record_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Record high TMAX, low TMIN and wettest PRCP per station, with date and occurrences."""
    return climate.record_extremes(_obs(spark, root))


STATION_RECORD_EXTREMES_SQL = """
WITH lv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM observations WHERE date IS NOT NULL AND quality_flag IS NULL AND element IN ('TMAX', 'TMIN', 'PRCP'))
  WHERE rn = 1 AND value IS NOT NULL AND value <> -9999),
rec AS (
  SELECT id, element, CASE WHEN element = 'TMIN' THEN min(value) ELSE max(value) END AS record_value
  FROM lv GROUP BY id, element)
SELECT r.id, r.element, r.record_value, min(l.date) AS record_date, count(*) AS occurrences
FROM rec r JOIN lv l ON l.id = r.id AND l.element = r.element AND l.value = r.record_value
GROUP BY r.id, r.element, r.record_value
"""


def longest_dry_spell(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of dry days per station and year."""
    return climate.longest_dry_spell(_obs(spark, root))


LONGEST_DRY_SPELL_SQL = f"""
WITH p AS (SELECT id, date, value, CAST(year(date) AS INTEGER) AS year FROM {CUR} WHERE element = 'PRCP'),
dry AS (
  SELECT id, year, date,
         date_diff('day', DATE '1970-01-01', date) - row_number() OVER (PARTITION BY id, year ORDER BY date) AS grp
  FROM p WHERE value = 0),
runs AS (SELECT id, year, grp, CAST(count(*) AS INTEGER) AS len, min(date) AS start_date FROM dry GROUP BY 1, 2, 3),
best AS (
  SELECT id, year, len, start_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id, year ORDER BY len DESC, start_date) AS rn FROM runs)
  WHERE rn = 1)
SELECT sy.id, sy.year, COALESCE(b.len, 0) AS longest_dry_days, b.start_date
FROM (SELECT DISTINCT id, year FROM p) sy LEFT JOIN best b ON b.id = sy.id AND b.year = sy.year
"""


def heatwave_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of 3 or more consecutive days with TMAX >= 35.0 degrees."""
    return climate.heatwaves(_obs(spark, root))


HEATWAVE_SPELLS_SQL = f"""
WITH h AS (
  SELECT id, date, value,
         date_diff('day', DATE '1970-01-01', date) - row_number() OVER (PARTITION BY id ORDER BY date) AS grp
  FROM {CUR} WHERE element = 'TMAX' AND value >= 350)
SELECT id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, max(value) AS peak
FROM h GROUP BY id, grp HAVING count(*) >= 3
"""


def rolling_7day_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-calendar-day PRCP total per station-day."""
    return climate.rolling_precipitation(_obs(spark, root))


ROLLING_7DAY_PRECIPITATION_SQL = f"""
SELECT a.id, a.date, a.value AS prcp, CAST(sum(b.value) AS BIGINT) AS total_7d, CAST(count(b.value) AS INTEGER) AS days_7d
FROM (SELECT * FROM {CUR} WHERE element = 'PRCP') a
JOIN (SELECT * FROM {CUR} WHERE element = 'PRCP') b
  ON b.id = a.id AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.id, a.date, a.value
"""


def snow_season_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last snowfall, snow days and total per station and season."""
    return climate.snow_seasons(_obs(spark, root))


SNOW_SEASON_BOUNDS_SQL = f"""
SELECT id, CAST(year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
       min(date) FILTER (WHERE value > 0) AS first_snow_date, max(date) FILTER (WHERE value > 0) AS last_snow_date,
       CAST(count_if(value > 0) AS BIGINT) AS snow_days, CAST(sum(value) AS BIGINT) AS total_snow
FROM {CUR} WHERE element = 'SNOW' GROUP BY 1, 2 HAVING count_if(value > 0) > 0
"""


def growing_degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Yearly growing degree days (base 10 degrees C) per station."""
    return climate.growing_degree_days(_obs(spark, root))


GROWING_DEGREE_DAYS_SQL = f"""
WITH d AS (
  SELECT id, date, max(value) FILTER (WHERE element = 'TMAX') AS tmax, max(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM {CUR} WHERE element IN ('TMAX', 'TMIN') GROUP BY id, date)
SELECT id, CAST(year(date) AS INTEGER) AS year,
       sum(greatest(0.0, (tmax / 10.0 + tmin / 10.0) / 2.0 - 10.0)) AS gdd_total, count(*) AS days_used
FROM d WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY id, year(date)
"""


def precipitation_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-rank wet-day PRCP percentiles per country."""
    return climate.precipitation_percentiles(_obs(spark, root), _t(spark, root, "stations"))


PRECIPITATION_PERCENTILES_SQL = f"""
WITH w AS (SELECT substring(c.id, 1, 2) AS country_code, c.value FROM {CUR} c
           WHERE c.element = 'PRCP' AND c.value > 0 AND c.id IN (SELECT id FROM stations)),
r AS (SELECT country_code, value, row_number() OVER (PARTITION BY country_code ORDER BY value) AS k,
             count(*) OVER (PARTITION BY country_code) AS n FROM w)
SELECT country_code, max(n) AS wet_days,
       min(value) FILTER (WHERE k * 100 >= n * 50) AS p50,
       min(value) FILTER (WHERE k * 100 >= n * 90) AS p90,
       min(value) FILTER (WHERE k * 100 >= n * 99) AS p99
FROM r GROUP BY country_code
"""


def extreme_precipitation_days(spark: SparkSession, root: str) -> DataFrame:
    """Days above the station's own 99th percentile of wet-day PRCP."""
    return climate.extreme_precipitation(_obs(spark, root))


EXTREME_PRECIPITATION_DAYS_SQL = f"""
WITH p AS (SELECT id, date, value FROM {CUR} WHERE element = 'PRCP'),
r AS (SELECT id, value, row_number() OVER (PARTITION BY id ORDER BY value) AS k,
             count(*) OVER (PARTITION BY id) AS n FROM p WHERE value > 0),
t AS (SELECT id, min(value) FILTER (WHERE k * 100 >= n * 99) AS threshold FROM r GROUP BY id HAVING max(n) >= 100)
SELECT p.id, p.date, p.value AS prcp, t.threshold FROM p JOIN t ON t.id = p.id WHERE p.value > t.threshold
"""


def frost_dates(spark: SparkSession, root: str) -> DataFrame:
    """Last spring and first autumn frost per northern station and year."""
    return climate.frost_dates(_obs(spark, root), _t(spark, root, "stations"))


FROST_DATES_SQL = f"""
SELECT c.id, CAST(year(c.date) AS INTEGER) AS year,
       max(c.date) FILTER (WHERE month(c.date) <= 6) AS last_spring_frost,
       min(c.date) FILTER (WHERE month(c.date) >= 7) AS first_autumn_frost,
       count(*) AS frost_days
FROM {CUR} c JOIN stations s ON s.id = c.id
WHERE c.element = 'TMIN' AND c.value < 0 AND TRY_CAST(trim(s.latitude) AS DOUBLE) >= 0
GROUP BY c.id, year(c.date)
"""


def country_annual_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Country-year mean of station annual mean TMAX."""
    return climate.country_annual_tmax(_obs(spark, root), _t(spark, root, "stations"), _t(spark, root, "countries"))


COUNTRY_ANNUAL_TEMPERATURE_SQL = f"""
WITH sy AS (
  SELECT id, CAST(year(date) AS INTEGER) AS year, CAST(sum(value) AS DOUBLE) / count(*) AS m
  FROM {CUR} WHERE element = 'TMAX' AND id IN (SELECT id FROM stations)
  GROUP BY id, year(date) HAVING count(*) >= 1)
SELECT substring(sy.id, 1, 2) AS country_code, c.name AS country_name, sy.year, count(*) AS stations,
       avg(sy.m) AS mean_tmax
FROM sy LEFT JOIN countries c ON c.code = substring(sy.id, 1, 2)
GROUP BY 1, 2, 3
"""


def station_record_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of 30 or more days inside each station's PRCP record."""
    return climate.record_gaps(_obs(spark, root))


STATION_RECORD_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id, date FROM observations
           WHERE element = 'PRCP' AND date IS NOT NULL AND value IS NOT NULL AND value <> -9999),
n AS (SELECT id, date, lead(date) OVER (PARTITION BY id ORDER BY date) AS nxt FROM d)
SELECT id, date + 1 AS gap_start, nxt - 1 AS gap_end,
       CAST(date_diff('day', date, nxt) - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt IS NOT NULL AND date_diff('day', date, nxt) - 1 >= 30
"""


def source_precedence_merge(spark: SparkSession, root: str) -> DataFrame:
    """One value per station-date-element chosen by source priority 7, N, W, Z, E, K."""
    return climate.source_precedence(_obs(spark, root))


SOURCE_PRECEDENCE_MERGE_SQL = """
WITH r AS (
  SELECT *, COALESCE(NULLIF(list_position(['7','N','W','Z','E','K'], source_flag), 0), 7) AS prio
  FROM observations WHERE date IS NOT NULL AND value IS NOT NULL),
k AS (
  SELECT *, row_number() OVER (PARTITION BY id, date, element ORDER BY prio, source_flag, loaded_at DESC, value DESC) AS rn,
         count(DISTINCT source_flag) OVER (PARTITION BY id, date, element) AS sources
  FROM r)
SELECT id, date, element, value, source_flag, loaded_at, sources FROM k WHERE rn = 1
"""


def tmax_from_tmin_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per country, least-squares TMAX = slope * TMIN + intercept over station-days."""
    return climate.tmax_on_tmin(_obs(spark, root), _t(spark, root, "stations"))


TMAX_FROM_TMIN_REGRESSION_SQL = f"""
WITH d AS (
  SELECT id, date, max(value) FILTER (WHERE element = 'TMAX') AS tmax, max(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM {CUR} WHERE element IN ('TMAX', 'TMIN') GROUP BY id, date)
SELECT substring(id, 1, 2) AS country_code, count(*) AS n,
       regr_slope(tmax, tmin) AS slope, regr_intercept(tmax, tmin) AS intercept, regr_r2(tmax, tmin) AS r2
FROM d WHERE tmax IS NOT NULL AND tmin IS NOT NULL AND id IN (SELECT id FROM stations)
GROUP BY 1 HAVING count(*) >= 3 AND min(tmin) < max(tmin)
"""



def value_outlier_detection(spark: SparkSession, root: str, limit: float = 5.0) -> DataFrame:
    """TMAX and TMIN values scoring above 5 robust standard deviations from the station's month."""
    return climate.value_outliers(_obs(spark, root), limit)


VALUE_OUTLIER_DETECTION_SQL = f"""
WITH c AS (SELECT id, date, element, value, month(date) AS mo FROM {CUR} WHERE element IN ('TMAX', 'TMIN')),
md AS (SELECT *, median(value) OVER (PARTITION BY id, element, mo) AS med FROM c),
mad AS (SELECT *, median(abs(value - med)) OVER (PARTITION BY id, element, mo) AS mad FROM md)
SELECT id, date, element, value, CAST(med AS DOUBLE) AS median, abs(value - med) / (1.4826 * mad) AS score
FROM mad WHERE mad > 0 AND abs(value - med) / (1.4826 * mad) > 5
"""
