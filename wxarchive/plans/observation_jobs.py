"""Jobs over the observation archive: audits, counts, extracts and rainfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.operators import audit, observations as obs_ops
from wxarchive.plans.sql import RAINFALL_MEANS_SQL
from wxarchive.plans.workspace import fresh_path, job_path
from wxarchive.sources.sinks import write_export
from wxarchive.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


OBS_COLS = "id, date, element, value, measurement_flag, quality_flag, source_flag, observation_time, loaded_at"


def daily_unknown_stations(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows whose station id is not in the station list."""
    return audit.orphans(_t(spark, root, "observations"), _t(spark, root, "stations"))


DAILY_UNKNOWN_STATIONS_SQL = f"""
SELECT {OBS_COLS} FROM observations o WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.id = o.id)
"""


def daily_without_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows whose station is unknown or has no inventory row."""
    return audit.without_inventory(_t(spark, root, "observations"), _t(spark, root, "stations"),
                                   _t(spark, root, "inventory"))


DAILY_WITHOUT_INVENTORY_SQL = f"""
SELECT {OBS_COLS} FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.id = o.id
                  AND EXISTS (SELECT 1 FROM inventory i WHERE i.id = s.id))
"""


def observation_counts_by_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows in 2015, in 2021, in 2015-2021 and in the whole archive."""
    return obs_ops.count_by_year_ranges(_t(spark, root, "observations"))


OBSERVATION_COUNTS_BY_YEAR_RANGE_SQL = """
SELECT 2015 AS first_year, 2015 AS last_year, count_if(year(date) BETWEEN 2015 AND 2015) AS row_count FROM observations
UNION ALL SELECT 2021, 2021, count_if(year(date) BETWEEN 2021 AND 2021) FROM observations
UNION ALL SELECT 2015, 2021, count_if(year(date) BETWEEN 2015 AND 2021) FROM observations
UNION ALL SELECT NULL, NULL, count(*) FROM observations
"""


def core_element_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per core element."""
    return obs_ops.element_counts(_t(spark, root, "observations"))


CORE_ELEMENT_COUNTS_SQL = """
SELECT element, count(*) AS row_count FROM observations
WHERE element IN ('PRCP','SNOW','SNWD','TMAX','TMIN') GROUP BY element
"""


def tmin_without_tmax_days(spark: SparkSession, root: str) -> DataFrame:
    """Station-days with a TMIN row and no TMAX row."""
    return obs_ops.unpaired(_t(spark, root, "observations"))


TMIN_WITHOUT_TMAX_DAYS_SQL = """
SELECT id, date FROM observations WHERE element IN ('TMIN', 'TMAX')
GROUP BY id, date HAVING bool_or(element = 'TMIN') AND NOT bool_or(element = 'TMAX')
"""


def tmin_without_tmax_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of TMIN-without-TMAX station-days and of their stations."""
    return obs_ops.unpaired_summary(obs_ops.unpaired(_t(spark, root, "observations")))


TMIN_WITHOUT_TMAX_SUMMARY_SQL = f"""
SELECT count(*) AS station_days, count(DISTINCT id) AS stations FROM ({TMIN_WITHOUT_TMAX_DAYS_SQL})
"""


def duplicate_observation_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys reported more than once and whether their copies disagree."""
    return audit.duplicate_keys(_t(spark, root, "observations"))


DUPLICATE_OBSERVATION_KEYS_SQL = """
SELECT id, date, element, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
       (count(DISTINCT value) > 1 OR (count(value) > 0 AND count(value) < count(*))) AS conflicting
FROM observations WHERE date IS NOT NULL
GROUP BY id, date, element HAVING count(*) >= 2
"""


def inverted_temperature_days(spark: SparkSession, root: str) -> DataFrame:
    """Station-days where TMIN exceeds TMAX."""
    return obs_ops.inverted_days(_t(spark, root, "observations"))


INVERTED_TEMPERATURE_DAYS_SQL = """
SELECT id, date, min(value) FILTER (WHERE element = 'TMAX') AS tmax, max(value) FILTER (WHERE element = 'TMIN') AS tmin
FROM observations
WHERE element IN ('TMAX', 'TMIN') AND date IS NOT NULL AND value IS NOT NULL AND value <> -9999
GROUP BY id, date
HAVING max(value) FILTER (WHERE element = 'TMIN') > min(value) FILTER (WHERE element = 'TMAX')
"""


def quality_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per element and quality flag with the flag's share of the element."""
    return audit.quality_flag_shares(_t(spark, root, "observations"))


QUALITY_FLAG_SUMMARY_SQL = """
SELECT element, quality_flag, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY element) AS share
FROM observations GROUP BY element, quality_flag
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per year arriving more than 7 days after their date, and the longest delay."""
    return audit.late_arrivals(_t(spark, root, "observations"))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT year(date) AS y,
         epoch_us(loaded_at) - CAST(date_diff('day', DATE '1970-01-01', date) AS BIGINT) * 86400000000 AS delay
  FROM observations WHERE date IS NOT NULL)
SELECT CAST(y AS INTEGER) AS year, count(*) AS row_count,
       CAST(count_if(delay > 7 * 86400000000) AS BIGINT) AS late_rows,
       CAST(count_if(delay > 7 * 86400000000) AS DOUBLE) / count(*) AS late_share,
       CAST(floor(max(delay) / 86400000000) AS INTEGER) AS max_delay_days
FROM d GROUP BY y
"""


def station_first_last_observation(spark: SparkSession, root: str) -> DataFrame:
    """First and last date, rows and elements of every observed id."""
    return audit.first_last_observation(_t(spark, root, "observations"), _t(spark, root, "stations"))


STATION_FIRST_LAST_OBSERVATION_SQL = """
SELECT o.id, (o.id IN (SELECT id FROM stations)) AS known, min(date) AS first_date, max(date) AS last_date,
       count(*) AS rows, count(DISTINCT element) AS elements
FROM observations o GROUP BY o.id
"""


def inventory_vs_observed_years(spark: SparkSession, root: str) -> DataFrame:
    """Inventory year spans against the years present in the observations."""
    return audit.inventory_vs_observed(_t(spark, root, "inventory"), _t(spark, root, "observations"))


INVENTORY_VS_OBSERVED_YEARS_SQL = """
WITH spans AS (
  SELECT id, element, min(TRY_CAST(trim(first_year) AS INTEGER)) AS first_year,
         max(TRY_CAST(trim(last_year) AS INTEGER)) AS last_year
  FROM inventory GROUP BY id, element)
SELECT s.id, s.element, s.first_year, s.last_year,
       CAST(min(year(o.date)) AS INTEGER) AS observed_first_year,
       CAST(max(year(o.date)) AS INTEGER) AS observed_last_year,
       CAST(COALESCE(sum(CASE WHEN year(o.date) < s.first_year OR year(o.date) > s.last_year THEN 1 ELSE 0 END), 0)
            AS BIGINT) AS rows_outside
FROM spans s LEFT JOIN observations o ON o.id = s.id AND o.element = s.element AND o.date IS NOT NULL
GROUP BY s.id, s.element, s.first_year, s.last_year
"""


def country_temperature_extract_rows(
    spark: SparkSession, root: str, country: str = "TK", elements=("TMIN", "TMAX")
) -> DataFrame:
    """TMIN and TMAX rows of one country's known stations, with coordinates."""
    return obs_ops.country_extract(_t(spark, root, "observations"), _t(spark, root, "stations"), country, elements)


def country_temperature_extract(spark: SparkSession, root: str) -> DataFrame:
    """The 'TK' temperature extract, written as one headerless CSV file and line-checked."""
    extract = country_temperature_extract_rows(spark, root)
    extract, _ = write_export(extract, job_path(spark, "exports", "extract"), parts=1)
    return extract


COUNTRY_TEMPERATURE_EXTRACT_SQL = """
SELECT o.id, TRY_CAST(trim(s.latitude) AS DOUBLE) AS latitude, TRY_CAST(trim(s.longitude) AS DOUBLE) AS longitude,
       o.date, o.element, o.value, o.measurement_flag, o.quality_flag, o.source_flag, o.observation_time
FROM observations o JOIN stations s ON s.id = o.id
WHERE starts_with(s.id, 'TK') AND o.element IN ('TMIN', 'TMAX')
"""


def extract_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct years of the 'TK' temperature extract."""
    return obs_ops.extract_coverage(country_temperature_extract_rows(spark, root))


EXTRACT_COVERAGE_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT year(date)) AS distinct_years FROM ({COUNTRY_TEMPERATURE_EXTRACT_SQL})
"""


def rainfall_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean PRCP value per country and year (not exported)."""
    return obs_ops.mean_by_country_year(_t(spark, root, "observations"), _t(spark, root, "stations"),
                                        _t(spark, root, "countries"))


def rainfall_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean PRCP per country and year, exported as one CSV file in descending order of the mean."""
    means = rainfall_means(spark, root)
    means, _ = write_export(means, job_path(spark, "exports", "rainfall"), parts=1,
                            order_by=obs_ops.rainfall_order())
    return means


RAINFALL_BY_COUNTRY_YEAR_SQL = RAINFALL_MEANS_SQL


def wettest_country_years(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten country-years with the highest mean PRCP."""
    return obs_ops.top_country_years(rainfall_means(spark, root), k)


WETTEST_COUNTRY_YEARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY average_rainfall DESC NULLS LAST, country_code ASC NULLS FIRST,
                                  year ASC NULLS FIRST) AS INTEGER) AS rank,
       country_code, country_name, year, average_rainfall
FROM ({RAINFALL_MEANS_SQL})
QUALIFY rank <= 10
"""


def rainfall_rank_within_year(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by mean PRCP within each year."""
    return obs_ops.rank_within_year(rainfall_means(spark, root))


RAINFALL_RANK_WITHIN_YEAR_SQL = f"""
SELECT year, country_code, average_rainfall,
       CAST(rank() OVER (PARTITION BY year ORDER BY average_rainfall DESC) AS INTEGER) AS rank
FROM ({RAINFALL_MEANS_SQL})
WHERE country_code IS NOT NULL AND year IS NOT NULL AND average_rainfall IS NOT NULL
"""


def rainfall_year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each country's mean PRCP from the previous calendar year."""
    return obs_ops.year_over_year(rainfall_means(spark, root))


RAINFALL_YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH m AS (SELECT * FROM ({RAINFALL_MEANS_SQL}) WHERE country_code IS NOT NULL AND year IS NOT NULL)
SELECT a.country_code, a.year, a.average_rainfall, b.average_rainfall AS previous_rainfall,
       a.average_rainfall - b.average_rainfall AS change
FROM m a LEFT JOIN m b ON b.country_code = a.country_code AND b.year = a.year - 1
"""


def observation_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Label every row with its rejection reason and write the accepted and quarantined tables."""
    from wxarchive.operators.validation import write_validated

    labelled = audit.quarantine_labels(_t(spark, root, "observations"), _t(spark, root, "stations"))
    return write_validated(labelled, fresh_path(spark, "validated", "run"))


OBSERVATION_VALIDATION_QUARANTINE_SQL = f"""
SELECT o.*, CASE WHEN o.date IS NULL THEN 'null_date' WHEN o.value IS NULL THEN 'null_value'
                 WHEN s.id IS NULL THEN 'unknown_station' END AS reason
FROM (SELECT {OBS_COLS} FROM observations) o LEFT JOIN (SELECT id FROM stations) s ON s.id = o.id
"""


def trial_sample_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """An arbitrary ``n`` observation rows to try a schema or a job on."""
    return _t(spark, root, "observations").limit(n)


def stratified_observation_sample(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240101
) -> DataFrame:
    """Each row kept independently with probability ``fraction``, reproducibly by ``seed``.

    A row is drawn by its place in its file, so the sample does not depend on how
    the files are split among tasks, and repeated rows are drawn one by one.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return _t(spark, root, "observations").where(F.pmod(place, F.lit(1_000_000_000)) < round(fraction * 1_000_000_000))


def observations_by_source_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows and stations that each data source contributes per year of observation.

    Rows are first counted per station, so that no task gathers the ids of a busy source.
    """
    per_station = _t(spark, root, "observations").groupBy("source_flag", F.year("date").alias("year"), "id").agg(
        F.count(F.lit(1)).alias("row_count"))
    return per_station.groupBy("source_flag", "year").agg(
        F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("stations"))


OBSERVATIONS_BY_SOURCE_YEAR_SQL = """
SELECT source_flag, CAST(year(date) AS INTEGER) AS year, count(*) AS row_count, count(DISTINCT id) AS stations
FROM observations GROUP BY ALL
"""


def approx_distinct_stations_per_country_year(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of reporting stations per country and year."""
    from wxarchive.functions.columns import country_code

    return (
        _t(spark, root, "observations").where(F.col("date").isNotNull())
        .groupBy(country_code("id").alias("country_code"), F.year("date").alias("year"))
        .agg(F.approx_count_distinct("id", rsd=0.01).alias("stations_estimate"))
    )


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of raw values per core element."""
    from wxarchive.functions.columns import CORE_ELEMENTS, reported

    q = F.percentile_approx("value", [0.5, 0.9, 0.99], 10000)
    return (
        _t(spark, root, "observations")
        .where(F.col("element").isin(list(CORE_ELEMENTS)) & reported("value"))
        .groupBy("element")
        .agg(q.alias("_q"))
        .select("element", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_top_stations_by_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most rows; counts are exact (a stricter answer than asked)."""
    counts = _t(spark, root, "observations").groupBy("id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.orderBy(F.col("rows_estimate").desc(), F.col("id")).limit(k)

