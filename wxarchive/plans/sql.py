"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect)."""

# Latest version per (id, date, element): greatest loaded_at, then greatest
# value, source_flag, measurement_flag, quality_flag, observation_time, NULL lowest.
LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id, date, element
    ORDER BY loaded_at DESC, value DESC NULLS LAST, source_flag DESC NULLS LAST,
             measurement_flag DESC NULLS LAST, quality_flag DESC NULLS LAST,
             observation_time DESC NULLS LAST) AS rn
  FROM observations WHERE date IS NOT NULL
) WHERE rn = 1
"""

# Current values: latest versions whose value is neither NULL nor -9999.
CURRENT_VALUES_SQL = f"""
SELECT id, date, element, value FROM ({LATEST_VERSIONS_SQL})
WHERE value IS NOT NULL AND value <> -9999
"""

# Mean PRCP value per country (from the station list) and year, over rows.
RAINFALL_MEANS_SQL = """
SELECT s.cc AS country_code, c.name AS country_name, CAST(year(o.date) AS INTEGER) AS year,
       CAST(sum(o.value) AS DOUBLE) / NULLIF(count(o.value), 0) AS average_rainfall
FROM observations o
LEFT JOIN (SELECT id, substring(id, 1, 2) AS cc FROM stations) s ON o.id = s.id
LEFT JOIN countries c ON c.code = s.cc
WHERE o.element = 'PRCP'
GROUP BY s.cc, c.name, year(o.date)
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in km (R = 6373) between two positions in degrees, h capped at 1."""
    h = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
         f"pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    capped = f"(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return f"(2 * 6373.0 * atan2(sqrt({capped}), sqrt(1 - {capped})))"
