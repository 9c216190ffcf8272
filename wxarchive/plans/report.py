"""The archive report: every export of the analysis, written in one run.

Six headerless CSV exports are written, each replacing its earlier output:
the station catalog (4 parts), stations per country and per state (2 parts
each), one country's station pair distances (2 parts, in distance order), the
same country's temperature extract (1 file) and the rainfall means (1 file, in
descending order of the mean). Each export is checked to hold exactly one line
per row; a mismatch fails the run. The exports are independent Spark jobs and
are submitted together, so small exports do not wait for large ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from wxarchive.operators import catalog as cat
from wxarchive.operators import geo
from wxarchive.operators import observations as obs_ops
from wxarchive.plans.workspace import job_path
from wxarchive.sources.sinks import write_export
from wxarchive.sources.tables import read_table


def run_report(spark: SparkSession, root: str, out_root: str, country: str = "TK") -> DataFrame:
    """Write the six exports under ``out_root`` and return ``export, rows`` for each."""
    t = {n: read_table(spark, root, n) for n in ("observations", "stations", "inventory", "countries", "states")}
    exports = [
        ("catalog", cat.build_catalog(t["stations"], t["countries"], t["states"], t["inventory"]), 4, None),
        ("countries", cat.count_by_country(t["stations"], t["countries"]), 2, None),
        ("states", cat.count_by_state(t["stations"], t["states"]), 2, None),
        ("distances", geo.pair_distances(t["stations"], country), 2, ["distance", "id1", "id2"]),
        ("extract", obs_ops.country_extract(t["observations"], t["stations"], country), 1, None),
        ("rainfall", obs_ops.mean_by_country_year(t["observations"], t["stations"], t["countries"]), 1,
         obs_ops.rainfall_order()),
    ]
    with ThreadPoolExecutor(max_workers=len(exports)) as pool:
        futures = [(name, pool.submit(write_export, df, f"{out_root}/{name}", parts, order))
                   for name, df, parts, order in exports]
        written = [(name, future.result()[1]) for name, future in futures]
    return spark.createDataFrame(written, "export string, rows bigint")


def archive_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole report into the session's shared export folder."""
    return run_report(spark, root, job_path(spark, "report"))


ARCHIVE_REPORT_RUN_SQL = """
SELECT 'catalog' AS export, count(*) AS rows FROM stations
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'states', count(*) FROM states
UNION ALL SELECT 'distances', count(*) FROM stations a JOIN stations b ON a.id < b.id
  WHERE starts_with(a.id, 'TK') AND starts_with(b.id, 'TK')
UNION ALL SELECT 'extract', count(*) FROM observations o JOIN stations s ON s.id = o.id
  WHERE starts_with(s.id, 'TK') AND o.element IN ('TMIN', 'TMAX')
UNION ALL SELECT 'rainfall', count(*) FROM (
  SELECT DISTINCT s.cc, year(o.date) FROM observations o
  LEFT JOIN (SELECT id, substring(id, 1, 2) AS cc FROM stations) s ON s.id = o.id WHERE o.element = 'PRCP')
"""
