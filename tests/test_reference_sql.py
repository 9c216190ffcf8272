"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from frames import compare, duckdb_rows, spark_rows
from wxarchive.plans import catalog_jobs, climate_jobs, geo_jobs, observation_jobs, report, trend_jobs


def _jobs():
    pairs = []
    for module in (catalog_jobs, climate_jobs, geo_jobs, observation_jobs, report, trend_jobs):
        for attr in sorted(dir(module)):
            job = getattr(module, attr[:-4].lower(), None)
            if attr.endswith("_SQL") and callable(job) and job.__module__ == module.__name__:
                pairs.append((attr[:-4].lower(), getattr(module, attr[:-4].lower()), getattr(module, attr)))
    return pairs


JOBS = _jobs()


def test_jobs_found():
    assert len(JOBS) > 60


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    root = f"{data_dir}/{scale}"
    problem = compare(spark_rows(job(spark, root)), duckdb_rows(root, sql))
    assert problem is None, f"{name} at {scale}: {problem}"
