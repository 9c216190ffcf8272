"""Runnable jobs: each reads the archive tables from a folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds the five tables as
``<name>.parquet``. Jobs that produce an export write it under the session's
shared folder (see :mod:`wxarchive.plans.workspace`). Where a job's answer can
be stated in plain SQL, the module keeps that SQL beside it as a constant; the
test suite runs it in DuckDB and compares.
"""
