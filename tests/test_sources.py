"""Readers and writers round-trip files exactly."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from wxarchive.sources import daily_csv, files, sinks


def _write(path: str, text: str, compress: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if compress:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)


def test_year_range_selects_files_by_name(spark, scratch):
    for year in range(2014, 2023):
        _write(f"{scratch}/daily/{year}.csv.gz", f"NZ000000001,{year}0102,TMIN,-15,,,S,\n", compress=True)
    df = daily_csv.read_daily(spark, f"{scratch}/daily", (2015, 2021))
    years = sorted(r.y for r in df.select(F.year("date").alias("y")).collect())
    assert years == list(range(2015, 2022))
    assert daily_csv.read_daily(spark, f"{scratch}/daily").count() == 9


def test_malformed_fields_become_null_and_rows_stay(spark, scratch):
    text = ("US000000025,20010102,PRCP,0,T,,N,0700\n"
            "US000000025,20211340,PRCP,5,,,N,\n"
            "US000000025,20010103,PRCP,x,,,N,\n"
            "US000000025,20010104\n")
    _write(f"{scratch}/2001.csv", text)
    rows = daily_csv.read_daily(spark, scratch).collect()
    assert len(rows) == 4
    by_value = {r.value: r for r in rows}
    assert by_value[0].observation_time == "0700" and by_value[0].date == dt.date(2001, 1, 2)
    assert by_value[5].date is None
    assert any(r.value is None and r.date == dt.date(2001, 1, 3) for r in rows)
    assert any(r.element is None and r.date == dt.date(2001, 1, 4) for r in rows)


def test_export_replaces_and_keeps_order(spark, scratch):
    out = f"{scratch}/export"
    sinks.write_csv(spark.range(10).toDF("n"), out, parts=2)
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("n"))
    assert sinks.write_export(df, out, parts=2, order_by=["n"])[1] == 100
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    values = [int(line) for p in parts for line in open(f"{out}/{p}").read().split()]
    assert values == list(range(100))


def test_listing_sizes_and_line_counts(spark, scratch):
    _write(f"{scratch}/daily/1998.csv", "a,b\nc,d\n")
    _write(f"{scratch}/daily/1999.csv.gz", "x\ny\nz\n", compress=True)
    _write(f"{scratch}/daily/empty.csv", "")
    _write(f"{scratch}/meta/stations.txt", "s 1\n")
    listed = {r.file_name: (r.year, r.bytes) for r in files.yearly_files(spark, f"{scratch}/daily").collect()}
    assert listed["1998.csv"] == (1998, 8) and "1999.csv.gz" in listed and "empty.csv" not in listed
    sizes = {r.directory: (r.files, r.bytes) for r in files.size_by_directory(spark, scratch).collect()}
    gz = os.path.getsize(f"{scratch}/daily/1999.csv.gz")
    assert sizes == {"daily": (2, 8 + gz), "meta": (1, 4), "total": (3, 12 + gz)}
    lines = {r.file_name: r.lines for r in files.line_counts(spark, f"{scratch}/daily").collect()}
    assert lines == {"1998.csv": 2, "1999.csv.gz": 3}


def test_reconcile_export(spark, scratch):
    df = spark.range(25).toDF("n")
    df.write.csv(f"{scratch}/out")
    r = files.reconcile_export(df, f"{scratch}/out").first()
    assert (r.table_rows, r.file_lines, r.equal) == (25, 25, True)


def test_exports_are_computed_once(spark, data_dir):
    """What a job returns is read from the written table, not from the observations again."""
    from wxarchive.plans import observation_jobs

    for job in (observation_jobs.country_temperature_extract, observation_jobs.rainfall_by_country_year):
        assert all("observations" not in file for file in job(spark, f"{data_dir}/sf0.01").inputFiles())
