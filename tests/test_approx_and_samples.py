"""Approximate and sampling queries stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wxarchive.plans import observation_jobs as oj
from wxarchive.sources.tables import read_table


def test_distinct_station_estimates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    obs = read_table(spark, root, "observations").where(F.col("date").isNotNull())
    exact = {(r.c, r.y): r.n for r in obs.groupBy(F.substring("id", 1, 2).alias("c"), F.year("date").alias("y"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    got = {(r.country_code, r.year): r.stations_estimate for r in
           oj.approx_distinct_stations_per_country_year(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact)


def test_value_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    obs = read_table(spark, root, "observations")
    got = {r.element: r for r in oj.approx_value_quantiles(spark, root).collect()}
    for element, r in got.items():
        values = sorted(x.value for x in obs.where((F.col("element") == element) & F.col("value").isNotNull()
                                                  & (F.col("value") != -9999)).select("value").collect())
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_top_stations(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    counts = sorted((r["count"], r.id) for r in read_table(spark, root, "observations").groupBy("id").count().collect())
    got = oj.approx_top_stations_by_rows(spark, root).collect()
    assert [r.id for r in got] == [i for _c, i in sorted(counts, key=lambda x: (-x[0], x[1]))[:10]]


def test_sample_fraction_repeatability_and_membership(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    obs = read_table(spark, root, "observations")
    a = oj.stratified_observation_sample(spark, root)
    whole, split = sorted(map(str, a.collect())), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:  # the same rows however the files are split
        assert sorted(map(str, oj.stratified_observation_sample(spark, root).collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    totals = {r.element: r["count"] for r in obs.groupBy("element").count().collect()}
    kept = {r.element: r["count"] for r in a.groupBy("element").count().collect()}
    for element, n in totals.items():
        assert abs(kept.get(element, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert a.exceptAll(obs).count() == 0


def test_trial_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = oj.trial_sample_rows(spark, root)
    assert rows.count() == 1000
    assert rows.exceptAll(read_table(spark, root, "observations")).count() == 0
