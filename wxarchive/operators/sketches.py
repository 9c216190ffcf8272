"""Daily summaries that count the different stations in any range of days.

A day's summary is a HyperLogLog sketch of the ids that reported. Sketches of
several days merge into one in which an id counts once, and none grows beyond a
fixed size (16 kB at 14 bits) however many stations there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.plans.workspace import saved

#: Sketches have 2 to the power of this many registers; the estimate's standard error is about 0.8%.
BITS = 14


def add_to_sketches(observations: DataFrame, table: str) -> None:
    """Add the stations of newly arrived rows to the daily summaries in ``table``, which need not exist yet.

    Only the new rows are read. A day that already has a summary gets another one
    beside it, and readers merge them, so rows that are added twice change nothing.
    """
    observations.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.hll_sketch_agg("id", F.lit(BITS)).alias("stations")).write.mode("append").parquet(table)


def daily_sketches(spark: SparkSession, table: str) -> DataFrame:
    """One summary per day: ``date, stations``."""
    return spark.read.parquet(table).groupBy("date").agg(F.hll_union_agg("stations").alias("stations"))


def compact_sketches(spark: SparkSession, table: str, compacted: str) -> None:
    """Write one summary per day to the new table ``compacted``."""
    daily_sketches(spark, table).write.parquet(compacted)


def stations_between(sketches: DataFrame, first: str, last: str) -> int:
    """About how many different stations reported from the day ``first`` to ``last``, both included."""
    found = sketches.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("n")).first().n
    return found or 0


def trailing_counts(sketches: DataFrame, days: tuple[int, ...] = (1, 30, 365)) -> DataFrame:
    """About how many different stations reported in the ``days`` calendar days that end with each day.

    Returns ``date`` and a column ``stations_<n>_day(s)`` for each length. Spans of
    1, 2, 4 ... days are built by merging two of half their length, and two of them
    that overlap cover any length in between, since an id in both counts once. So a
    day takes part in a few merges, not in one per length.
    """
    span, size, results, longest = saved(sketches, "station-days"), 1, {}, max(days)
    wanted = span.select("date")
    while True:
        for n in days:
            if size <= n < 2 * size:
                results[n] = span if n == size else _merged(span, n - size)
        if 2 * size > longest:
            break
        span, size = saved(_merged(span, size), "station-spans"), 2 * size
    for n in days:
        name = f"stations_{n}_day{'s' * (n > 1)}"
        wanted = wanted.join(results[n].select("date", F.hll_sketch_estimate("stations").alias(name)), "date")
    return wanted


def _merged(span: DataFrame, back: int) -> DataFrame:
    """Each day's span together with the one that ends ``back`` days earlier."""
    return span.unionByName(span.withColumn("date", F.date_add("date", back))).groupBy("date").agg(F.hll_union_agg("stations").alias("stations"))
