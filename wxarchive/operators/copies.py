"""Stations whose records copy another station's, which would count twice in every average."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Consecutive values of an element that two records must share before they are compared.
STRETCH = 3


def copied_records(values: DataFrame, min_shared: int = 30, min_equal: float = 0.9) -> DataFrame:
    """Pairs of stations that reported the same values: ``id1, id2, shared_values, equal_values, first_date, last_date``.

    ``values`` has one ``value`` per ``id, date, element``. A pair has at least
    ``min_shared`` dates and elements in common, and equal values in at least the
    share ``min_equal`` of them; the dates bound the equal ones.

    Two records are compared only if they share a stretch of :data:`STRETCH`
    consecutive values with their dates, found through its hash. Chance seldom makes
    one, and a copy, even of a small part of a record, has many. A copy can be missed
    where one of the records has further days between nearly all that they share.
    """
    order = Window.partitionBy("id", "element").orderBy("date")
    following = [F.lead(c, i).over(order) for i in range(1, STRETCH) for c in ("date", "value")]
    stretches = values.withColumn("_last", F.lead("date", STRETCH - 1).over(order)).select(
        "id", "_last", F.xxhash64("element", "date", "value", *following).alias("stretch")).where(F.col("_last").isNotNull()).drop("_last")
    pairs = stretches.withColumnRenamed("id", "id1").join(stretches.withColumnRenamed("id", "id2"), "stretch").where(
        F.col("id1") < F.col("id2")).select("id1", "id2").distinct()
    first = values.select(F.col("id").alias("id1"), "date", "element", F.col("value").alias("_v1"))
    second = values.select(F.col("id").alias("id2"), "date", "element", F.col("value").alias("_v2"))
    equal = F.col("_v1") == F.col("_v2")
    return (
        pairs.join(first, "id1").join(second, ["id2", "date", "element"]).groupBy("id1", "id2")
        .agg(F.count(F.lit(1)).alias("shared_values"), F.count_if(equal).alias("equal_values"),
             F.min(F.when(equal, F.col("date"))).alias("first_date"), F.max(F.when(equal, F.col("date"))).alias("last_date"))
        .where((F.col("shared_values") >= min_shared) & (F.col("equal_values") >= min_equal * F.col("shared_values")))
    )
