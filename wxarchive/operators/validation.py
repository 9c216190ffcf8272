"""Writing validated observations: accepted rows and quarantined rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_validated(labelled: DataFrame, path: str) -> DataFrame:
    """Write accepted and quarantined rows apart, in one pass, and return all of them as written.

    Below the new folder ``path`` lie ``rows/outcome=accepted``, ``rows/outcome=quarantined``
    (with the reason) and ``counts``, a small table of ``reason, row_count`` (NULL: accepted).
    """
    spark = labelled.sparkSession
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    labelled.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows").drop("outcome")
    rows.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count")).coalesce(1).write.parquet(f"{path}/counts")
    return rows.select(labelled.columns)
