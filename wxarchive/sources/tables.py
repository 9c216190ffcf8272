"""Access to the archive tables stored as Parquet.

The archive keeps five tables side by side in one folder, one Parquet dataset
each: ``observations`` (daily values in long form), ``stations``,
``inventory``, ``countries`` and ``states``. Reading through Parquet gives the
jobs column pruning and filter pushdown for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("observations", "stations", "inventory", "countries", "states")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one archive table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
