"""Running this package's Python code in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wxarchive.llm import files
from wxarchive.plans.workspace import job_path

_SHIPPED: set[str] = set()

#: Session setting for how much data Python gets at once, and its value where the session has none.
#: Spark's own default counts on short rows; with long texts its batches take hundreds of MB per executor.
BATCH_SETTING, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package, packed = Path(__file__).parent.parent, io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    path, out = files.create(job_path(spark, "code"), ".zip")
    with out:
        out.write(packed.getvalue())
    context.addPyFile(path)
    _SHIPPED.add(context.applicationId)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` in small batches, where the executors need not have the package installed."""
    spark = rows.sparkSession
    ship_package(spark)
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    return rows.mapInArrow(function, schema)
