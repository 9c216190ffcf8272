"""The yearly daily-observation archive: one headerless CSV file per year.

Each line holds eight fields: id, date (``yyyyMMdd``), element, value,
measurement_flag, quality_flag, source_flag, observation_time. The schema is
declared, never inferred. Parsing is permissive: a field that does not parse
(a bad date or value, or a short line) becomes NULL and the row is kept, so
the row count always equals the line count. Files may be gzip-compressed; each
gzip file is read by one task, so scan parallelism is the file count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("measurement_flag", T.StringType()),
    T.StructField("quality_flag", T.StringType()),
    T.StructField("source_flag", T.StringType()),
    T.StructField("observation_time", T.StringType()),
])


def year_glob(root: str, years: tuple[int, int] | None = None) -> str:
    """Path glob of the archive files, all of them or an inclusive year range by name."""
    root = root.rstrip("/")
    if years is None:
        return f"{root}/*.csv*"
    first, last = years
    names = ",".join(str(y) for y in range(first, last + 1))
    return f"{root}/{{{names}}}.csv*"


def read_daily(spark: SparkSession, root: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Read the archive files under ``root`` (optionally an inclusive year range) as typed rows."""
    return (
        spark.read.schema(DAILY_SCHEMA)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyyMMdd")
        .csv(year_glob(root, years))
    )


def ingest_daily(spark: SparkSession, root: str, out: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Read the archive files and write them as one typed Parquet table at ``out``.

    Returns the written table.
    """
    read_daily(spark, root, years).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
