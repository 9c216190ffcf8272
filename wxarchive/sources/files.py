"""File-level questions about an archive, answered by Spark jobs.

Listings, sizes and line counts run as distributed scans rather than shell
tools on one machine. Listings read file metadata only: the ``binaryFile``
source never loads a file's content unless the content column is selected.
Empty files are not listed by that source, and marker files whose names start
with ``_`` or ``.`` are skipped by every file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _base_name(path_col):
    return F.element_at(F.split(path_col, "/"), -1)


def list_files(spark: SparkSession, root: str, pattern: str = "*", recursive: bool = False) -> DataFrame:
    """``path, file_name, bytes`` of the non-empty files under ``root`` matching ``pattern``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    files = reader.load(root).select("path", "length")
    return files.where(F.col("length") > 0).select(
        "path", _base_name(F.col("path")).alias("file_name"), F.col("length").alias("bytes")
    )


def yearly_files(spark: SparkSession, root: str) -> DataFrame:
    """The archive's ``<year>.csv`` style files: ``file_name, year, bytes``."""
    files = list_files(spark, root, "[0-9][0-9][0-9][0-9].csv*")
    return files.select(
        "file_name", F.regexp_extract("file_name", r"^(\d{4})\.", 1).cast("int").alias("year"), "bytes"
    )


def size_by_directory(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty files and bytes per directory under ``root``, plus a ``total`` row.

    Directory names are relative to ``root``; a single rollup gives the
    per-directory rows and the total in one aggregation.
    """
    from urllib.parse import urlparse

    root_path = urlparse(root).path.rstrip("/") + "/"
    parent = F.concat(F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1), F.lit("/"))
    relative = F.substring(parent, F.instr(parent, root_path) + len(root_path), 1 << 30)
    directory = F.regexp_replace(relative, "/$", "")
    return (
        list_files(spark, root, recursive=True)
        .withColumn("directory", directory)
        .rollup("directory")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
        .select(F.coalesce("directory", F.lit("total")).alias("directory"), "files", "bytes")
    )


def line_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lines per file under ``path`` (gzip files decompressed), counted without parsing."""
    return (
        spark.read.text(path)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def reconcile_export(table: DataFrame, path: str) -> DataFrame:
    """One row comparing a table's row count with the lines written under ``path``.

    Both counts come from one aggregation over the union of the two inputs.
    """
    spark = table.sparkSession
    tagged = table.select(F.lit(True).alias("_table")).unionByName(
        spark.read.text(path).select(F.lit(False).alias("_table"))
    )
    counts = tagged.agg(
        F.count_if(F.col("_table")).alias("table_rows"), F.count_if(~F.col("_table")).alias("file_lines")
    )
    return counts.withColumn("equal", F.col("table_rows") == F.col("file_lines"))
