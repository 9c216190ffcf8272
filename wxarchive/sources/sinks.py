"""Headerless CSV exports.

Exports replace any earlier output at their path. When an order is asked for,
rows are range-partitioned on the sort keys and sorted inside each part, so
that the part files, concatenated in name order, are in that order; a plain
global sort followed by a repartition would lose it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wxarchive.plans.workspace import saved


def write_csv(
    df: DataFrame,
    path: str,
    parts: int | None = None,
    order_by: Sequence[Column | str] | None = None,
) -> None:
    """Write ``df`` as headerless CSV in ``parts`` files, replacing ``path``."""
    out = df
    if order_by:
        if parts == 1:
            out = df.repartition(1).sortWithinPartitions(*order_by)
        else:
            n = parts or df.sparkSession.sparkContext.defaultParallelism
            out = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    elif parts:
        out = df.repartition(parts)
    out.write.mode("overwrite").option("header", False).csv(path)


def count_lines(spark: SparkSession, path: str) -> int:
    """Number of lines in the data files under ``path`` (markers are skipped)."""
    return spark.read.text(path).count()


def write_export(
    df: DataFrame,
    path: str,
    parts: int | None = None,
    order_by: Sequence[Column | str] | None = None,
) -> tuple[DataFrame, int]:
    """Write an export and fail unless it holds one line per row of ``df``.

    The rows are computed once, into a Parquet table in the shared folder. The
    export is written from that table, and the lines are counted by reading the
    written files back. Returns the table and the number of lines, so that callers
    go on with what was written.
    """
    table = saved(df, "export")
    write_csv(table, path, parts, order_by)
    rows, lines = table.count(), count_lines(df.sparkSession, path)
    if rows != lines:
        raise RuntimeError(f"export {path} has {lines} lines for {rows} rows")
    return table, lines
