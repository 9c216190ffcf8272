"""Fixed-width metadata files: stations, inventory, countries and states.

A layout lists each field's name, 1-based start column, width and type. Every
field is the trimmed slice of its line; a blank slice, or one past the end of a
short line, is NULL; numbers that do not parse are NULL rather than errors.
The layouts are data, so a file with other columns needs only a new layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.functions.columns import blank_as_null

Layout = Sequence[tuple[str, int, int, str]]

# Station list: name, start column, width, type.
STATIONS_LAYOUT: Layout = (
    ("id", 1, 11, "string"),
    ("latitude", 13, 8, "double"),
    ("longitude", 22, 9, "double"),
    ("elevation", 32, 6, "double"),
    ("state", 39, 2, "string"),
    ("name", 42, 30, "string"),
    ("gsn_flag", 73, 3, "string"),
    ("hcn_crn_flag", 77, 3, "string"),
    ("wmo_id", 81, 5, "string"),
)

# Inventory: name, start column, width, type.
INVENTORY_LAYOUT: Layout = (
    ("id", 1, 11, "string"),
    ("latitude", 13, 8, "double"),
    ("longitude", 22, 9, "double"),
    ("element", 32, 4, "string"),
    ("first_year", 37, 4, "int"),
    ("last_year", 42, 4, "int"),
)

# Country and state lookups: a two-letter code and a name of up to 47 characters.
LOOKUP_LAYOUT: Layout = (
    ("code", 1, 2, "string"),
    ("name", 4, 47, "string"),
)


def parse_fixed_width(lines: DataFrame, layout: Layout, column: str = "value") -> DataFrame:
    """Slice a DataFrame of text lines into typed columns by ``layout``."""
    fields = []
    for name, start, width, kind in layout:
        text = blank_as_null(F.substring(F.col(column), start, width))
        fields.append((text if kind == "string" else text.try_cast(kind)).alias(name))
    return lines.select(*fields)


def read_fixed_width(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a fixed-width text file (plain or gzip) into typed columns."""
    return parse_fixed_width(spark.read.text(path), layout)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station list as nine typed columns."""
    return read_fixed_width(spark, path, STATIONS_LAYOUT)


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """The inventory as six typed columns."""
    return read_fixed_width(spark, path, INVENTORY_LAYOUT)


def read_lookups(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Several code-and-name lookup files as one table tagged with ``lookup``."""
    frames = [read_fixed_width(spark, p, LOOKUP_LAYOUT).select(F.lit(name).alias("lookup"), "code", "name")
              for name, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
