"""Readers for the archive's formats and the CSV export sink."""

from wxarchive.sources.tables import read_table
from wxarchive.sources.sinks import count_lines, write_csv

__all__ = ["count_lines", "read_table", "write_csv"]
