"""Typing and calendar expressions.

Metadata arrives as trimmed text in which a blank field is the empty string.
These helpers turn such text into typed, NULL-aware columns without ever
failing on bad input (Spark runs with ANSI mode on, so a plain cast of a blank
field would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five core elements of the archive, in code order.
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")

# Raw value that marks a missing daily measurement.
MISSING_VALUE = -9999

# Earth radius used by the great-circle distance rule, in km (not the usual 6371).
EARTH_RADIUS_KM = 6373.0

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def blank_as_null(c: Column | str) -> Column:
    """The text trimmed of spaces at both ends, or NULL when nothing is left."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def to_double(c: Column | str) -> Column:
    """Trimmed text as a double; NULL when blank or not a number."""
    return F.trim(_col(c)).try_cast("double")


def to_int(c: Column | str) -> Column:
    """Trimmed text as an int; NULL when blank or not an integer."""
    return F.trim(_col(c)).try_cast("int")


def country_code(station_id: Column | str) -> Column:
    """A station's country code: the first two characters of its id."""
    return F.substring(_col(station_id), 1, 2)


def reported(value: Column | str = "value") -> Column:
    """True when a raw value is present: neither NULL nor the missing sentinel."""
    v = _col(value)
    return v.isNotNull() & (v != MISSING_VALUE)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def delay_micros(loaded_at: Column | str, day: Column | str) -> Column:
    """Microseconds from 00:00 UTC of ``day`` to the instant ``loaded_at``."""
    start = F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY)
    return F.unix_micros(_col(loaded_at)) - start
