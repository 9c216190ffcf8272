"""Column expressions shared by the analyses."""

from wxarchive.functions.columns import (
    CORE_ELEMENTS,
    EARTH_RADIUS_KM,
    MISSING_VALUE,
    blank_as_null,
    country_code,
    delay_micros,
    is_blank,
    reported,
    to_double,
    to_int,
    utc_day,
)
from wxarchive.functions.geo import chord_for_km, haversine_km, km_for_chord, unit_vector

__all__ = [
    "CORE_ELEMENTS",
    "EARTH_RADIUS_KM",
    "MISSING_VALUE",
    "blank_as_null",
    "chord_for_km",
    "country_code",
    "delay_micros",
    "haversine_km",
    "is_blank",
    "km_for_chord",
    "reported",
    "to_double",
    "to_int",
    "unit_vector",
    "utc_day",
]
