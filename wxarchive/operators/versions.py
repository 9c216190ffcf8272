"""Latest version of each station-date-element.

The archive receives corrections as new rows for the same (id, date, element)
key and repeats some rows exactly. The *latest version* of a key is its row
with the greatest ``loaded_at``; among rows loaded at the same instant, the
greatest by (value, source_flag, measurement_flag, quality_flag,
observation_time) with NULL lowest. *Current values* are the latest versions
whose value is present (neither NULL nor the -9999 sentinel); most climate
summaries are built on them so that repeats and corrections count once.

Keys are grouped on all three columns, so even the busiest station spreads
over as many groups as it has days and elements. The choice is aggregated
map-side before the shuffle, so even a key repeated across a large share of
the table reaches its reducer as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.functions.columns import reported

OBSERVATION_COLUMNS = (
    "id", "date", "element", "value", "measurement_flag", "quality_flag", "source_flag", "observation_time",
    "loaded_at",
)
KEY = ("id", "date", "element")
VERSION_ORDER = ("loaded_at", "value", "source_flag", "measurement_flag", "quality_flag", "observation_time")

# Raises every int above 0, and a number above all raised ones.
_LIFT, _SPAN = 2**31 + 1, 2**33


def latest_versions(observations: DataFrame, within: Iterable[Column] = ()) -> DataFrame:
    """One row per (id, date, element) with a date: the latest version, nine columns.

    With ``within``, one row per key and value of those columns, which are returned too.
    """
    within = list(within)
    payload = [c for c in OBSERVATION_COLUMNS if c not in KEY]
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy(*KEY, *within)
        .agg(F.max(F.struct(*VERSION_ORDER)).alias("_v"))
        .select("*", *[F.col(f"_v.{c}").alias(c) for c in payload]).drop("_v")
    )


def current_values(observations: DataFrame, elements: Iterable[str] | None = None) -> DataFrame:
    """``id, date, element, value`` of the latest versions that carry a value.

    Only loaded_at and value decide which value wins (rows that tie on both
    carry the same value). They are joined into one number, the instant in front and
    NULL as the least value, so one hash aggregate, partial before its only
    shuffle, finds the winner. Filtering on ``elements`` first is exact, since
    the element is part of the key, and lets the filter reach the Parquet scan.
    """
    if elements is not None:
        observations = observations.where(F.col("element").isin(list(elements)))
    instant = F.unix_micros("loaded_at").cast("decimal(19,0)")
    lifted = F.coalesce(F.col("value").cast("long") + _LIFT, F.lit(0)).cast("decimal(10,0)")
    newest = F.max(instant * F.lit(_SPAN).cast("decimal(10,0)") + lifted)
    value = F.pmod(newest, F.lit(_SPAN).cast("decimal(10,0)")).cast("long")
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy(*KEY)
        .agg(F.when(value > 0, value - _LIFT).cast("int").alias("value"))
        .where(reported("value"))
    )


def station_day_values(current: DataFrame, elements: Iterable[str]) -> DataFrame:
    """One row per (id, date) with a column per element (lower case), NULL when absent."""
    elements = list(elements)
    return (
        current.where(F.col("element").isin(elements))
        .groupBy("id", "date")
        .agg(*[F.max(F.when(F.col("element") == e, F.col("value"))).alias(e.lower()) for e in elements])
    )


def release_changes(observations: DataFrame, old_time: datetime, new_time: datetime) -> DataFrame:
    """What a user of the archive sees changed between two instants.

    The archive's state at an instant is the latest version of each key among the
    rows loaded by then. Returns ``id, date, element, change, old_value, new_value,
    old_quality_flag, new_quality_flag`` for each key that is new (``added``) or whose
    value or quality flag differ (``revised``). Both states come from one grouping.
    """
    state = lambda time, name: F.max(F.when(F.col("loaded_at") <= F.lit(time), F.struct(*VERSION_ORDER))).alias(name)
    both = observations.where(F.col("date").isNotNull() & (F.col("loaded_at") <= F.lit(max(old_time, new_time)))).groupBy(*KEY).agg(
        state(old_time, "old"), state(new_time, "new"))
    same = F.col("old.value").eqNullSafe(F.col("new.value")) & F.col("old.quality_flag").eqNullSafe(F.col("new.quality_flag"))
    return both.where(F.col("new").isNotNull() & (F.col("old").isNull() | ~same)).select(
        *KEY, F.when(F.col("old").isNull(), "added").otherwise("revised").alias("change"),
        F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
        F.col("old.quality_flag").alias("old_quality_flag"), F.col("new.quality_flag").alias("new_quality_flag"))
