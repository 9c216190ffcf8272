"""A keyed table of the latest version of every station-date-element, fed in batches.

Each arriving batch is reduced to its own latest version per key and written
to its own folder, named by the batch id; running a batch again replaces that
folder with the same rows, so replays change nothing. Reading merges all
batches with the latest-version rule, which is associative and commutative:
the table is the same whatever the batch boundaries and whatever order the
batches came in. ``compact`` folds the log into one base table when it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.functions.columns import utc_day
from wxarchive.operators.versions import KEY, OBSERVATION_COLUMNS, latest_versions
from wxarchive.streaming.changelog import BATCH, batch_writer, read_changes
from wxarchive.streaming.jobs import run_batches


def upsert_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Merge one batch of observation rows into the keyed table at ``table``."""
    latest_versions(batch).write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table: one row per (id, date, element) with its latest version.

    A batch has a key once, so no key repeats often and nothing is gained by reducing rows
    before the shuffle: dealing them out by key first saves one of two sorts.
    """
    return latest_versions(read_changes(spark, table).drop(BATCH).repartition(*KEY)).select(*OBSERVATION_COLUMNS)


def run_upserts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge each arrived micro-batch into the keyed table, then stop."""
    run_batches(stream, table, checkpoint, latest_versions)


def upsert_days(rows: DataFrame, table: str) -> None:
    """Merge rows as one batch per UTC calendar day of arrival, all days in one job.

    The column ``batch`` holds the day, as days since 1970. A day that comes again
    adds rows that the merge drops, so replays change nothing, and the number of
    files follows the data and not the calendar.
    """
    day = F.unix_date(utc_day("loaded_at"))
    latest_versions(rows, [day.alias(BATCH)]).write.mode("append").parquet(table)


def compact(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Start a new table at ``out`` with everything merged into one batch, and return it.

    The batch has the number of the newest one merged, so later batches of the
    same stream go on from there and are read together with it.
    """
    newest = read_changes(spark, table).agg(F.max(BATCH)).first()[0]
    batch_writer(out)(read_latest(spark, table), newest)
    return read_latest(spark, out)
