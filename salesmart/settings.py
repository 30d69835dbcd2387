"""Run parameters shared by the jobs.

A run date is fixed once per run, so every report of a run carries the same
stamp and a rerun reproduces it.  Jobs read it from the Spark setting
``salesmart.run_date`` (ISO date); without it they use ``DEFAULT_RUN_DATE``,
the run date of the worked examples.  ``salesmart.as_of`` sets the cut-off of
the as-of commission report the same way.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

# Run date of the worked examples; the previous month is December 2024.
DEFAULT_RUN_DATE = date(2025, 1, 15)

# Order-date cut-off of the as-of commission example: the close of 2023.
DEFAULT_AS_OF = date(2023, 12, 31)

# First day of the 90 days that the example predicts orders for.
DEFAULT_PREDICT_FROM = date(2024, 10, 1)


def _setting(spark: SparkSession, key: str, default: date) -> date:
    value = spark.conf.get(key, None)
    return date.fromisoformat(value) if value else default


def run_date(spark: SparkSession) -> date:
    return _setting(spark, "salesmart.run_date", DEFAULT_RUN_DATE)


def as_of_date(spark: SparkSession) -> date:
    return _setting(spark, "salesmart.as_of", DEFAULT_AS_OF)


def predict_from(spark: SparkSession) -> date:
    return _setting(spark, "salesmart.predict_from", DEFAULT_PREDICT_FROM)


# Insert time at which the example snapshot was taken: rows inserted before
# it are in the snapshot, later rows arrive through incremental loads.
DEFAULT_SNAPSHOT_TIME = datetime(2024, 7, 1, tzinfo=timezone.utc)


def snapshot_time(spark: SparkSession) -> datetime:
    """Setting ``salesmart.snapshot_time`` (ISO timestamp, UTC if no offset)."""
    value = spark.conf.get("salesmart.snapshot_time", None)
    if not value:
        return DEFAULT_SNAPSHOT_TIME
    moment = datetime.fromisoformat(value)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
