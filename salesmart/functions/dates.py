"""Calendar buckets and UTC instants, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def week_start(c: Column | str) -> Column:
    """The Monday that starts the date's week."""
    return F.trunc(_col(c), "week")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_instant(value: date | datetime) -> Column:
    """A timestamp literal for midnight UTC of a date, or for an aware datetime.

    A literal keeps comparisons on ``inserted_at`` pushable to the Parquet scan.
    """
    if isinstance(value, datetime):
        moment = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    else:
        moment = datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    return F.lit(moment)


def previous_month(run_date: date) -> tuple[date, date]:
    """First and last day of the calendar month before ``run_date``."""
    first_this = run_date.replace(day=1)
    last_prev = date.fromordinal(first_this.toordinal() - 1)
    return last_prev.replace(day=1), last_prev
