"""High-water marks and the rows after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def high_water_mark(df: DataFrame, column: str = "created_date"):
    """The greatest non-NULL value of ``column``; None when there is none.

    One scalar reaches the driver.  Timestamps travel as epoch microseconds so
    that the driver's local time zone cannot shift them.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micros = df.agg(F.max(F.unix_micros(F.col(column).cast(T.TimestampType())))).first()[0]
        return None if micros is None else ("micros", micros, isinstance(dtype, T.TimestampNTZType))
    return df.agg(F.max(column)).first()[0]


def mark_literal(mark) -> Column:
    """A literal column for a mark returned by :func:`high_water_mark`."""
    if isinstance(mark, tuple) and mark and mark[0] == "micros":
        ts = F.timestamp_micros(F.lit(mark[1]))
        return ts.cast(T.TimestampNTZType()) if mark[2] else ts
    return F.lit(mark)


def later_mark(a, b):
    """The later of two marks, either of which may be None."""
    if a is None:
        return b
    if b is None:
        return a
    key_a = a[1] if isinstance(a, tuple) else a
    key_b = b[1] if isinstance(b, tuple) else b
    return a if key_a >= key_b else b


def rows_after(df: DataFrame, mark, column: str = "created_date", on_empty: str = "all") -> DataFrame:
    """Rows whose ``column`` is strictly after ``mark``.

    With no mark, ``on_empty="all"`` takes every row, NULL cursors included
    (nothing has been loaded yet), ``"dated"`` takes the rows that have a
    cursor (rows were loaded, but none had one), and ``"none"`` takes
    nothing.  The mark is a literal, so the comparison is pushed to the
    Parquet or JDBC scan.
    """
    if mark is None:
        if on_empty == "all":
            return df
        if on_empty == "dated":
            return df.where(F.col(column).isNotNull())
        if on_empty == "none":
            return df.where(F.lit(False))
        raise ValueError(f"on_empty must be 'all', 'dated' or 'none', not {on_empty!r}")
    return df.where(F.col(column) > mark_literal(mark))
