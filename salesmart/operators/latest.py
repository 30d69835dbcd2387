"""The winning row per key under an ordering, as an aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, rank: list[Column], keep_null_key: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the row whose ``rank`` struct is least.

    With ``keep_null_key`` the rows with a NULL key form one more group.

    ``min_by`` is an ordinary aggregate with a partial (map-side) step, so a
    key with millions of rows reduces to one candidate per task before the
    shuffle.  A window partitioned by key would instead send all of them to
    one task.
    """
    cols = [c for c in df.columns if c != key]
    source = df if keep_null_key else df.where(F.col(key).isNotNull())
    return (
        source.groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.struct(*rank)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
    )
