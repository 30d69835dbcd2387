"""Top-k with a rank column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, ranked 1..k.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so no full sort happens.  The
    rank is numbered over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
