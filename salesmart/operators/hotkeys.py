"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task.  When a fact table has a
key with a third of its rows (a house account, a carrier bag on every till
receipt), that task does a third of the work.  Where the join feeds an
aggregation, the jobs aggregate first instead; this operator covers joins
whose output keeps every fact row.

The hot keys are the keys with at least ``hot_share`` of the left rows, so
there are at most ``1 / hot_share`` of them.  Their matching right rows (at
most one per key, because the right side is keyed) are broadcast, and the hot
fact rows join locally wherever they are.  All other rows take the ordinary
shuffle join.  The result is the same bag of rows as the plain join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def hot_keys(df: DataFrame, *keys: str, hot_share: float = 0.01) -> dict[str, list]:
    """For each column of ``keys``, the values that hold at least ``hot_share`` of the rows.

    One scan of the columns finds all of them: a sketch of the most frequent
    values and the row count come from the same aggregation, which shuffles
    one sketch for each task.  The sketch may err near the limit; which keys
    count as hot moves work and never changes a result.  At most
    ``1 / hot_share`` values for each column come back to the driver.
    """
    most = math.ceil(1 / hot_share)
    sketches = [F.call_function("approx_top_k", F.col(k), F.lit(most), F.lit(max(10_000, 10 * most))).alias(f"_{i}") for i, k in enumerate(keys)]
    found = df.agg(F.count(F.lit(1)).alias("rows"), *sketches).first()
    least = max(found["rows"] * hot_share, 1)
    return {k: [r["item"] for r in found[f"_{i}"] or () if r["item"] is not None and r["count"] >= least] for i, k in enumerate(keys)}


def split_hot_key_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float = 0.01,
    hot: list | None = None,
) -> DataFrame:
    """Join ``left`` to a ``right`` side keyed on ``key``, splitting hot left keys.

    ``right`` must hold at most one row per key for ``inner`` and ``left``
    joins; for ``left_semi`` and ``left_anti`` only its distinct keys matter.
    ``hot`` gives the hot keys when they are cheaper to find elsewhere (for
    example on the table ``left`` was derived from).  The result is exact
    whichever keys are treated as hot; the choice only moves work.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"unsupported join type {how!r}")
    if how in ("left_semi", "left_anti"):
        right = right.where(F.col(key).isNotNull()).select(key)
        order = list(left.columns)
    else:
        order = list(left.columns) + [c for c in right.columns if c != key]
    if hot is None:
        hot = hot_keys(left, key, hot_share=hot_share)[key]
    if not hot:
        return left.join(right, on=key, how=how).select(*order)
    is_hot = F.col(key).isin(hot)
    hot_right = right.where(is_hot)
    if how in ("left_semi", "left_anti"):
        hot_right = hot_right.distinct()
    if hot_right.count() > len(hot):
        # The right side is not keyed after all: no size bound, no broadcast.
        return left.join(right, on=key, how=how).select(*order)
    hot_part = left.where(is_hot).join(F.broadcast(hot_right), on=key, how=how).select(*order)
    cold_part = left.where(~is_hot | F.col(key).isNull()).join(right.where(~is_hot), on=key, how=how)
    return hot_part.unionByName(cold_part.select(*order))
