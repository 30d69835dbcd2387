"""Anti joins with and without SQL ``NOT IN`` meaning.

``x NOT IN (subquery)`` is not a plain anti join: a NULL anywhere in the
subquery makes every comparison unknown, so nothing qualifies, and a NULL ``x``
qualifies only when the subquery is empty.  Spark plans ``NOT IN`` as a
null-aware anti join that broadcasts the subquery side, which does not scale
when that side is a fact table.  Here the subquery side is reduced to its
distinct keys (a partial aggregation, so a hot key costs one row per task)
and joined with an ordinary ``left_anti`` join that adaptive execution may
still broadcast when it turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The distinct non-NULL values of ``key``."""
    out = alias or key
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(out)).distinct()


def anti_join(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key equals no key of ``right``; NULLs match nothing."""
    rk = right_key or key
    return left.join(distinct_keys(right, rk, key), on=key, how="left_anti").select(*left.columns)


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` where ``left.key NOT IN (SELECT right_key FROM right)``.

    One NULL in the subquery column decides the result, so it is looked for
    first, by a filter that the scan takes over.
    """
    rk = right_key or key
    if not right.where(F.col(rk).isNull()).isEmpty():
        return left.where(F.lit(False))
    if right.isEmpty():
        return left
    return anti_join(left.where(F.col(key).isNotNull()), right, key, rk)
