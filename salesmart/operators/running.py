"""Running totals over the order of a whole table, without one task that holds it all.

A window without a partition key sends every row to one task.  Here the rows
are divided into ranges of the order, each task totals its own range, and the
few range totals give every range its starting value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.publish import fix


def running_total(df: DataFrame, order: Sequence[str], value: str, name: str = "before") -> DataFrame:
    """``df`` with the sum of ``value`` over all rows earlier in ``order`` (0 for the first).

    Rows that are equal in every ``order`` column come in any order among
    themselves and share one range, so ``order`` should be nearly unique.
    NULL sorts first and adds nothing.
    """
    # The ranges are drawn from a sample; fixing them keeps totals and rows in step.
    ranged = fix(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = (Window.unboundedPreceding, -1)
    # One row for each range; their number is that of the shuffle partitions.
    starts = ranged.groupBy("_range").agg(F.sum(value).alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_start")
    )
    inside = F.sum(value).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(*earlier))
    return (
        ranged.withColumn(name, F.coalesce(inside, F.lit(0)))
        .join(F.broadcast(starts), "_range")
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_range", "_start")
    )
