"""Next month's units per item category from the monthly history of order lines.

For each category the monthly units (months without lines count as zero)
are fitted with a straight line, in which a month weighs half as much as one a
half-life later, and scaled by the calendar month's seasonal index (that
month's average over the history divided by the overall monthly average).  The
order lines are scanned once: the monthly history per category (categories ×
months rows) is fixed in the checkpoint folder and every later step reads it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import month_start
from salesmart.sources.publish import fix
from salesmart.tables import SalesTables


def monthly_units(t: SalesTables, last: date | None = None) -> DataFrame:
    """Units per (category, month) of line date, zero-filled from the category's first month to ``last``, or to the last month with lines."""
    lines = t.order_details.where(
        F.col("item_id").isNotNull() & F.col("item_quantity").isNotNull() & F.col("created_date").isNotNull()
    )
    per_item = lines.groupBy("item_id", month_start("created_date").alias("month")).agg(F.sum("item_quantity").alias("units"))
    if last is not None:
        per_item = per_item.where(F.col("month") <= F.lit(last))
    observed = fix(
        per_item.join(t.catalog_items.select("item_id", "category").distinct(), "item_id", "inner")
        .groupBy("category", "month")
        .agg(F.sum("units").alias("units"))
    )
    last = last or observed.agg(F.max("month").alias("last")).first()["last"]
    if last is None:
        return observed.select("category", "month", F.col("units").cast("double").alias("units"))
    spans = observed.groupBy("category").agg(F.min("month").alias("first"))
    grid = spans.select(
        "category", F.explode(F.sequence(F.col("first"), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    # NULL is one category: join on a null-safe key.
    joined = grid.join(
        observed.withColumnRenamed("category", "c").withColumnRenamed("month", "m"),
        grid["category"].eqNullSafe(F.col("c")) & (grid["month"] == F.col("m")),
        "left",
    )
    return joined.select("category", "month", F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units"))


def forecasts(history: DataFrame, months: list[date], half_life: float = 12.0) -> DataFrame:
    """The forecast of each category for each of a few ``months``, from its history before that month."""
    targets = F.explode(F.array(*[F.lit(m) for m in months]))
    past = history.select("category", "units", F.col("month").alias("past"), targets.alias("month")).where("past < month")
    t = (F.months_between("past", "month") + 1).cast("double")  # 0 for the last month, negative before
    past = past.withColumn("t", t).withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life))

    def weighted(value: Column) -> Column:
        return F.sum(F.col("w") * value)

    x, y = F.col("t"), F.col("units")
    sums = past.groupBy("category", "month").agg(
        F.sum("w").alias("n"),
        weighted(x).alias("sx"),
        weighted(y).alias("sy"),
        weighted(x * x).alias("sxx"),
        weighted(x * y).alias("sxy"),
        F.avg(y).alias("mean_all"),
        F.avg(F.when(F.month("past") == F.month("month"), y)).alias("mean_season"),
        F.count(F.lit(1)).cast("int").alias("history_months"),
    )
    slope = F.when(F.col("history_months") > 1, F.expr("(n * sxy - sx * sy) / (n * sxx - sx * sx)")).otherwise(0.0)
    index = F.when(F.col("mean_all") > 0, F.coalesce("mean_season", "mean_all") / F.col("mean_all")).otherwise(1.0)
    fitted = sums.withColumn("trend_per_month", slope).withColumn("seasonal_index", index)
    expected = (F.expr("(sy - trend_per_month * sx) / n") + F.col("trend_per_month")) * F.col("seasonal_index")
    return fitted.select("category", "month", F.greatest(expected, F.lit(0.0)).alias("forecast_units"), "trend_per_month", "seasonal_index", "history_months")


def _later(month: date, by: int) -> date:
    years, index = divmod(month.month - 1 + by, 12)
    return date(month.year + years, index + 1, 1)


def forecast_next_month(t: SalesTables) -> DataFrame:
    """Per category: the month after the last month with lines, and its forecast units."""
    history = fix(monthly_units(t))
    last = history.agg(F.max("month").alias("last")).first()["last"]
    return forecasts(history, [_later(last or date(1970, 1, 1), 1)])


def forecast_error(t: SalesTables, run_date: date) -> DataFrame:
    """How far the forecast of each of the twelve months before the run date's was from the units ordered.

    One row per category of the catalogue and month; ``previous_units``, the
    month before, is what a forecast of "as last month" would say.
    """
    this = run_date.replace(day=1)
    months = [_later(this, -k) for k in range(13, 0, -1)]
    history = fix(monthly_units(t, months[-1]))
    grid = t.catalog_items.select("category").distinct().select("category", F.explode(F.array(*map(F.lit, months))).alias("month"))

    def joined(left: DataFrame, right: DataFrame, value: str) -> DataFrame:
        right = right.select(F.col("category").alias("c"), F.col("month").alias("m"), value)
        same = F.col("category").eqNullSafe(F.col("c")) & (F.col("month") == F.col("m"))
        return left.join(right, same, "left").drop("c", "m").fillna(0, [value])

    by_month = Window.partitionBy("category").orderBy("month")
    units = joined(grid, history, "units").withColumn("units", F.col("units").cast("long"))
    units = units.withColumn("previous_units", F.lag("units").over(by_month)).where(F.col("month") > F.lit(months[0]))
    out = joined(units, forecasts(history, months[1:]), "forecast_units").withColumnRenamed("forecast_units", "forecast")
    return out.withColumn("mean_abs_error", F.avg(F.abs(F.col("forecast") - F.col("units"))).over(Window.partitionBy("category")))
