"""How likely each customer is to order in the next 90 days.

Customers differ mostly in how often they order at all, and the seasons differ
for everyone.  So the share of customers that went on to order is learned from
the same 90 days of earlier years, for groups of customers with a similar
number of orders beside the average of their time, and follows the change from
one year to the next.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.publish import fix
from salesmart.tables import SalesTables

WINDOW_DAYS = 90
YEARS = 3


def _group(orders: Column, average: Column) -> Column:
    """Customers of one group have about the same number of orders beside the average; groups widen upwards."""
    return F.floor(4 * F.log2(1 + orders / average)).cast("int")


def customers_likely_to_order(t: SalesTables, as_of: date) -> DataFrame:
    """``cust_id`` and the ``probability`` of an order from ``as_of`` on, within 90 days.

    One row for each customer with an order before ``as_of``; later orders
    play no part.  One pass over the orders counts, for ``as_of`` and for the
    same day of earlier years, each customer's orders before and in the 90
    days after.  A group without enough history takes the share of all
    customers; without any history at all the probability is one half.
    """
    ordered = t.order_headers.where(F.col("cust_id").isNotNull() & (F.col("created_date") < F.lit(as_of)))
    starts = [as_of - timedelta(days=days) for days in (0, *(365 * k for k in range(1, YEARS + 1)))]

    def counts(start: date) -> Column:
        after = (F.col("created_date") >= F.lit(start)) & (F.col("created_date") < F.lit(start + timedelta(days=WINDOW_DAYS)))
        return F.struct(F.count_if(F.col("created_date") < F.lit(start)).alias("orders"), (F.count_if(after) > 0).alias("again"))

    per_customer = ordered.groupBy("cust_id").agg(F.array(*map(counts, starts)).alias("times"))
    known = per_customer.join(t.customers.select("cust_id"), "cust_id", "left_semi")
    rows = fix(known.select("cust_id", F.posexplode("times").alias("year", "then")).select("cust_id", "year", "then.*").where("orders > 0"))

    years = rows.groupBy("year").agg(F.avg("orders").alias("average"), F.avg(F.col("again").cast("double")).alias("share"), F.count(F.lit(1)).alias("n"))
    seen = {r["year"]: r for r in years.collect()}  # one row for each year
    shares = [seen[y]["share"] for y in range(1, YEARS + 1) if y in seen]
    # The coming share goes on from the last one as that did from the one before.
    expected = 0.5 if not shares else min(1.0, shares[0] * (shares[0] / shares[1] if len(shares) > 1 and shares[1] else 1.0))
    averages = F.create_map(*(x for y, r in seen.items() for x in (F.lit(y), F.lit(r["average"])))) if seen else F.create_map(F.lit(0), F.lit(1.0))
    grouped = rows.withColumn("group", _group(F.col("orders"), averages[F.col("year")]))

    overall = sum(r["share"] * r["n"] for y, r in seen.items() if y) / max(sum(r["n"] for y, r in seen.items() if y), 1)
    learned = grouped.where("year > 0").groupBy("group").agg(((F.count_if("again") + 20 * F.lit(overall)) / (F.count(F.lit(1)) + 20)).alias("learned"))
    trend = expected / overall if overall else 1.0
    chance = F.coalesce(F.col("learned") * trend, F.lit(expected))
    return grouped.where("year = 0").join(F.broadcast(learned), "group", "left").select("cust_id", F.least(chance, F.lit(1.0)).alias("probability"))
