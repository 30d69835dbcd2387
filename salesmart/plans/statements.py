"""Monthly commission statements that are issued once and stay as they are.

An order line counts from the month in which the last of its rows (line,
order, customer, salesperson) reached the source.  What arrives after a
month's statement was issued is settled in a later one, so the statements of a
salesperson always add up to the commission on everything known so far.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import as_amount, commission, line_revenue, month_start
from salesmart.functions.dates import utc_day
from salesmart.sources import ParquetFolder
from salesmart.sources.publish import fix
from salesmart.tables import SalesTables

STATEMENT = "salesman_id bigint, current_amount decimal(18,2), other_amount decimal(18,2), commission decimal(18,2), month date"


def newly_known_amounts(t: SalesTables) -> DataFrame:
    """Per salesperson and month: money on lines that became known then, for that month's orders and for others.

    Lines collapse to one row for each order and month before the first join,
    and to one for each customer and months before the second.
    """
    def arrived(name: str):
        return month_start(utc_day("inserted_at")).alias(name)

    lines = (
        t.order_details.where(F.col("order_id").isNotNull() & line_revenue().isNotNull())
        .groupBy("order_id", arrived("line_month")).agg(F.sum(line_revenue()).alias("amount"))
    )
    orders = t.order_headers.where(F.col("cust_id").isNotNull()).select("order_id", "cust_id", month_start("created_date").alias("order_month"), arrived("header_month"))
    per_customer = (
        lines.join(orders, "order_id")
        .groupBy("cust_id", "order_month", F.greatest("line_month", "header_month").alias("known_month")).agg(F.sum("amount").alias("amount"))
    )
    staff = t.salesperson.select("salesman_id", arrived("staff_month"))
    customers = t.customers.select("cust_id", "salesman_id", arrived("customer_month")).join(staff, "salesman_id")
    month = F.greatest("known_month", "customer_month", "staff_month")
    own = F.col("order_month").eqNullSafe(month)
    return (
        per_customer.join(customers, "cust_id")
        .groupBy("salesman_id", month.alias("month"))
        .agg(*(as_amount(F.coalesce(F.sum(F.when(of, F.col("amount"))), F.lit(0))).alias(name) for name, of in (("current_amount", own), ("other_amount", ~own))))
    )


def issue_statements(t: SalesTables, store: ParquetFolder, through: date | None = None) -> DataFrame:
    """Issue the statements of all months after the last one issued, up to that of ``through``; returns the new ones.

    ``store`` is partitioned by ``month`` and only ever added to.  A statement's
    commission is that on all lines known by the month's end, rounded once,
    less what earlier statements have paid.  Without ``through`` every month
    with newly known lines is issued.
    """
    spark = t.order_details.sparkSession
    figures = newly_known_amounts(t)
    if through is not None:
        figures = figures.where(F.col("month") <= F.lit(through.replace(day=1)))
    by_month = Window.partitionBy("salesman_id").orderBy("month")  # one row for each month
    known = F.sum(F.col("current_amount") + F.col("other_amount")).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    due = figures.withColumn("due", commission(known))
    issued = store.read(spark, STATEMENT)
    last = None if issued is None else issued.agg(F.max("month")).first()[0]
    if last is None:
        paid = F.lit(0)
    else:
        sums = issued.groupBy("salesman_id").agg(F.sum("commission").alias("issued"))
        due = due.where(F.col("month") > F.lit(last)).join(sums, "salesman_id", "left")
        paid = F.coalesce("issued", F.lit(0))
    before = F.coalesce(F.lag("due").over(by_month), paid)
    new = fix(due.select("salesman_id", "current_amount", "other_amount", as_amount(F.col("due") - before).alias("commission"), "month"))
    store.append(new)
    return new


# DuckDB SQL stating all statements, over views named after the tables; tests compare with it.
COMMISSION_STATEMENTS_SQL = """
WITH l AS (
  SELECT s.salesman_id, o.created_date AS ordered, d.item_quantity * d.detail_unit_price AS amount,
         date_trunc('month', timezone('UTC', GREATEST(d.inserted_at, o.inserted_at, c.inserted_at, s.inserted_at)))::DATE AS month
  FROM order_details d JOIN order_headers o ON o.order_id = d.order_id
  JOIN customers c ON c.cust_id = o.cust_id JOIN salesperson s ON s.salesman_id = c.salesman_id
  WHERE d.item_quantity IS NOT NULL AND d.detail_unit_price IS NOT NULL
), m AS (
  SELECT salesman_id, month,
         COALESCE(SUM(amount) FILTER (WHERE date_trunc('month', ordered) = month), 0) AS current_amount,
         COALESCE(SUM(amount) FILTER (WHERE ordered IS NULL OR date_trunc('month', ordered) <> month), 0) AS other_amount
  FROM l GROUP BY ALL
), r AS (
  SELECT *, ROUND(CAST(SUM(current_amount + other_amount) OVER w AS DECIMAL(18,2)) * CAST(0.1 AS DECIMAL(2,1)), 2) AS due
  FROM m WINDOW w AS (PARTITION BY salesman_id ORDER BY month)
)
SELECT salesman_id, month, CAST(current_amount AS DECIMAL(18,2)) AS current_amount, CAST(other_amount AS DECIMAL(18,2)) AS other_amount,
       CAST(due - COALESCE(LAG(due) OVER (PARTITION BY salesman_id ORDER BY month), 0) AS DECIMAL(18,2)) AS commission
FROM r
"""
