"""Scores of customers by how recently, how often and for how much they ordered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import as_amount
from salesmart.operators import running_total
from salesmart.plans.facts import lines_per_order
from salesmart.sources.publish import fix
from salesmart.tables import SalesTables


def rank_score(df: DataFrame, column: str, parts: int = 5) -> Column:
    """A score from 1 to ``parts``: 1 plus the whole part of ``parts × smaller / rows``.

    ``smaller`` is the number of rows with a smaller value, so equal values
    score the same.  Rows are counted for each value first, and a running
    total over the values finds the least one of every score; those few
    limits make the score a plain expression that needs no join.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    smaller = running_total(counts, [column], "n", "smaller")
    rows = df.count()
    limits = smaller.agg(*(F.min(F.when(F.col("smaller") * parts >= k * rows, F.col(column))).alias(f"from_{k + 1}") for k in range(1, parts))).first()
    score = F.lit(1)
    for limit in limits or ():
        if limit is not None:
            score = score + (F.col(column) >= F.lit(limit)).cast("int")
    return score


def customer_segments(t: SalesTables, run_date: date) -> DataFrame:
    """Every customer with an order up to ``run_date``, with scores from 1 to 5.

    ``last_order``, ``orders`` and ``revenue`` count orders dated up to
    ``run_date``; ``recency``, ``frequency`` and ``monetary`` score them among
    all returned customers, 5 being best.  Orders collapse to one row for each
    customer before the join, so a house account costs one row for each task.
    """
    headers = t.order_headers.where(F.col("cust_id").isNotNull() & (F.col("created_date") <= F.lit(run_date)))
    ordered = (
        headers.join(lines_per_order(t).select("order_id", "revenue"), "order_id", "left")
        .groupBy("cust_id")
        .agg(F.max("created_date").alias("last_order"), F.count(F.lit(1)).alias("orders"), as_amount(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"))
    )
    customers = fix(ordered.join(t.customers.select("cust_id"), "cust_id", "left_semi"))
    scores = {"recency": "last_order", "frequency": "orders", "monetary": "revenue"}
    return customers.select("*", *(rank_score(customers, column).alias(name) for name, column in scores.items()))


# DuckDB SQL stating the result, over views named after the tables; tests compare with it.
CUSTOMER_SEGMENTS_SQL = """
WITH o AS (SELECT order_id, cust_id, created_date FROM order_headers WHERE created_date <= DATE '{run_date}'),
r AS (SELECT order_id, SUM(item_quantity * detail_unit_price) AS revenue FROM order_details GROUP BY order_id),
c AS (
  SELECT o.cust_id, MAX(o.created_date) AS last_order, COUNT(*) AS orders, CAST(COALESCE(SUM(r.revenue), 0) AS DECIMAL(18,2)) AS revenue
  FROM o LEFT JOIN r ON r.order_id = o.order_id WHERE o.cust_id IN (SELECT cust_id FROM customers) GROUP BY o.cust_id
)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary
FROM c
"""
