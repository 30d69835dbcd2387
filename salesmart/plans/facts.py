"""Order-line aggregates shared by the reports.

Order lines are the largest table.  Every report that credits lines to an
order, customer or salesperson first collapses lines to one row per order,
and every report that credits lines to an item collapses them to one row per
item.  Both are hash aggregations with a map-side partial step, so a hot item
or a huge order becomes one row per task before any shuffle, and the joins
that follow are between keyed tables of roughly equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import line_revenue
from salesmart.sources.publish import fix
from salesmart.tables import SalesTables


def lines_per_order(t: SalesTables) -> DataFrame:
    """Per non-NULL ``order_id``: line count, priced-line count, units and revenue.

    ``revenue`` skips lines whose quantity or price is NULL and is NULL when
    no line is priced; ``priced_lines`` counts the lines it sums.
    """
    if "lines_per_order" in t.shared:
        return t.shared["lines_per_order"]
    rev = line_revenue()
    return (
        t.order_details.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(rev).alias("priced_lines"),
            F.sum("item_quantity").alias("units"),
            F.sum(rev).alias("revenue"),
        )
    )


def lines_per_item(t: SalesTables) -> DataFrame:
    """Per non-NULL ``item_id``: line count, units and revenue, NULLs skipped."""
    if "lines_per_item" in t.shared:
        return t.shared["lines_per_item"]
    rev = line_revenue()
    return (
        t.order_details.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(rev).alias("priced_lines"),
            F.sum("item_quantity").alias("units"),
            F.sum(rev).alias("revenue"),
        )
    )


def order_facts(tables: SalesTables, order_filter=None) -> DataFrame:
    """Order headers with their line aggregates: one row per order that has lines.

    ``order_filter`` restricts the headers (for example by order date) before
    the join.  Orders without lines are left out; callers that need them join
    the headers themselves.
    """
    headers = tables.order_headers.select("order_id", "cust_id", "created_date")
    if order_filter is not None:
        headers = headers.where(order_filter)
    return headers.join(lines_per_order(tables), on="order_id", how="inner")


def customer_facts(tables: SalesTables, order_filter=None) -> DataFrame:
    """Per non-NULL ``cust_id`` of an order: lines, priced lines and revenue."""
    if order_filter is None and "customer_facts" in tables.shared:
        return tables.shared["customer_facts"]
    return (
        order_facts(tables, order_filter)
        .where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("priced_lines").alias("priced_lines"),
            F.sum("revenue").alias("revenue"),
        )
    )


def salesperson_facts(tables: SalesTables, order_filter=None) -> DataFrame:
    """Per non-NULL ``salesman_id`` of a customer: priced lines and revenue."""
    customers = tables.customers.select("cust_id", "salesman_id").where(F.col("salesman_id").isNotNull())
    return (
        customer_facts(tables, order_filter)
        .join(customers, on="cust_id", how="inner")
        .groupBy("salesman_id")
        .agg(F.sum("priced_lines").alias("priced_lines"), F.sum("revenue").alias("revenue"))
    )


def share_line_aggregates(t: SalesTables) -> SalesTables:
    """Compute the line aggregates per order, item and customer once for several reports.

    Each report prunes the aggregate to the columns it needs, so separate
    reports never share a scan of the order lines, or their join with the
    orders, on their own.  Storing the aggregates in the checkpoint folder
    turns one scan of the lines for each report into one for each aggregate,
    and a lost executor costs a re-read.
    """
    if "customer_facts" in t.shared:
        return t
    t = t.with_shared(lines_per_order=fix(lines_per_order(t)), lines_per_item=fix(lines_per_item(t)))
    return t.with_shared(customer_facts=fix(customer_facts(t)))
