"""Sales analytics beyond the ten published reports.

Period views (per month, per week, per day), as-of and previous-month
variants, customer cohorts, active accounts, price overrides, top-k lists,
cross-report reconciliation and approximate sketches.  Plans aggregate order
lines before joining wherever the result allows, so a hot customer, item or
salesperson is reduced map-side to one row per task; the joins that must
keep every line (quantiles, distinct buyers) split hot keys instead.
"""

from __future__ import annotations

import math
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import as_amount, commission, line_revenue, month_start, week_start
from salesmart.functions.dates import previous_month
from salesmart.functions.postal import is_six_ascii_digits
from salesmart.operators import anti_join, split_hot_key_join, top_k
from salesmart.plans import reports
from salesmart.plans.facts import customer_facts, lines_per_item, lines_per_order, salesperson_facts, share_line_aggregates
from salesmart.tables import SalesTables


# Orders per customer and period


def _customer_period_orders(t: SalesTables, bucket: Column, bucket_name: str) -> DataFrame:
    headers = t.order_headers.where(F.col("cust_id").isNotNull() & F.col("created_date").isNotNull()).select(
        "order_id", "cust_id", bucket.alias(bucket_name)
    )
    per_order = headers.join(lines_per_order(t).select("order_id", "revenue"), "order_id", "left")
    per_period = per_order.groupBy("cust_id", bucket_name).agg(
        F.count(F.lit(1)).alias("orders"), as_amount(F.sum("revenue")).alias("revenue")
    )
    return per_period.join(t.customers.select("cust_id"), "cust_id", "left_semi")


def customer_monthly_orders(t: SalesTables) -> DataFrame:
    """Per known customer and calendar month of order date: orders and money charged."""
    return _customer_period_orders(t, month_start("created_date"), "month")


def customer_weekly_orders(t: SalesTables) -> DataFrame:
    """Per known customer and Monday-starting week of order date: orders and money charged."""
    return _customer_period_orders(t, week_start("created_date"), "week_start")


def customer_order_span(t: SalesTables) -> DataFrame:
    """Per customer with orders: order count, first and last order date."""
    spans = (
        t.order_headers.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("created_date").alias("first_order"),
            F.max("created_date").alias("last_order"),
        )
    )
    return spans.join(t.customers.select("cust_id"), "cust_id", "left_semi")


def daily_revenue(t: SalesTables) -> DataFrame:
    """Per line creation date: lines, units and money charged."""
    return (
        t.order_details.where(F.col("created_date").isNotNull())
        .groupBy(F.col("created_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("item_quantity").cast("bigint").alias("units"),
            as_amount(F.sum(line_revenue())).alias("revenue"),
        )
    )


def new_customers_per_month(t: SalesTables) -> DataFrame:
    """Customers created per month and how many have a known salesperson."""
    per_salesperson = (
        t.customers.where(F.col("created_date").isNotNull())
        .groupBy(month_start("created_date").alias("month"), "salesman_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = t.salesperson.select("salesman_id").distinct().withColumn("known", F.lit(True))
    return (
        per_salesperson.join(known, "salesman_id", "left")
        .groupBy("month")
        .agg(
            F.sum("n").alias("new_customers"),
            F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("bigint").alias("with_salesperson"),
        )
    )


def category_monthly_amount(t: SalesTables) -> DataFrame:
    """Per category and month of the line's date: units and money charged."""
    priced = t.order_details.where(
        F.col("created_date").isNotNull()
        & F.col("item_quantity").isNotNull()
        & F.col("detail_unit_price").isNotNull()
        & F.col("item_id").isNotNull()
    )
    per_item = priced.groupBy("item_id", month_start("created_date").alias("month")).agg(
        F.sum("item_quantity").alias("units"), F.sum(line_revenue()).alias("amount")
    )
    return (
        per_item.join(t.catalog_items.select("item_id", "category"), "item_id", "inner")
        .groupBy("category", "month")
        .agg(F.sum("units").cast("bigint").alias("units"), as_amount(F.sum("amount")).alias("amount"))
    )


# Commission variants


def salesperson_monthly_commission(t: SalesTables) -> DataFrame:
    """Per salesperson and month of order date: revenue and commission."""
    headers = t.order_headers.where(F.col("cust_id").isNotNull() & F.col("created_date").isNotNull()).select(
        "order_id", "cust_id", month_start("created_date").alias("month")
    )
    per_customer = (
        headers.join(lines_per_order(t), "order_id", "inner")
        .groupBy("cust_id", "month")
        .agg(F.sum("priced_lines").alias("priced_lines"), F.sum("revenue").alias("revenue"))
        .where(F.col("priced_lines") > 0)
    )
    customers = t.customers.select("cust_id", "salesman_id").where(F.col("salesman_id").isNotNull())
    per_salesperson = (
        per_customer.join(customers, "cust_id", "inner")
        .groupBy("salesman_id", "month")
        .agg(as_amount(F.sum("revenue")).alias("total_order_amount"))
        .join(t.salesperson.select("salesman_id"), "salesman_id", "left_semi")
    )
    return per_salesperson.withColumn("commission", commission("total_order_amount"))


def salesperson_commission_as_of(t: SalesTables, as_of: date) -> DataFrame:
    """The commission report counting only orders dated on or before ``as_of``."""
    in_range = F.col("created_date").isNotNull() & (F.col("created_date") <= F.lit(as_of))
    facts = salesperson_facts(t, in_range).select("salesman_id", as_amount("revenue").alias("total_order_amount"))
    out = t.salesperson.select("salesman_id").join(facts, "salesman_id", "left")
    return out.withColumn("commission", commission("total_order_amount")).withColumn(
        "as_of_date", F.lit(as_of).cast("date")
    )


def salesperson_commission_by_order_owner(t: SalesTables, run_date: date) -> DataFrame:
    """The commission report with each order credited to the salesperson who took it.

    Orders that nobody known took count for nobody.  The customer's own
    salesperson plays no part.
    """
    owners = t.order_salespersons.where(F.col("salesman_id").isNotNull()).select("order_id", "salesman_id")
    credited = (
        lines_per_order(t).where("priced_lines > 0").join(owners, "order_id")
        .groupBy("salesman_id").agg(as_amount(F.sum("revenue")).alias("total_order_amount"))
    )
    out = t.salesperson.select("salesman_id").join(credited, "salesman_id", "left")
    return reports.stamp(out.withColumn("commission", commission("total_order_amount")), run_date)


# Shipments


def _bad_address() -> Column:
    return ~F.coalesce(is_six_ascii_digits("postal_code"), F.lit(False))


def customer_shipments_previous_month(t: SalesTables, run_date: date) -> DataFrame:
    """Customers whose orders were shipped in the month before ``run_date``.

    ``orders`` and ``shipments`` count what left in that month, and
    ``bad_addresses`` the shipments without a code of exactly six digits.
    """
    first, last = previous_month(run_date)
    sent = (
        t.shipments.where(F.col("shipped_date").between(F.lit(first), F.lit(last)) & F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("shipments"), F.count_if(_bad_address()).alias("bad_addresses"))
    )
    per_customer = (
        sent.join(t.order_headers.select("order_id", "cust_id"), "order_id").where(F.col("cust_id").isNotNull())
        .groupBy("cust_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("shipments").alias("shipments"), F.sum("bad_addresses").alias("bad_addresses"))
    )
    out = t.customers.select("cust_id", "cust_name").join(per_customer, "cust_id")
    return reports.stamp(out, run_date)


def unshipped_orders(t: SalesTables, run_date: date, recorded_from: date = date(2023, 7, 1)) -> DataFrame:
    """Orders with lines of which nothing has left by ``run_date``: how long they wait, and what may hold them up.

    Shipments are recorded for orders from ``recorded_from`` on, so older
    orders are left out.  ``booked`` counts an order's booked shipments and
    ``bad_addresses`` those without a code of exactly six digits.
    """
    waiting = t.order_headers.where(F.col("created_date").between(F.lit(recorded_from), F.lit(run_date))).select("order_id", "cust_id", "created_date")
    booked = (
        t.shipments.where(F.col("order_id").isNotNull()).groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("booked"), F.count_if(_bad_address()).alias("bad_addresses"), F.min("shipped_date").alias("left"))
    )
    orders = waiting.join(lines_per_order(t).select("order_id", "revenue"), "order_id").join(booked, "order_id", "left")
    return orders.where(F.col("left").isNull() | (F.col("left") > F.lit(run_date))).select(
        "order_id",
        "cust_id",
        "created_date",
        F.date_diff(F.lit(run_date), "created_date").alias("days_open"),
        F.coalesce("booked", F.lit(0)).alias("booked"),
        F.coalesce("bad_addresses", F.lit(0)).alias("bad_addresses"),
        as_amount("revenue").alias("amount"),
    )


# Previous-month and plain anti-join variants


def items_unsold_previous_month(t: SalesTables, run_date: date) -> DataFrame:
    """Items with no line dated in the calendar month before ``run_date``."""
    first, last = previous_month(run_date)
    sold = t.order_details.where(F.col("created_date").between(F.lit(first), F.lit(last)))
    out = anti_join(t.catalog_items.select("item_id", "item_description"), sold, "item_id")
    return reports.stamp(out, run_date)


def customers_shipped_previous_month(t: SalesTables, run_date: date) -> DataFrame:
    """Customers with a delivery-address row created in the month before ``run_date``."""
    first, last = previous_month(run_date)
    shipped = (
        t.ship_to.where(F.col("created_date").between(F.lit(first), F.lit(last)) & F.col("cust_id").isNotNull())
        .select("cust_id")
        .distinct()
    )
    out = t.customers.select("cust_id", "cust_name").join(shipped, "cust_id", "left_semi")
    return reports.stamp(out, run_date)


def invalid_postal_codes_previous_month(t: SalesTables, run_date: date) -> DataFrame:
    """Address rows of the previous month whose code is NULL or not six ASCII digits."""
    first, last = previous_month(run_date)
    in_month = t.ship_to.where(F.col("created_date").between(F.lit(first), F.lit(last)))
    bad = F.col("postal_code").isNull() | ~is_six_ascii_digits("postal_code")
    return in_month.where(bad).select("cust_id", "postal_code", "created_date", "inserted_at")


def unsold_items_plain_anti(t: SalesTables, run_date: date) -> DataFrame:
    """Items on no order line; NULL item ids on lines are ignored."""
    return reports.stamp(anti_join(t.catalog_items.select("item_id", "item_description"), t.order_details, "item_id"), run_date)


def customers_without_ship_to_plain_anti(t: SalesTables, run_date: date) -> DataFrame:
    """Customers with no delivery address; NULL customer ids on addresses are ignored."""
    return reports.stamp(anti_join(t.customers.select("cust_id", "cust_name"), t.ship_to, "cust_id"), run_date)


def customer_repeat_rate(t: SalesTables) -> DataFrame:
    """Monthly cohorts: of the customers whose first order fell in a month, how many order again later.

    A cohort is the known customers whose first dated order is in
    ``cohort_month``.  For each later month with activity, ``active``
    counts the cohort's customers with an order that month and ``rate`` is
    ``active / customers``.  Orders reduce to distinct (customer, month)
    pairs first, so a customer with thousands of orders counts once per
    month; the first month is a window over one customer's months (at most
    one row per calendar month), and a cohort's size is its month-0 count.
    The order headers are scanned once.
    """
    orders = t.order_headers.where(F.col("cust_id").isNotNull() & F.col("created_date").isNotNull())
    active = (
        orders.select("cust_id", month_start("created_date").alias("month"))
        .distinct()
        .join(t.customers.select("cust_id"), "cust_id", "left_semi")
    )
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("cust_id")))
    counts = with_cohort.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("customers", size)
    # One row per cohort and month up to the last month with an order, 0 where nobody came back.
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy(F.lit(0)))
    months = sized.withColumn("last", last).where("months_since = 0").select(
        "cohort_month", "customers", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since")
    )
    filled = months.join(sized.drop("customers"), ["cohort_month", "months_since"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return filled.select("cohort_month", "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("rate"))


def salesperson_active_accounts(t: SalesTables, run_date: date, days: int = 90) -> DataFrame:
    """Per salesperson: assigned customers, those with an order in the ``days`` before the run date, and that revenue.

    The period runs from ``run_date - days`` to the day before ``run_date``,
    by order date.  Orders collapse to one row per customer first (a partial
    aggregation), so a house account with many orders is one row before the
    join with its salesperson.  ``recent_revenue`` is NULL when no recent
    order line is priced.
    """
    start = F.date_sub(F.lit(run_date), days)
    recent = (
        t.order_headers.where(
            F.col("cust_id").isNotNull() & (F.col("created_date") >= start) & (F.col("created_date") < F.lit(run_date))
        )
        .select("order_id", "cust_id")
        .join(lines_per_order(t).select("order_id", "revenue"), "order_id", "left")
        .groupBy("cust_id")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("active", F.lit(True))
    )
    assigned = (
        t.customers.where(F.col("salesman_id").isNotNull())
        .select("cust_id", "salesman_id")
        .join(recent, "cust_id", "left")
        .groupBy("salesman_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("active_customers"),
            as_amount(F.sum("revenue")).alias("recent_revenue"),
        )
    )
    out = t.salesperson.select("salesman_id").join(assigned, "salesman_id", "left")
    return out.select(
        "salesman_id",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        "recent_revenue",
        F.lit(run_date).cast("date").alias("current_date"),
    )


# Prices, top-k and reconciliation


def price_override_summary(t: SalesTables) -> DataFrame:
    """Per item: priced lines, lines below and above the list price."""
    per_price = (
        t.order_details.where(F.col("item_id").isNotNull() & F.col("detail_unit_price").isNotNull())
        .groupBy("item_id", "detail_unit_price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    items = t.catalog_items.where(F.col("unit_price").isNotNull()).select("item_id", "unit_price")
    return (
        per_price.join(items, "item_id", "inner")
        .groupBy("item_id")
        .agg(
            F.sum("n").alias("priced_lines"),
            F.coalesce(F.sum(F.when(F.col("detail_unit_price") < F.col("unit_price"), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("below_list"),
            F.coalesce(F.sum(F.when(F.col("detail_unit_price") > F.col("unit_price"), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("above_list"),
        )
    )


def top_items_by_quantity(t: SalesTables, k: int = 20) -> DataFrame:
    """The ``k`` items with the most units ordered, ties by smaller item id."""
    units = (
        t.catalog_items.select("item_id", "item_description")
        .join(lines_per_item(t).select("item_id", "units"), "item_id", "inner")
        .where(F.col("units").isNotNull())
        .select("item_id", "item_description", F.col("units").cast("bigint").alias("units"))
    )
    ranked = top_k(units, k, [F.col("units").desc(), F.col("item_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "item_id", "item_description", "units")


def top_customers_by_revenue(t: SalesTables, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most money charged, ties by smaller customer id."""
    revenue = (
        t.customers.select("cust_id", "cust_name")
        .join(customer_facts(t).select("cust_id", "revenue"), "cust_id", "inner")
        .where(F.col("revenue").isNotNull())
        .select("cust_id", "cust_name", as_amount("revenue").alias("revenue"))
    )
    ranked = top_k(revenue, k, [F.col("revenue").desc(), F.col("cust_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "cust_id", "cust_name", "revenue")


def report_totals_reconciliation(t: SalesTables, run_date: date) -> DataFrame:
    """One row with the grand total of each report's measure, NULL measures skipped.

    Each total is summed over the rows of its own report, so two reports that
    should agree are really compared.  The reports share one computation of
    the line aggregates.
    """
    shared = share_line_aggregates(t)
    measures = {
        "units_by_item": (reports.item_quantity, "sum", "bigint"),
        "units_by_category": (reports.category_quantity, "sum", "bigint"),
        "lines_by_customer": (reports.customer_order_count, "count", "bigint"),
        "revenue_by_customer": (reports.customer_order_total, "total_order", "decimal(18,2)"),
        "revenue_by_category": (reports.category_amount, "sum", "decimal(18,2)"),
        "revenue_by_salesperson": (reports.salesperson_commission, "total_order_amount", "decimal(18,2)"),
        "list_amount_by_item": (reports.item_list_amount, "sum", "decimal(18,2)"),
    }
    totals = [
        build(shared, run_date).agg(F.coalesce(F.sum(measure), F.lit(0)).cast("decimal(38,2)").alias("total")).select(F.lit(name).alias("name"), "total")
        for name, (build, measure, _) in measures.items()
    ]
    return reduce(DataFrame.unionByName, totals).agg(
        *(F.max(F.when(F.col("name") == name, F.col("total"))).cast(kind).alias(name) for name, (_, _, kind) in measures.items())
    )


# Approximate sketches


def approx_distinct_buyers_per_item(t: SalesTables, relative_sd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per catalogue item (HyperLogLog).

    Repeated lines change no sketch, so they need no collapsing first.  An
    order with a huge number of lines joins through the hot-key split, and an
    item on every receipt is one sketch for each task.  Sketches grow with
    their buyers, so the many items with few buyers stay small, and a task
    with many items sorts its rows and holds one sketch at a time.
    """
    lines = t.order_details.where(F.col("item_id").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "item_id")
    buyers = t.order_headers.where(F.col("cust_id").isNotNull()).select("order_id", "cust_id")
    registers = min(max(math.ceil(2 * math.log2(1.04 / relative_sd)), 4), 21)  # as a power of two; the error is 1.04 / sqrt(registers)
    return (
        split_hot_key_join(lines, buyers, "order_id", "inner")
        .groupBy("item_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("cust_id").cast("long"), registers)).cast("double").alias("approx_buyers"))
        .join(t.catalog_items.select("item_id"), "item_id", "left_semi")
    )


def approx_frequent_items(t: SalesTables, min_share: float = 0.01) -> DataFrame:
    """Items on at least ``min_share`` of all lines with a non-NULL item, with their share.

    Counting per item is one partial aggregation; the shares are exact.
    """
    lines = t.order_details.where(F.col("item_id").isNotNull())
    total = lines.count()
    if total == 0:
        return lines.select("item_id", F.lit(0.0).alias("share")).where(F.lit(False))
    counts = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "item_id", (F.col("n") / F.lit(float(total))).alias("share")
    )


def approx_line_revenue_quantiles(t: SalesTables, accuracy: int = 10_000) -> DataFrame:
    """Per category: qualifying lines and approximate median and 95th percentile of line revenue.

    Lines join their item's category with hot items split out, and the
    percentile sketch merges per category after a partial aggregation.
    """
    priced = t.order_details.where(
        F.col("item_id").isNotNull() & F.col("item_quantity").isNotNull() & F.col("detail_unit_price").isNotNull()
    ).select("item_id", line_revenue().cast("double").alias("value"))
    with_category = split_hot_key_join(priced, t.catalog_items.select("item_id", "category"), "item_id", "inner")
    return with_category.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("value", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("q"),
    ).select("category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# Check SQL (DuckDB) stating each result, over views named after the tables; tests compare with it.
SALESPERSON_COMMISSION_BY_ORDER_OWNER_SQL = """
WITH r AS (
  SELECT w.salesman_id, CAST(SUM(l.item_quantity * l.detail_unit_price) AS DECIMAL(18,2)) AS total
  FROM order_salespersons w JOIN order_details l ON l.order_id = w.order_id GROUP BY w.salesman_id
)
SELECT s.salesman_id, r.total AS total_order_amount,
       CAST(ROUND(r.total * CAST(0.1 AS DECIMAL(2,1)), 2) AS DECIMAL(18,2)) AS commission, DATE '{run_date}' AS "current_date"
FROM salesperson s LEFT JOIN r ON r.salesman_id = s.salesman_id
"""

CUSTOMER_SHIPMENTS_PREVIOUS_MONTH_SQL = """
SELECT c.cust_id, c.cust_name, COUNT(DISTINCT s.order_id) AS orders, COUNT(*) AS shipments,
       COUNT(*) FILTER (WHERE s.postal_code IS NULL OR NOT regexp_full_match(s.postal_code, '[0-9]{{6}}')) AS bad_addresses,
       DATE '{run_date}' AS "current_date"
FROM shipments s JOIN order_headers o ON o.order_id = s.order_id JOIN customers c ON c.cust_id = o.cust_id
WHERE date_trunc('month', s.shipped_date) = date_trunc('month', DATE '{run_date}') - INTERVAL 1 MONTH
GROUP BY c.cust_id, c.cust_name
"""

UNSHIPPED_ORDERS_SQL = """
SELECT o.order_id, o.cust_id, o.created_date, CAST(DATE '{run_date}' - o.created_date AS INTEGER) AS days_open,
       (SELECT COUNT(*) FROM shipments s WHERE s.order_id = o.order_id) AS booked,
       (SELECT COUNT(*) FROM shipments s WHERE s.order_id = o.order_id
          AND (s.postal_code IS NULL OR NOT regexp_full_match(s.postal_code, '[0-9]{{6}}'))) AS bad_addresses,
       (SELECT CAST(SUM(l.item_quantity * l.detail_unit_price) AS DECIMAL(18,2)) FROM order_details l WHERE l.order_id = o.order_id) AS amount
FROM order_headers o
WHERE o.created_date BETWEEN DATE '2023-07-01' AND DATE '{run_date}'
  AND o.order_id IN (SELECT order_id FROM order_details)
  AND NOT EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id AND s.shipped_date <= DATE '{run_date}')
"""

CUSTOMER_MONTHLY_ORDERS_SQL = """
WITH o AS (
  SELECT o.order_id, o.cust_id, date_trunc('month', o.created_date)::DATE AS month
  FROM order_headers o
  WHERE o.created_date IS NOT NULL AND o.cust_id IN (SELECT cust_id FROM customers)
), r AS (
  SELECT order_id, SUM(item_quantity * detail_unit_price) AS revenue FROM order_details GROUP BY order_id
)
SELECT o.cust_id, o.month, COUNT(DISTINCT o.order_id) AS orders, CAST(SUM(r.revenue) AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN r ON r.order_id = o.order_id
GROUP BY o.cust_id, o.month
"""

CUSTOMER_WEEKLY_ORDERS_SQL = """
WITH o AS (
  SELECT o.order_id, o.cust_id, date_trunc('week', o.created_date)::DATE AS week_start
  FROM order_headers o
  WHERE o.created_date IS NOT NULL AND o.cust_id IN (SELECT cust_id FROM customers)
), r AS (
  SELECT order_id, SUM(item_quantity * detail_unit_price) AS revenue FROM order_details GROUP BY order_id
)
SELECT o.cust_id, o.week_start, COUNT(DISTINCT o.order_id) AS orders, CAST(SUM(r.revenue) AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN r ON r.order_id = o.order_id
GROUP BY o.cust_id, o.week_start
"""

CUSTOMER_ORDER_SPAN_SQL = """
SELECT c.cust_id, COUNT(*) AS orders, MIN(o.created_date) AS first_order, MAX(o.created_date) AS last_order
FROM customers c JOIN order_headers o ON o.cust_id = c.cust_id
GROUP BY c.cust_id
"""

DAILY_REVENUE_SQL = """
SELECT created_date AS day, COUNT(*) AS lines, CAST(SUM(item_quantity) AS BIGINT) AS units,
       CAST(SUM(item_quantity * detail_unit_price) AS DECIMAL(18,2)) AS revenue
FROM order_details WHERE created_date IS NOT NULL
GROUP BY created_date
"""

NEW_CUSTOMERS_PER_MONTH_SQL = """
SELECT date_trunc('month', c.created_date)::DATE AS month, COUNT(*) AS new_customers,
       COUNT(*) FILTER (WHERE c.salesman_id IN (SELECT salesman_id FROM salesperson)) AS with_salesperson
FROM customers c WHERE c.created_date IS NOT NULL
GROUP BY 1
"""

CATEGORY_MONTHLY_AMOUNT_SQL = """
SELECT i.category, date_trunc('month', od.created_date)::DATE AS month,
       CAST(SUM(od.item_quantity) AS BIGINT) AS units,
       CAST(SUM(od.item_quantity * od.detail_unit_price) AS DECIMAL(18,2)) AS amount
FROM order_details od JOIN catalog_items i ON i.item_id = od.item_id
WHERE od.created_date IS NOT NULL AND od.item_quantity IS NOT NULL AND od.detail_unit_price IS NOT NULL
GROUP BY 1, 2
"""

SALESPERSON_MONTHLY_COMMISSION_SQL = """
SELECT s.salesman_id, date_trunc('month', o.created_date)::DATE AS month,
       CAST(SUM(od.item_quantity * od.detail_unit_price) AS DECIMAL(18,2)) AS total_order_amount,
       CAST(ROUND(SUM(od.item_quantity * od.detail_unit_price) * 0.1, 2) AS DECIMAL(18,2)) AS commission
FROM salesperson s
JOIN customers c ON c.salesman_id = s.salesman_id
JOIN order_headers o ON o.cust_id = c.cust_id
JOIN order_details od ON od.order_id = o.order_id
WHERE o.created_date IS NOT NULL AND od.item_quantity IS NOT NULL AND od.detail_unit_price IS NOT NULL
GROUP BY 1, 2
"""

SALESPERSON_COMMISSION_AS_OF_SQL = """
SELECT s.salesman_id,
       CAST(SUM(od.item_quantity * od.detail_unit_price) AS DECIMAL(18,2)) AS total_order_amount,
       CAST(ROUND(SUM(od.item_quantity * od.detail_unit_price) * 0.1, 2) AS DECIMAL(18,2)) AS commission,
       DATE '{as_of}' AS as_of_date
FROM salesperson s
LEFT JOIN customers c ON s.salesman_id = c.salesman_id
LEFT JOIN order_headers o ON c.cust_id = o.cust_id AND o.created_date <= DATE '{as_of}'
LEFT JOIN order_details od ON o.order_id = od.order_id
GROUP BY s.salesman_id
"""

ITEMS_UNSOLD_PREVIOUS_MONTH_SQL = """
SELECT i.item_id, i.item_description, DATE '{run_date}' AS "current_date"
FROM catalog_items i
WHERE NOT EXISTS (
  SELECT 1 FROM order_details od
  WHERE od.item_id = i.item_id
    AND od.created_date >= date_trunc('month', DATE '{run_date}' - INTERVAL 1 MONTH)
    AND od.created_date < date_trunc('month', DATE '{run_date}'))
"""

CUSTOMERS_SHIPPED_PREVIOUS_MONTH_SQL = """
SELECT c.cust_id, c.cust_name, DATE '{run_date}' AS "current_date"
FROM customers c
WHERE EXISTS (
  SELECT 1 FROM ship_to s
  WHERE s.cust_id = c.cust_id
    AND s.created_date >= date_trunc('month', DATE '{run_date}' - INTERVAL 1 MONTH)
    AND s.created_date < date_trunc('month', DATE '{run_date}'))
"""

INVALID_POSTAL_CODES_PREVIOUS_MONTH_SQL = """
SELECT cust_id, postal_code, created_date, inserted_at
FROM ship_to
WHERE created_date >= date_trunc('month', DATE '{run_date}' - INTERVAL 1 MONTH)
  AND created_date < date_trunc('month', DATE '{run_date}')
  AND (postal_code IS NULL OR NOT regexp_full_match(postal_code, '[0-9]{{6}}'))
"""

UNSOLD_ITEMS_PLAIN_ANTI_SQL = """
SELECT i.item_id, i.item_description, DATE '{run_date}' AS "current_date"
FROM catalog_items i
WHERE NOT EXISTS (SELECT 1 FROM order_details od WHERE od.item_id = i.item_id)
"""

CUSTOMERS_WITHOUT_SHIP_TO_PLAIN_ANTI_SQL = """
SELECT c.cust_id, c.cust_name, DATE '{run_date}' AS "current_date"
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM ship_to s WHERE s.cust_id = c.cust_id)
"""

PRICE_OVERRIDE_SUMMARY_SQL = """
SELECT od.item_id, COUNT(*) AS priced_lines,
       COUNT(*) FILTER (WHERE od.detail_unit_price < i.unit_price) AS below_list,
       COUNT(*) FILTER (WHERE od.detail_unit_price > i.unit_price) AS above_list
FROM order_details od JOIN catalog_items i ON i.item_id = od.item_id
WHERE od.detail_unit_price IS NOT NULL AND i.unit_price IS NOT NULL
GROUP BY od.item_id
"""

TOP_ITEMS_BY_QUANTITY_SQL = """
WITH u AS (
  SELECT i.item_id, i.item_description, CAST(SUM(od.item_quantity) AS BIGINT) AS units
  FROM catalog_items i JOIN order_details od ON od.item_id = i.item_id
  GROUP BY i.item_id, i.item_description
  HAVING SUM(od.item_quantity) IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, item_id) AS INTEGER) AS rank, item_id, item_description, units
FROM u ORDER BY units DESC, item_id LIMIT 20
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH r AS (
  SELECT c.cust_id, c.cust_name, CAST(SUM(od.item_quantity * od.detail_unit_price) AS DECIMAL(18,2)) AS revenue
  FROM customers c JOIN order_headers o ON o.cust_id = c.cust_id JOIN order_details od ON od.order_id = o.order_id
  GROUP BY c.cust_id, c.cust_name
  HAVING SUM(od.item_quantity * od.detail_unit_price) IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, cust_id) AS INTEGER) AS rank, cust_id, cust_name, revenue
FROM r ORDER BY revenue DESC, cust_id LIMIT 100
"""

REPORT_TOTALS_RECONCILIATION_SQL = """
SELECT
  (SELECT CAST(COALESCE(SUM(od.item_quantity), 0) AS BIGINT)
     FROM order_details od JOIN catalog_items i ON i.item_id = od.item_id) AS units_by_item,
  (SELECT CAST(COALESCE(SUM(od.item_quantity), 0) AS BIGINT)
     FROM order_details od JOIN catalog_items i ON i.item_id = od.item_id) AS units_by_category,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM order_details od
     JOIN order_headers o ON o.order_id = od.order_id JOIN customers c ON c.cust_id = o.cust_id) AS lines_by_customer,
  (SELECT CAST(COALESCE(SUM(od.item_quantity * od.detail_unit_price), 0) AS DECIMAL(18,2)) FROM order_details od
     JOIN order_headers o ON o.order_id = od.order_id JOIN customers c ON c.cust_id = o.cust_id) AS revenue_by_customer,
  (SELECT CAST(COALESCE(SUM(od.item_quantity * od.detail_unit_price), 0) AS DECIMAL(18,2))
     FROM order_details od JOIN catalog_items i ON i.item_id = od.item_id) AS revenue_by_category,
  (SELECT CAST(COALESCE(SUM(od.item_quantity * od.detail_unit_price), 0) AS DECIMAL(18,2)) FROM order_details od
     JOIN order_headers o ON o.order_id = od.order_id JOIN customers c ON c.cust_id = o.cust_id
     JOIN salesperson s ON s.salesman_id = c.salesman_id) AS revenue_by_salesperson,
  (SELECT CAST(COALESCE(SUM(i.unit_price * od.item_quantity), 0) AS DECIMAL(18,2))
     FROM order_details od JOIN catalog_items i ON i.item_id = od.item_id) AS list_amount_by_item
"""

CUSTOMER_REPEAT_RATE_SQL = """
WITH active AS (
  SELECT DISTINCT o.cust_id, date_trunc('month', o.created_date)::DATE AS month
  FROM order_headers o
  WHERE o.created_date IS NOT NULL AND o.cust_id IN (SELECT cust_id FROM customers)
), cohorts AS (
  SELECT cust_id, MIN(month) AS cohort_month FROM active GROUP BY cust_id
), sizes AS (
  SELECT cohort_month, COUNT(*) AS customers FROM cohorts GROUP BY cohort_month
), months AS (
  SELECT unnest(generate_series((SELECT MIN(month) FROM active), (SELECT MAX(month) FROM active), INTERVAL 1 MONTH))::DATE AS month
)
SELECT s.cohort_month, CAST(date_diff('month', s.cohort_month, m.month) AS INTEGER) AS months_since,
       s.customers, COUNT(a.cust_id) AS active, COUNT(a.cust_id) / s.customers AS rate
FROM sizes s JOIN months m ON m.month >= s.cohort_month
LEFT JOIN cohorts c ON c.cohort_month = s.cohort_month LEFT JOIN active a ON a.cust_id = c.cust_id AND a.month = m.month
GROUP BY s.cohort_month, m.month, s.customers
"""

SALESPERSON_ACTIVE_ACCOUNTS_SQL = """
WITH recent AS (
  SELECT o.cust_id, SUM(od.item_quantity * od.detail_unit_price) AS revenue
  FROM order_headers o LEFT JOIN order_details od ON od.order_id = o.order_id
  WHERE o.cust_id IS NOT NULL
    AND o.created_date >= DATE '{run_date}' - INTERVAL 90 DAY AND o.created_date < DATE '{run_date}'
  GROUP BY o.cust_id
)
SELECT s.salesman_id,
       COUNT(c.cust_id) AS customers,
       COUNT(r.cust_id) AS active_customers,
       CAST(SUM(r.revenue) AS DECIMAL(18,2)) AS recent_revenue,
       DATE '{run_date}' AS "current_date"
FROM salesperson s
LEFT JOIN customers c ON c.salesman_id = s.salesman_id
LEFT JOIN recent r ON r.cust_id = c.cust_id
GROUP BY s.salesman_id
"""
