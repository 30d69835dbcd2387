"""The cleaned sales table: each valid order line once, with what analyses need beside it.

Lines that cannot be used go to a quarantine with their reasons, so that valid
and rejected lines together are the distinct lines of the source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import as_amount, line_revenue
from salesmart.operators import hot_keys, split_hot_key_join
from salesmart.plans.quality import LINE_COLUMNS
from salesmart.sources.publish import fix
from salesmart.tables import SalesTables


def category_spellings(items: DataFrame) -> DataFrame:
    """For each category regardless of case and outer spaces (``group``), its ``spelling``.

    That is the trimmed form that most items have; ties go to the first in
    code-point order.
    """
    trimmed = F.trim("category")
    counts = items.where(F.col("category").isNotNull()).groupBy(F.lower(trimmed).alias("group"), trimmed.alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("group").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("spelling"))


def judged_sales_lines(t: SalesTables) -> DataFrame:
    """The distinct order lines with order, customer, salesperson, category and amount, and the ``reasons`` against them.

    A customer or salesperson that is not in its table becomes NULL.  A line
    is rejected when its order or item is unknown or its quantity or price is
    missing; ``reasons`` lists what applies and is empty for valid lines.
    Items and orders with a large share of the lines are joined apart from
    the rest.
    """
    staff = t.salesperson.select("salesman_id", F.lit(True).alias("employed"))
    customers = t.customers.select("cust_id", "salesman_id").join(staff, "salesman_id", "left").select(
        "cust_id", F.lit(True).alias("known"), F.when(F.col("employed"), F.col("salesman_id")).alias("salesman_id")
    )
    orders = split_hot_key_join(t.order_headers.select("order_id", "cust_id", F.col("created_date").alias("order_date")), customers, "cust_id", "left").select(
        "order_id", "order_date", F.when(F.col("known"), F.col("cust_id")).alias("cust_id"), "salesman_id", F.lit(True).alias("has_order")
    )
    group = F.lower(F.trim("category"))
    spellings = category_spellings(t.catalog_items)
    items = t.catalog_items.select("item_id", group.alias("group")).join(spellings, "group", "left").select("item_id", F.col("spelling").alias("category"), F.lit(True).alias("has_item"))

    lines = t.order_details.select(*LINE_COLUMNS).distinct()
    hot = hot_keys(t.order_details, "order_id", "item_id")
    found = split_hot_key_join(lines, orders, "order_id", "left", hot=hot["order_id"])
    found = split_hot_key_join(found, items, "item_id", "left", hot=hot["item_id"])
    reasons = {
        "unknown order": F.col("has_order").isNull(),
        "unknown item": F.col("has_item").isNull(),
        "no quantity": F.col("item_quantity").isNull(),
        "no price": F.col("detail_unit_price").isNull(),
    }
    return found.select(
        *LINE_COLUMNS, "order_date", "cust_id", "salesman_id", "category", as_amount(line_revenue()).alias("amount"),
        F.array_compact(F.array(*(F.when(applies, F.lit(reason)) for reason, applies in reasons.items()))).alias("reasons"),
    )


@dataclass(frozen=True)
class CleanLines:
    valid: DataFrame
    rejected: DataFrame


def clean_sales_lines(t: SalesTables, table, quarantine) -> CleanLines:
    """Write the valid lines to ``table`` and the rejected ones, with their ``reasons``, to ``quarantine``.

    Both sinks are replaced, from one evaluation of the source.
    """
    judged = fix(judged_sales_lines(t))
    good = F.size("reasons") == 0
    found = CleanLines(judged.where(good).drop("reasons"), judged.where(~good).select(*LINE_COLUMNS, "reasons"))
    table.overwrite(found.valid)
    quarantine.overwrite(found.rejected)
    return found


# DuckDB SQL stating the valid lines, over views named after the tables; tests compare with it.
CLEAN_SALES_LINES_SQL = """
WITH spelled AS (
  SELECT lower(trim(category, ' ')) AS grp, trim(category, ' ') AS spelling, COUNT(*) AS n
  FROM catalog_items WHERE category IS NOT NULL GROUP BY ALL
), best AS (
  SELECT grp, spelling FROM spelled QUALIFY ROW_NUMBER() OVER (PARTITION BY grp ORDER BY n DESC, spelling) = 1
)
SELECT l.order_id, l.item_id, l.item_quantity, l.detail_unit_price, l.created_date, l.inserted_at,
       o.created_date AS order_date, c.cust_id, s.salesman_id, b.spelling AS category,
       CAST(l.item_quantity * l.detail_unit_price AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT order_id, item_id, item_quantity, detail_unit_price, created_date, inserted_at FROM order_details) l
JOIN order_headers o ON o.order_id = l.order_id
JOIN catalog_items i ON i.item_id = l.item_id
LEFT JOIN customers c ON c.cust_id = o.cust_id
LEFT JOIN salesperson s ON s.salesman_id = c.salesman_id
LEFT JOIN best b ON b.grp = lower(trim(i.category, ' '))
WHERE l.item_quantity IS NOT NULL AND l.detail_unit_price IS NOT NULL
"""
