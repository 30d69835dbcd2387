"""The ten sales reports, each stamped with its run date.

Each report is a pure function of the tables and the run date, and computes
exactly what its definition states, whatever its table name suggests: "order
count" is a count of order lines, the item amount uses the list price, and the
two NOT IN reports return nothing when the subquery column holds a NULL.

Plans aggregate order lines before joining (see ``facts``), reduce anti-join
subqueries to distinct keys, and split hot keys in the one fact-to-dimension
join whose output keeps every fact row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import as_amount, commission
from salesmart.operators import not_in, split_hot_key_join
from salesmart.plans.facts import customer_facts, lines_per_item, salesperson_facts
from salesmart.tables import SalesTables


def stamp(df: DataFrame, run_date: date) -> DataFrame:
    """Add the run date as a last column ``current_date``."""
    return df.withColumn("current_date", F.lit(run_date).cast("date"))


def customer_order_count(t: SalesTables, run_date: date) -> DataFrame:
    """Order lines per customer over all its orders; 0 when it has none."""
    facts = customer_facts(t).select("cust_id", "lines")
    out = t.customers.select("cust_id", "cust_name").join(facts, on="cust_id", how="left")
    return stamp(out.select("cust_id", "cust_name", F.coalesce("lines", F.lit(0)).cast("bigint").alias("count")), run_date)


def customer_order_total(t: SalesTables, run_date: date) -> DataFrame:
    """Money charged per customer; NULL when no line of its orders is priced."""
    facts = customer_facts(t).select("cust_id", "revenue")
    out = t.customers.select("cust_id", "cust_name").join(facts, on="cust_id", how="left")
    return stamp(out.select("cust_id", "cust_name", as_amount("revenue").alias("total_order")), run_date)


def _items_with_lines(t: SalesTables) -> DataFrame:
    return t.catalog_items.join(lines_per_item(t), on="item_id", how="left")


def item_quantity(t: SalesTables, run_date: date) -> DataFrame:
    """Units per catalogue item, largest first; NULL for items never ordered."""
    out = _items_with_lines(t).select("item_id", "item_description", F.col("units").cast("bigint").alias("sum"))
    return stamp(out, run_date).orderBy(F.col("sum").desc_nulls_last(), "item_id")


def category_quantity(t: SalesTables, run_date: date) -> DataFrame:
    """Units per category (exact string, NULL is one), largest first."""
    out = _items_with_lines(t).groupBy("category").agg(F.sum("units").cast("bigint").alias("sum"))
    return stamp(out, run_date).orderBy(F.col("sum").desc_nulls_last(), F.col("category").asc_nulls_last())


def item_list_amount(t: SalesTables, run_date: date) -> DataFrame:
    """Units times list price per item, largest first.

    The list price is constant per item, so the sum of price × quantity is
    price × (sum of quantities), computed exactly in decimal.
    """
    out = _items_with_lines(t).select(
        "item_id", "item_description", as_amount(F.col("unit_price") * F.col("units")).alias("sum")
    )
    return stamp(out, run_date).orderBy(F.col("sum").desc_nulls_last(), "item_id")


def category_amount(t: SalesTables, run_date: date) -> DataFrame:
    """Money charged per category, largest first; NULL for categories never sold."""
    out = _items_with_lines(t).groupBy("category").agg(as_amount(F.sum("revenue")).alias("sum"))
    return stamp(out, run_date).orderBy(F.col("sum").desc_nulls_last(), F.col("category").asc_nulls_last())


def salesperson_commission(t: SalesTables, run_date: date) -> DataFrame:
    """Per salesperson: revenue of their customers' orders and 10% of it."""
    facts = salesperson_facts(t).select("salesman_id", as_amount("revenue").alias("total_order_amount"))
    out = t.salesperson.select("salesman_id").join(facts, on="salesman_id", how="left")
    out = out.withColumn("commission", commission("total_order_amount"))
    return stamp(out, run_date)


def unsold_items(t: SalesTables, run_date: date) -> DataFrame:
    """Items whose id is NOT IN the item ids of all order lines."""
    out = not_in(t.catalog_items.select("item_id", "item_description"), t.order_details, "item_id")
    return stamp(out, run_date)


def customers_without_ship_to(t: SalesTables, run_date: date) -> DataFrame:
    """Customers whose id is NOT IN the customer ids of all delivery addresses."""
    out = not_in(t.customers.select("cust_id", "cust_name"), t.ship_to, "cust_id")
    return stamp(out, run_date)


def invalid_postal_codes(t: SalesTables, run_date: date, code_length: int = 6) -> DataFrame:
    """The customer of every address whose code is not ``code_length`` characters.

    NULL codes are not reported; repeated addresses repeat the customer.  A
    house account can own a large share of addresses, so its rows join
    against a broadcast of the few hot customers.
    """
    bad = t.ship_to.where(F.col("postal_code").isNotNull() & (F.length("postal_code") != code_length)).select("cust_id")
    out = split_hot_key_join(bad, t.customers.select("cust_id", "cust_name"), "cust_id", "inner")
    return stamp(out, run_date)


@dataclass(frozen=True)
class ReportSpec:
    """A report and where it is published.

    ``table`` names both the database table and the Parquet folder.
    ``single_file`` writes one data file per run date, sorted by the
    columns ``order()`` returns.
    """

    name: str
    build: Callable[[SalesTables, date], DataFrame]
    table: str
    single_file: bool = False
    order: Callable[[], tuple[Column, ...]] = tuple


# The published reports, in run order, with their table and folder names.
REPORTS = (
    ReportSpec("customer_order_count", customer_order_count, "query1_customer_wise_order_count", True),
    ReportSpec("customer_order_total", customer_order_total, "query2_customer_wise_sum_of_orders", True),
    ReportSpec(
        "item_quantity", item_quantity, "query3_item_wise_total_order_count", True,
        lambda: (F.col("sum").desc_nulls_last(), F.col("item_id")),
    ),
    ReportSpec(
        "category_quantity", category_quantity, "query4_category_wise_total_order_count_descending", True,
        lambda: (F.col("sum").desc_nulls_last(), F.col("category").asc_nulls_last()),
    ),
    ReportSpec("item_list_amount", item_list_amount, "query5_item_wise_total_order_amount_in_descending"),
    ReportSpec("category_amount", category_amount, "query6_item_name_category_wise_total_order_amount_in_descending"),
    ReportSpec("salesperson_commission", salesperson_commission, "query7_salesman_wise_total_order_amt_and_incentive"),
    ReportSpec("unsold_items", unsold_items, "query8_items_not_sold_in_previous_month"),
    ReportSpec("customers_without_ship_to", customers_without_ship_to, "query9_customer_whose_orders_shipped_in_previous_month"),
    ReportSpec(
        "invalid_postal_codes", invalid_postal_codes,
        "query10_customer_shipment_whose_address_not_filled_correctly_for_previous_month", True,
    ),
)

REPORTS_BY_NAME = {spec.name: spec for spec in REPORTS}


def all_reports(t: SalesTables, run_date: date) -> DataFrame:
    """The rows of all ten reports in one shape: ``report``, ``id``, ``name``, ``quantity``, ``amount``, ``commission`` and the run date."""
    places = {
        "id": ("bigint", ("cust_id", "item_id", "salesman_id")),
        "name": ("string", ("cust_name", "item_description", "category")),
        "quantity": ("bigint", ("count", "sum")),
        "amount": ("decimal(18,2)", ("total_order", "total_order_amount", "sum")),
        "commission": ("decimal(18,2)", ("commission",)),
    }
    parts = []
    for spec in REPORTS:
        df = spec.build(t, run_date)
        other = "quantity" if spec.name.endswith("amount") else "amount"  # a column "sum" is one or the other
        columns = []
        for place, (kind, names) in places.items():
            source = next((n for n in names if n in df.columns and not (n == "sum" and place == other)), None)
            columns.append((F.col(source) if source else F.lit(None)).cast(kind).alias(place))
        parts.append(df.select(F.lit(spec.name).alias("report"), *columns, "current_date"))
    return reduce(DataFrame.unionByName, parts)
