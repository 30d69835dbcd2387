"""Hand-checked answers on a small, made-up order system with the awkward cases in it."""

from datetime import date, datetime, timezone
from decimal import Decimal as D

import pytest

from salesmart.plans import analytics, quality, reports
from salesmart.tables import SalesTables

RUN = date(2001, 8, 15)
TS = datetime(2001, 8, 1, tzinfo=timezone.utc)


def d(s):
    return None if s is None else date.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    salesperson = [(1, d("2001-06-01")), (2, d("2001-06-01")), (3, d("2001-07-01"))]
    customers = [
        (10, "Ada", 1, d("2001-06-01")),
        (11, "Bo", 1, d("2001-06-02")),
        (12, "Cy", 2, d("2001-06-03")),  # no orders, no address
        (13, "Di", None, d("2001-07-01")),  # no salesperson
    ]
    items = [
        (100, "pen", "office", D("2.00"), d("2001-06-01")),
        (101, "desk", "office", D("50.00"), d("2001-06-01")),
        (102, "kite", "toy", D("7.00"), d("2001-06-01")),  # never sold
        (103, "mug", None, D("4.00"), d("2001-07-01")),  # no category
    ]
    orders = [
        (1000, 10, d("2001-06-30")),
        (1001, 10, d("2001-07-01")),
        (1002, 11, d("2001-07-31")),  # no lines
        (1003, 13, d("2001-08-01")),
    ]
    lines = [
        (1000, 100, 3, D("1.75"), d("2001-06-30")),
        (1000, 101, 1, D("45.00"), d("2001-06-30")),
        (1001, 100, 2, None, d("2001-07-01")),  # no price
        (1003, 999, 1, D("9.00"), d("2001-08-01")),  # unknown item
        (9999, 103, 4, D("3.50"), d("2001-07-10")),  # unknown order
    ]
    ship_to = [
        (10, "560001", d("2001-07-01")),
        (10, "5600", d("2001-07-02")),
        (10, "", d("2001-06-30")),
        (11, None, d("2001-07-31")),
        (13, "AB12CD", d("2001-08-01")),
    ]

    def frame(rows, schema):
        return spark.createDataFrame([r + (TS,) for r in rows], schema + ", inserted_at timestamp")

    return SalesTables(
        salesperson=frame(salesperson, "salesman_id bigint, created_date date"),
        customers=frame(customers, "cust_id bigint, cust_name string, salesman_id bigint, created_date date"),
        catalog_items=frame(
            items, "item_id bigint, item_description string, category string, unit_price decimal(12,2), created_date date"
        ),
        order_headers=frame(orders, "order_id bigint, cust_id bigint, created_date date"),
        order_details=frame(
            lines,
            "order_id bigint, item_id bigint, item_quantity int, detail_unit_price decimal(12,2), created_date date",
        ),
        ship_to=frame(ship_to, "cust_id bigint, postal_code string, created_date date"),
    )


def pairs(df, key, value):
    return [(r[key], r[value]) for r in df.collect()]


def test_customer_reports(tables):
    assert dict(pairs(reports.customer_order_count(tables, RUN), "cust_id", "count")) == {10: 3, 11: 0, 12: 0, 13: 1}
    assert dict(pairs(reports.customer_order_total(tables, RUN), "cust_id", "total_order")) == {
        10: D("50.25"), 11: None, 12: None, 13: D("9.00")
    }


def test_item_and_category_reports_in_order(tables):
    assert pairs(reports.item_quantity(tables, RUN), "item_id", "sum") == [(100, 5), (103, 4), (101, 1), (102, None)]
    assert pairs(reports.category_quantity(tables, RUN), "category", "sum") == [("office", 6), (None, 4), ("toy", None)]
    assert pairs(reports.item_list_amount(tables, RUN), "item_id", "sum") == [
        (101, D("50.00")), (103, D("16.00")), (100, D("10.00")), (102, None)
    ]
    assert pairs(reports.category_amount(tables, RUN), "category", "sum") == [
        ("office", D("50.25")), (None, D("14.00")), ("toy", None)
    ]


def test_commission_rounds_half_away_from_zero(tables):
    rows = {r["salesman_id"]: (r["total_order_amount"], r["commission"]) for r in reports.salesperson_commission(tables, RUN).collect()}
    assert rows == {1: (D("50.25"), D("5.03")), 2: (None, None), 3: (None, None)}


def test_not_in_reports_and_their_null_cases(spark, tables):
    assert [r["item_id"] for r in reports.unsold_items(tables, RUN).collect()] == [102]
    assert [r["cust_id"] for r in reports.customers_without_ship_to(tables, RUN).collect()] == [12]
    null_line = tables.order_details.limit(1).selectExpr(
        "order_id", "CAST(NULL AS BIGINT) AS item_id", "item_quantity", "detail_unit_price", "created_date", "inserted_at"
    )
    null_address = tables.ship_to.limit(1).selectExpr("CAST(NULL AS BIGINT) AS cust_id", "postal_code", "created_date", "inserted_at")
    with_nulls = tables.replace(
        order_details=tables.order_details.unionByName(null_line), ship_to=tables.ship_to.unionByName(null_address)
    )
    assert reports.unsold_items(with_nulls, RUN).count() == 0
    assert reports.customers_without_ship_to(with_nulls, RUN).count() == 0
    assert [r["item_id"] for r in analytics.unsold_items_plain_anti(with_nulls, RUN).collect()] == [102]
    assert [r["cust_id"] for r in analytics.customers_without_ship_to_plain_anti(with_nulls, RUN).collect()] == [12]


def test_invalid_postal_codes_repeat_the_customer(tables):
    assert sorted(r["cust_id"] for r in reports.invalid_postal_codes(tables, RUN).collect()) == [10, 10]


def test_previous_month_views(tables):
    assert sorted(r["item_id"] for r in analytics.items_unsold_previous_month(tables, RUN).collect()) == [101, 102]
    assert sorted(r["cust_id"] for r in analytics.customers_shipped_previous_month(tables, RUN).collect()) == [10, 11]
    bad = analytics.invalid_postal_codes_previous_month(tables, RUN).collect()
    assert sorted((r["cust_id"], r["postal_code"]) for r in bad) == [(10, "5600"), (11, None)]


def test_period_views(tables):
    monthly = {(r["cust_id"], r["month"]): (r["orders"], r["revenue"]) for r in analytics.customer_monthly_orders(tables).collect()}
    assert monthly == {
        (10, date(2001, 6, 1)): (1, D("50.25")),
        (10, date(2001, 7, 1)): (1, None),
        (11, date(2001, 7, 1)): (1, None),
        (13, date(2001, 8, 1)): (1, D("9.00")),
    }
    weekly = {(r["cust_id"], r["week_start"]): r["orders"] for r in analytics.customer_weekly_orders(tables).collect()}
    assert weekly[(10, date(2001, 6, 25))] == 2


def test_quality_checks(tables):
    assert [r["order_id"] for r in quality.orphan_order_lines(tables).collect()] == [9999]
    assert [r["item_id"] for r in quality.lines_with_unknown_item(tables).collect()] == [999]
    assert [r["order_id"] for r in quality.orders_without_lines(tables).collect()] == [1002]
    assert quality.customers_with_unknown_salesperson(tables).count() == 0
