from datetime import date

import pytest

from salesmart.plans import analytics, baskets, cleaning, quality, segments
from salesmart.tables import read_tables
from tests.conftest import data_dir
from tests.oracle import assert_same_bag, duck

RUN_DATE = date(2025, 1, 15)
AS_OF = date(2023, 12, 31)

CASES = {
    "customer_monthly_orders": (lambda t: analytics.customer_monthly_orders(t), analytics.CUSTOMER_MONTHLY_ORDERS_SQL),
    "customer_weekly_orders": (lambda t: analytics.customer_weekly_orders(t), analytics.CUSTOMER_WEEKLY_ORDERS_SQL),
    "customer_order_span": (lambda t: analytics.customer_order_span(t), analytics.CUSTOMER_ORDER_SPAN_SQL),
    "daily_revenue": (lambda t: analytics.daily_revenue(t), analytics.DAILY_REVENUE_SQL),
    "new_customers_per_month": (lambda t: analytics.new_customers_per_month(t), analytics.NEW_CUSTOMERS_PER_MONTH_SQL),
    "category_monthly_amount": (lambda t: analytics.category_monthly_amount(t), analytics.CATEGORY_MONTHLY_AMOUNT_SQL),
    "salesperson_monthly_commission": (
        lambda t: analytics.salesperson_monthly_commission(t),
        analytics.SALESPERSON_MONTHLY_COMMISSION_SQL,
    ),
    "salesperson_commission_as_of": (
        lambda t: analytics.salesperson_commission_as_of(t, AS_OF),
        analytics.SALESPERSON_COMMISSION_AS_OF_SQL,
    ),
    "items_unsold_previous_month": (
        lambda t: analytics.items_unsold_previous_month(t, RUN_DATE),
        analytics.ITEMS_UNSOLD_PREVIOUS_MONTH_SQL,
    ),
    "customers_shipped_previous_month": (
        lambda t: analytics.customers_shipped_previous_month(t, RUN_DATE),
        analytics.CUSTOMERS_SHIPPED_PREVIOUS_MONTH_SQL,
    ),
    "invalid_postal_codes_previous_month": (
        lambda t: analytics.invalid_postal_codes_previous_month(t, RUN_DATE),
        analytics.INVALID_POSTAL_CODES_PREVIOUS_MONTH_SQL,
    ),
    "unsold_items_plain_anti": (
        lambda t: analytics.unsold_items_plain_anti(t, RUN_DATE),
        analytics.UNSOLD_ITEMS_PLAIN_ANTI_SQL,
    ),
    "customers_without_ship_to_plain_anti": (
        lambda t: analytics.customers_without_ship_to_plain_anti(t, RUN_DATE),
        analytics.CUSTOMERS_WITHOUT_SHIP_TO_PLAIN_ANTI_SQL,
    ),
    "price_override_summary": (lambda t: analytics.price_override_summary(t), analytics.PRICE_OVERRIDE_SUMMARY_SQL),
    "customer_repeat_rate": (lambda t: analytics.customer_repeat_rate(t), analytics.CUSTOMER_REPEAT_RATE_SQL),
    "salesperson_active_accounts": (
        lambda t: analytics.salesperson_active_accounts(t, RUN_DATE),
        analytics.SALESPERSON_ACTIVE_ACCOUNTS_SQL,
    ),
    "top_items_by_quantity": (lambda t: analytics.top_items_by_quantity(t), analytics.TOP_ITEMS_BY_QUANTITY_SQL),
    "top_customers_by_revenue": (
        lambda t: analytics.top_customers_by_revenue(t),
        analytics.TOP_CUSTOMERS_BY_REVENUE_SQL,
    ),
    "report_totals_reconciliation": (
        lambda t: analytics.report_totals_reconciliation(t, RUN_DATE),
        analytics.REPORT_TOTALS_RECONCILIATION_SQL,
    ),
    "salesperson_commission_by_order_owner": (
        lambda t: analytics.salesperson_commission_by_order_owner(t, RUN_DATE),
        analytics.SALESPERSON_COMMISSION_BY_ORDER_OWNER_SQL,
    ),
    "customer_shipments_previous_month": (
        lambda t: analytics.customer_shipments_previous_month(t, RUN_DATE),
        analytics.CUSTOMER_SHIPMENTS_PREVIOUS_MONTH_SQL,
    ),
    "unshipped_orders": (lambda t: analytics.unshipped_orders(t, RUN_DATE), analytics.UNSHIPPED_ORDERS_SQL),
    "items_bought_together": (lambda t: baskets.items_bought_together(t), baskets.ITEMS_BOUGHT_TOGETHER_SQL),
    "customer_segments": (lambda t: segments.customer_segments(t, RUN_DATE), segments.CUSTOMER_SEGMENTS_SQL),
    "clean_sales_lines": (
        lambda t: cleaning.judged_sales_lines(t).where("size(reasons) = 0").drop("reasons"),
        cleaning.CLEAN_SALES_LINES_SQL,
    ),
    "orphan_order_lines": (lambda t: quality.orphan_order_lines(t), quality.ORPHAN_ORDER_LINES_SQL),
    "lines_with_unknown_item": (lambda t: quality.lines_with_unknown_item(t), quality.LINES_WITH_UNKNOWN_ITEM_SQL),
    "customers_with_unknown_salesperson": (
        lambda t: quality.customers_with_unknown_salesperson(t),
        quality.CUSTOMERS_WITH_UNKNOWN_SALESPERSON_SQL,
    ),
    "orders_without_lines": (lambda t: quality.orders_without_lines(t), quality.ORDERS_WITHOUT_LINES_SQL),
    "duplicate_order_lines": (lambda t: quality.duplicate_order_lines(t), quality.DUPLICATE_ORDER_LINES_SQL),
    "postal_code_lengths": (lambda t: quality.postal_code_lengths(t), quality.POSTAL_CODE_LENGTHS_SQL),
    "high_water_marks": (lambda t: quality.high_water_marks(t), quality.HIGH_WATER_MARKS_SQL),
    "required_columns_check": (
        lambda t: quality.required_columns_check(t.customers.sparkSession, t),
        quality.REQUIRED_COLUMNS_CHECK_SQL,
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    build, sql = CASES[name]
    df = build(read_tables(spark, folder))
    assert_same_bag(df, duck(folder), sql.format(run_date=RUN_DATE.isoformat(), as_of=AS_OF.isoformat()))


# Small orders made up for the tests below.


def order_lines(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, item_id bigint")


def test_pairs_of_a_large_order_are_counted_in_blocks(spark):
    held = order_lines(spark, [(1, i) for i in range(60)] + [(2, 3), (2, 59), (3, 7)])
    found = {(r["item_id"], r["partner_id"]): r["together"] for r in baskets.item_pairs(held, block_items=7).collect()}
    assert found == {(a, b): 1 + ((a, b) == (3, 59)) for a in range(60) for b in range(a + 1, 60)}


def test_partner_counts_are_whole_however_they_are_spread(spark):
    rows = [(o, i) for o in range(60) for i in range(30) if i == 0 or (o * 7 + i * i) % 5 == 0]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # many small chunks
    try:
        held = order_lines(spark, rows).repartition(3)
        found = baskets.partner_counts(held, block_items=4, share_orders=20, chunk_partners=40).collect()
        near = baskets.partner_counts(held, best=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    on = {i: {o for o, j in rows if j == i} for i in range(30)}
    exact = {(a, b, len(on[a]), len(on[b]), len(on[a] & on[b])) for a in on for b in on if a != b and on[a] & on[b]}
    got = [(r["item_id"], r["partner_id"], r["orders"], r["partner_orders"], r["together"]) for r in found]
    assert len(got) == len(exact) and set(got) == exact
    # Only partners that cannot be among the two most alike are left out.
    kept = {(r["item_id"], r["partner_id"]) for r in near}
    for a in on:
        alike = sorted((-t / (n + m - t), b) for i, b, n, m, t in exact if i == a)
        assert {(a, b) for like, b in alike if like <= alike[min(1, len(alike) - 1)][0]} <= kept
    assert len(kept) < len(exact)


def test_partners_rank_by_exact_fraction_then_orders_then_id(spark):
    # Items 2 and 3 share half of their orders with item 1 (1 of 2 and 2 of 4); item 4 shares as much as item 2.
    rows = [(1, 1), (1, 2), (1, 4), (2, 1), (2, 3), (3, 1), (3, 3), (4, 3)] + [(1, 2), (None, 5), (4, None)]
    t = read_tables(spark, data_dir("odd")).replace(order_details=order_lines(spark, rows))
    found = [(r["rank"], r["partner_id"], r["together"]) for r in baskets.items_bought_together(t).where("item_id = 1").orderBy("rank").collect()]
    assert found == [(1, 3, 2), (2, 2, 1), (3, 4, 1)]


def test_scores_use_no_window_over_the_whole_table(spark):
    from tests.test_plans import plan

    df = spark.createDataFrame([(v,) for v in [1] * 6 + [2, 3, 3, 9]], "v int")
    scores = df.select("v", segments.rank_score(df, "v").alias("score"))
    assert {r["v"]: r["score"] for r in scores.collect()} == {1: 1, 2: 4, 3: 4, 9: 5}
    assert "Window" not in plan(scores) and "Exchange" not in plan(scores)


def test_valid_and_rejected_lines_are_the_distinct_lines(spark, scratch):
    from salesmart.sources import ParquetFolder

    t = read_tables(spark, data_dir("odd"))
    table, quarantine = ParquetFolder(f"{scratch}/clean"), ParquetFolder(f"{scratch}/rejected")
    cleaning.clean_sales_lines(t, table, quarantine)
    both = table.read(spark).select(*quality.LINE_COLUMNS).unionByName(quarantine.read(spark).select(*quality.LINE_COLUMNS))
    distinct = t.order_details.select(*quality.LINE_COLUMNS).distinct()
    assert both.exceptAll(distinct).count() == 0 and distinct.exceptAll(both).count() == 0
    assert quarantine.read(spark).where("size(reasons) = 0").count() == 0 < quarantine.read(spark).count()
