"""Physical-plan checks: pushdown, pruning, and no Python on the hot path."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from salesmart.operators.marks import rows_after
from salesmart.plans import analytics, quality, reports
from salesmart.plans.facts import share_line_aggregates
from salesmart.tables import read_tables
from tests.conftest import data_dir

RUN = date(2025, 1, 15)


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_cursor_filter_reaches_the_parquet_scan(spark):
    lines = read_tables(spark, data_dir("sf0.01")).order_details
    text = plan(rows_after(lines, date(2024, 6, 30)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(created_date,2024-06-30\)", text)


def test_item_report_reads_only_the_columns_it_needs(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    schemas = read_schemas(plan(reports.item_quantity(t, RUN)))
    line_scans = [s for s in schemas if "item_quantity" in s]
    assert line_scans and all("inserted_at" not in s and "created_date" not in s and "order_id" not in s for s in line_scans)


def test_commission_aggregates_lines_before_joining(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    text = plan(reports.salesperson_commission(t, RUN))
    # The line scan feeds a partial aggregate before any join.
    scan = text.index("struct<order_id:bigint,item_quantity:int,detail_unit_price:decimal(12,2)>")
    assert "HashAggregate" in text[scan : scan + 2000]


def test_customer_reports_share_the_join_of_lines_and_orders(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    t.as_dict()
    shared = share_line_aggregates(t)
    for build in (reports.customer_order_count, reports.customer_order_total, reports.salesperson_commission):
        text = plan(build(shared, RUN))
        assert "customers.parquet" in text and "order_headers.parquet" not in text and "order_details.parquet" not in text
        assert sorted(build(shared, RUN).collect()) == sorted(build(t, RUN).collect())


LIBRARY_QUERIES = {
    **{spec.name: (lambda t, s=spec: s.build(t, RUN)) for spec in reports.REPORTS},
    "customer_monthly_orders": analytics.customer_monthly_orders,
    "category_monthly_amount": analytics.category_monthly_amount,
    "salesperson_monthly_commission": analytics.salesperson_monthly_commission,
    "price_override_summary": analytics.price_override_summary,
    "top_customers_by_revenue": analytics.top_customers_by_revenue,
    "report_totals_reconciliation": lambda t: analytics.report_totals_reconciliation(t, RUN),
    "approx_line_revenue_quantiles": analytics.approx_line_revenue_quantiles,
    "duplicate_order_lines": quality.duplicate_order_lines,
    "lines_with_unknown_item": quality.lines_with_unknown_item,
}


@pytest.mark.parametrize("name", sorted(LIBRARY_QUERIES))
def test_no_python_udf_in_plan(spark, name):
    text = plan(LIBRARY_QUERIES[name](read_tables(spark, data_dir("sf0.01"))))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text
