from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs, reports
from salesmart.session import new_work_folder
from salesmart.tables import read_tables
from tests.conftest import data_dir
from tests.plain_reports import collected, report_rows

RUN_DATE = date(2025, 1, 15)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, spark):
    tables = read_tables(spark, data_dir(request.param))
    return tables, collected(tables)


@pytest.mark.parametrize("name", list(reports.REPORTS_BY_NAME))
def test_report_matches_plain_computation(scale, name):
    tables, data = scale
    df = reports.REPORTS_BY_NAME[name].build(tables, RUN_DATE)
    assert sorted(map(repr, report_rows(name, data, RUN_DATE) - (got := _bag(df)))) == []
    assert sum(got.values()) == sum(report_rows(name, data, RUN_DATE).values())


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", list(reports.REPORTS_BY_NAME))
def test_report_job_publishes_to_table_and_folder(spark, name):
    target = new_work_folder(spark, "published")
    schema = "published_" + target.rsplit("-", 1)[-1]
    spark.conf.set("salesmart.target", target)
    spark.conf.set("salesmart.schema", schema)
    try:
        returned = _bag(jobs.report(name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("salesmart.target")
        spark.conf.unset("salesmart.schema")
    spec = reports.REPORTS_BY_NAME[name]
    assert _bag(spark.table(f"{schema}.{spec.table}")) == returned
    if returned:
        folder = spark.read.parquet(f"{target}/reports/{spec.table}")
        assert _bag(folder) == returned
        assert folder.where(F.col("current_date") == RUN_DATE).count() == sum(returned.values())
        if spec.single_file:
            assert len(folder.inputFiles()) == 1


def test_all_reports_hold_every_report_row(scale):
    tables, data = scale
    places = {
        "customer_order_count": ("id", "name", "quantity"),
        "customer_order_total": ("id", "name", "amount"),
        "item_quantity": ("id", "name", "quantity"),
        "category_quantity": ("name", "quantity"),
        "item_list_amount": ("id", "name", "amount"),
        "category_amount": ("name", "amount"),
        "salesperson_commission": ("id", "amount", "commission"),
    }
    expected = Counter()
    for name in reports.REPORTS_BY_NAME:
        for row, n in report_rows(name, data, RUN_DATE).items():
            values = dict(zip((*places.get(name, ("id", "name")), "current_date"), row, strict=True))
            expected[(name, *(values.get(c) for c in ("id", "name", "quantity", "amount", "commission", "current_date")))] += n
    assert Counter(tuple(r) for r in reports.all_reports(tables, RUN_DATE).collect()) == expected


@pytest.mark.parametrize("name", ["item_quantity", "category_quantity", "item_list_amount", "category_amount"])
def test_sorted_reports_are_descending_nulls_last(spark, name):
    df = reports.REPORTS_BY_NAME[name].build(read_tables(spark, data_dir("sf0.01")), RUN_DATE)
    sums = [r["sum"] for r in df.collect()]
    present = [s for s in sums if s is not None]
    assert present == sorted(present, reverse=True)
    assert sums[: len(present)] == present


def test_units_by_item_equal_units_by_category_when_all_lines_have_known_items(spark):
    tables = read_tables(spark, data_dir("sf0.01"))
    by_item = reports.item_quantity(tables, RUN_DATE).agg(F.sum("sum")).first()[0]
    by_cat = reports.category_quantity(tables, RUN_DATE).agg(F.sum("sum")).first()[0]
    assert by_item == by_cat
