from datetime import date

import pytest

from salesmart.__main__ import main
from salesmart.plans import analytics, reports
from salesmart.tables import read_tables
from tests.conftest import data_dir


@pytest.fixture()
def restore_run_date(spark):
    yield
    spark.conf.unset("salesmart.run_date")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cli_writes_the_job_result(spark, scratch, restore_run_date):
    out = f"{scratch}/daily"
    main(["daily_revenue", "--source", data_dir("sf0.001"), "--output", out, "--run-date", "2025-01-15"])
    expected = analytics.daily_revenue(read_tables(spark, data_dir("sf0.001")))
    assert bag(spark.read.parquet(out).select(*expected.columns)) == bag(expected)


def test_cli_stamps_the_given_run_date(spark, scratch, restore_run_date):
    out = f"{scratch}/commission"
    main(["salesperson_commission", "--source", data_dir("sf0.001"), "--output", out, "--run-date", "2024-12-31"])
    expected = reports.salesperson_commission(read_tables(spark, data_dir("sf0.001")), date(2024, 12, 31))
    assert bag(spark.read.parquet(out).select(*expected.columns)) == bag(expected)


def test_loads_start_from_a_stored_snapshot(spark, scratch, restore_run_date):
    """Snapshot, load and reports as three command lines over one target."""
    early = read_tables(spark, data_dir("odd")).as_dict()
    for name, df in early.items():
        df.where("inserted_at < '2023-01-01'").write.parquet(f"{scratch}/early/{name}.parquet")
    target = ["--target", f"{scratch}/warehouse", "--run-date", "2025-01-15"]
    try:
        main(["warehouse_snapshot", "--source", f"{scratch}/early", *target])
        main(["warehouse_load", "--source", data_dir("odd"), *target])
        main(["warehouse_repair", "--source", data_dir("odd"), *target])
        main(["warehouse_reports", "--source", f"{scratch}/nothing-here", *target])  # reads the target alone
        # The single loads take the same snapshot by its folder.
        main(["incremental_customers", "--source", data_dir("odd"), "--snapshot", f"{scratch}/warehouse/snapshot", "--target", f"{scratch}/single", "--output", f"{scratch}/delta"])
    finally:
        for name in ("target", "snapshot"):
            spark.conf.unset(f"salesmart.{name}")
    table = reports.REPORTS_BY_NAME["salesperson_commission"].table
    expected = reports.salesperson_commission(read_tables(spark, data_dir("odd")), date(2025, 1, 15))
    assert bag(spark.read.schema(expected.schema).parquet(f"{scratch}/warehouse/reports/{table}")) == bag(expected)
    mark = spark.read.parquet(f"{scratch}/warehouse/snapshot/customers").agg({"created_date": "max"}).first()[0]
    assert bag(spark.read.parquet(f"{scratch}/delta").select(*early["customers"].columns)) == bag(early["customers"].where(f"created_date > '{mark}'"))
