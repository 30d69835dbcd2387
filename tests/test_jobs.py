"""Every job runs end to end on the smallest tables and keeps a stable schema."""

from collections import Counter
from datetime import timezone

import pytest

from salesmart import settings
from salesmart.__main__ import available_jobs
from salesmart.plans import jobs
from salesmart.plans.quality import MissingColumns
from salesmart.tables import read_tables
from tests.conftest import data_dir
from tests.plain_reports import report_rows

JOBS = available_jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs(spark, name):
    first = JOBS[name](spark, data_dir("sf0.001"))
    assert first.count() >= 0
    again = JOBS[name](spark, data_dir("sf0.001"))
    assert again.schema.simpleString() == first.schema.simpleString()


def test_job_registry_is_complete():
    assert len(JOBS) >= 60
    assert {"report_run", "incremental_load_run", "full_snapshot", "salesperson_commission"} <= set(JOBS)


def test_jobs_stop_when_a_required_column_is_missing(spark, scratch):
    t = read_tables(spark, data_dir("odd"))
    for name, df in t.as_dict().items():
        (df.drop("salesman_id") if name == "customers" else df).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.incremental_customers_job, jobs.full_snapshot_job, jobs.customer_order_count_report):
        with pytest.raises(MissingColumns, match="customers.salesman_id"):
            job(spark, scratch)


def test_current_order_totals_follow_snapshot_and_delta(spark):
    """The report over what a warehouse holds after one load, worked out row by row."""
    t = read_tables(spark, data_dir("odd"))
    held = {}
    for name, df in t.as_dict().items():
        rows = df.collect()
        snapshot = [r for r in rows if r["inserted_at"].astimezone(timezone.utc) < settings.DEFAULT_SNAPSHOT_TIME]
        mark = max(r["created_date"] for r in snapshot if r["created_date"])
        held[name] = snapshot + [r for r in rows if r["created_date"] and r["created_date"] > mark]
    expected = report_rows("customer_order_total", held, settings.DEFAULT_RUN_DATE)
    assert Counter(tuple(r) for r in jobs.customer_order_total_current_job(spark, data_dir("odd")).collect()) == expected
