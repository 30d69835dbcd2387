"""Runnable jobs: each takes a session and the source of the tables.

These are the entry points a scheduler (or ``python -m salesmart``) calls.
The source is a folder of ``<table>.parquet`` files or the JDBC URL of a
database (see ``salesmart.sources.settings``).  Each job reads the tables it
needs and returns its result as a DataFrame; jobs that write put their output
in a fresh folder under the session's shared checkpoint folder, or at the
lasting target that the settings name.  Run date, as-of date and snapshot
time come from ``salesmart.settings``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import settings
from salesmart.functions.dates import utc_instant
from salesmart.operators.marks import high_water_mark
from salesmart.plans import analytics, baskets, cleaning, forecast, imputation, loads, postal_repair, propensity, publishing, quality, reports, segments, statements, upsert
from salesmart.plans.facts import share_line_aggregates
from salesmart.plans.warehouse import Warehouse
from salesmart.session import new_work_folder
from salesmart.sources import CatalogTable, JdbcTable, ParquetFolder
from salesmart.sources.publish import fix
from salesmart.sources.settings import jdbc_settings, source_tables
from salesmart.tables import TABLE_NAMES, SalesTables

LOG = logging.getLogger(__name__)

Job = Callable[[SparkSession, str], DataFrame]


def _work(spark: SparkSession, label: str) -> tuple[str, Callable[[str], CatalogTable | JdbcTable]]:
    """The folder and the database tables that a job writes to.

    ``salesmart.target`` and ``salesmart.schema`` name a lasting folder and
    schema, which the next run finds again.  Without them every run starts
    from empty sinks.  ``salesmart.database`` names a JDBC database to write
    to instead of the session's catalog.
    """
    folder = spark.conf.get("salesmart.target", None) or new_work_folder(spark, label)
    url = spark.conf.get("salesmart.database", None)
    if url:
        prefix = spark.conf.get("salesmart.schema", None)
        return folder, (lambda name: JdbcTable(url, f"{prefix}.{name}" if prefix else name, jdbc_settings(spark, "option")))
    schema = spark.conf.get("salesmart.schema", None) or "salesmart_" + folder.rstrip("/").rsplit("/", 1)[-1].rsplit("-", 1)[-1]
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {schema} LOCATION '{folder}/warehouse'")
    return folder, (lambda name: CatalogTable(f"{schema}.{name}"))


def _snapshot(spark: SparkSession, source: DataFrame, table: str) -> DataFrame:
    """The stored snapshot under ``salesmart.snapshot``, or the rows inserted before the snapshot time."""
    stored = spark.conf.get("salesmart.snapshot", None)
    if stored:
        return spark.read.schema(source.schema).parquet(f"{stored.rstrip('/')}/{table}")
    return loads.snapshot_of(source, settings.snapshot_time(spark))


def report(name: str) -> Job:
    """A job that computes a report, replaces its table and folder, and returns the published rows."""
    spec = reports.REPORTS_BY_NAME[name]

    def job(spark: SparkSession, source: str) -> DataFrame:
        tables = source_tables(spark, source)
        quality.require_columns(tables)
        folder, database = _work(spark, name)
        return publishing.publish_report(spec.build(tables, settings.run_date(spark)), spec, f"{folder}/reports", database)

    job.__doc__ = spec.build.__doc__
    return job


def _over_tables(plan: Callable[..., DataFrame], *parameters: Callable[[SparkSession], object]) -> Job:
    """A job that applies ``plan`` to the source tables and to parameters read from the session."""
    def job(spark: SparkSession, source: str) -> DataFrame:
        return plan(source_tables(spark, source), *(read(spark) for read in parameters))

    job.__doc__ = plan.__doc__
    return job


customer_order_count_report = report("customer_order_count")
customer_order_total_report = report("customer_order_total")
item_quantity_report = report("item_quantity")
category_quantity_report = report("category_quantity")
item_list_amount_report = report("item_list_amount")
category_amount_report = report("category_amount")
salesperson_commission_report = report("salesperson_commission")
unsold_items_report = report("unsold_items")
customers_without_ship_to_report = report("customers_without_ship_to")
invalid_postal_codes_report = report("invalid_postal_codes")

# Report variants, analytics and data-quality checks

unsold_items_plain_anti_report = _over_tables(analytics.unsold_items_plain_anti, settings.run_date)
customers_without_ship_to_plain_anti_report = _over_tables(analytics.customers_without_ship_to_plain_anti, settings.run_date)
items_unsold_previous_month_report = _over_tables(analytics.items_unsold_previous_month, settings.run_date)
customers_shipped_previous_month_report = _over_tables(analytics.customers_shipped_previous_month, settings.run_date)
invalid_postal_codes_previous_month_report = _over_tables(analytics.invalid_postal_codes_previous_month, settings.run_date)
customer_monthly_orders_report = _over_tables(analytics.customer_monthly_orders)
customer_weekly_orders_report = _over_tables(analytics.customer_weekly_orders)
customer_order_span_report = _over_tables(analytics.customer_order_span)
daily_revenue_report = _over_tables(analytics.daily_revenue)
new_customers_per_month_report = _over_tables(analytics.new_customers_per_month)
category_monthly_amount_report = _over_tables(analytics.category_monthly_amount)
salesperson_monthly_commission_report = _over_tables(analytics.salesperson_monthly_commission)
salesperson_commission_as_of_report = _over_tables(analytics.salesperson_commission_as_of, settings.as_of_date)
customer_repeat_rate_report = _over_tables(analytics.customer_repeat_rate)
salesperson_active_accounts_report = _over_tables(analytics.salesperson_active_accounts, settings.run_date)
salesperson_commission_by_order_owner_report = _over_tables(analytics.salesperson_commission_by_order_owner, settings.run_date)
customer_shipments_previous_month_report = _over_tables(analytics.customer_shipments_previous_month, settings.run_date)
unshipped_orders_report = _over_tables(analytics.unshipped_orders, settings.run_date)
items_bought_together_report = _over_tables(baskets.items_bought_together)
customer_segments_report = _over_tables(segments.customer_segments, settings.run_date)
customers_likely_to_order_report = _over_tables(propensity.customers_likely_to_order, settings.predict_from)
price_override_summary_report = _over_tables(analytics.price_override_summary)
top_items_by_quantity_report = _over_tables(analytics.top_items_by_quantity)
top_customers_by_revenue_report = _over_tables(analytics.top_customers_by_revenue)
report_totals_reconciliation_report = _over_tables(analytics.report_totals_reconciliation, settings.run_date)
approx_distinct_buyers_per_item_report = _over_tables(analytics.approx_distinct_buyers_per_item)
approx_frequent_items_report = _over_tables(analytics.approx_frequent_items)
approx_line_revenue_quantiles_report = _over_tables(analytics.approx_line_revenue_quantiles)
orphan_order_lines_check = _over_tables(quality.orphan_order_lines)
lines_with_unknown_item_check = _over_tables(quality.lines_with_unknown_item)
customers_with_unknown_salesperson_check = _over_tables(quality.customers_with_unknown_salesperson)
orders_without_lines_check = _over_tables(quality.orders_without_lines)
duplicate_order_lines_check = _over_tables(quality.duplicate_order_lines)
postal_code_lengths_check = _over_tables(quality.postal_code_lengths)
high_water_marks_check = _over_tables(quality.high_water_marks)


def required_columns_check(spark: SparkSession, source: str) -> DataFrame:
    """Presence and type of each required column."""
    return quality.required_columns_check(spark, source_tables(spark, source))


# Loads, snapshots and publishing.  The snapshot a load starts from is the
# stored one that the settings name, or the rows inserted before the snapshot
# time.


def full_snapshot_job(spark: SparkSession, source: str) -> DataFrame:
    """Copy the six tables into new Parquet folders; rows written per table."""
    tables = source_tables(spark, source).as_dict()
    quality.require_columns(tables)
    folder, _ = _work(spark, "full-snapshot")
    return loads.full_snapshot(spark, tables, f"{folder}/snapshot")


def _load(table: str) -> Job:
    """A job that appends a table's rows created after the loaded mark and returns them."""
    spec = loads.LOADS_BY_TABLE[table]

    def job(spark: SparkSession, source: str) -> DataFrame:
        rows = getattr(source_tables(spark, source), table)
        quality.require_columns({table: rows})
        folder, database = _work(spark, f"load-{table}")
        return loads.incremental_load(rows, _snapshot(spark, rows, table), loads.load_sinks(spec, folder, database), table=table).delta

    return job


incremental_customers_job = _load("customers")
incremental_items_job = _load("catalog_items")
incremental_order_details_job = _load("order_details")
incremental_orders_job = _load("order_headers")
incremental_salesperson_job = _load("salesperson")
incremental_ship_to_job = _load("ship_to")


def incremental_load_run_job(spark: SparkSession, source: str) -> DataFrame:
    """Run the six loads in order; mark and rows appended per table."""
    folder, database = _work(spark, "load-run")
    sources = source_tables(spark, source).as_dict()
    snapshots = {name: _snapshot(spark, df, name) for name, df in sources.items()}
    return loads.run_incremental_loads(sources, snapshots, folder, database)


def order_details_after_orders_mark_job(spark: SparkSession, source: str) -> DataFrame:
    """Order lines created after the order headers' snapshot mark."""
    t = source_tables(spark, source)
    return loads.rows_after_other_mark(t.order_details, loads.snapshot_of(t.order_headers, settings.snapshot_time(spark)))


def snapshot_union_delta_job(spark: SparkSession, source: str) -> DataFrame:
    """Order lines as a warehouse holds them after one load: snapshot plus delta."""
    lines = source_tables(spark, source).order_details
    return loads.current_view(lines, _snapshot(spark, lines, "order_details"))


def _current_tables(spark: SparkSession, source: str, names: Sequence[str]) -> SalesTables:
    """The tables with those named as a warehouse holds them after one load: snapshot plus delta."""
    t = source_tables(spark, source)
    live = {name: getattr(t, name) for name in names}
    quality.require_columns(live)
    return t.replace(**{name: loads.current_view(df, _snapshot(spark, df, name)) for name, df in live.items()})


def customer_order_total_current_job(spark: SparkSession, source: str) -> DataFrame:
    """The customer revenue report over snapshot-plus-delta tables."""
    return reports.customer_order_total(_current_tables(spark, source, ("customers", "order_headers", "order_details")), settings.run_date(spark))


def load_audit_job(spark: SparkSession, source: str) -> DataFrame:
    """Per table: snapshot, delta, late and undated rows of a load after the snapshot."""
    return loads.load_audit(source_tables(spark, source).as_dict(), settings.snapshot_time(spark))


def late_order_lines_job(spark: SparkSession, source: str) -> DataFrame:
    """Order lines a mark-based load never picks up."""
    return loads.late_rows(source_tables(spark, source).order_details, settings.snapshot_time(spark))


def catch_up_load_batches_job(spark: SparkSession, source: str) -> DataFrame:
    """Catch the order-line load up from its snapshot mark in 30-day windows."""
    folder, _ = _work(spark, "catch-up")
    lines = source_tables(spark, source).order_details
    quality.require_columns({"order_details": lines})
    start = high_water_mark(loads.snapshot_of(lines, settings.snapshot_time(spark)))
    return loads.catch_up_in_windows(lines, start, f"{folder}/order_details_filtered")


def daily_replay_load_job(spark: SparkSession, source: str) -> DataFrame:
    """Order lines a nightly mark-based load appends, with the day that appends them."""
    return loads.daily_replay(source_tables(spark, source).order_details)


def ship_to_latest_upsert_job(spark: SparkSession, source: str) -> DataFrame:
    """Latest delivery address per customer, merged from the snapshot and then the delta."""
    folder, _ = _work(spark, "ship-to-latest")
    ship_to = source_tables(spark, source).ship_to
    quality.require_columns({"ship_to": ship_to})
    taken_at = settings.snapshot_time(spark)
    table = upsert.KeyedTable(f"{folder}/ship_to_latest", "cust_id", upsert.latest_address_rank)
    table.merge(loads.snapshot_of(ship_to, taken_at))
    table.merge(ship_to.where(F.col("inserted_at") >= utc_instant(taken_at)))
    return table.read(spark, ship_to.schema)


def order_details_snapshot_by_month_job(spark: SparkSession, source: str) -> DataFrame:
    """Snapshot order lines partitioned by creation month; rows per month."""
    folder, _ = _work(spark, "lines-by-month")
    return loads.snapshot_by_month(source_tables(spark, source).order_details, f"{folder}/order_details_by_month")


def reports_on_current_view_job(spark: SparkSession, source: str) -> DataFrame:
    """The rows of the ten reports over all tables as a warehouse holds them after one load."""
    return reports.all_reports(share_line_aggregates(_current_tables(spark, source, TABLE_NAMES)), settings.run_date(spark))


def clean_sales_lines_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the cleaned order lines to a table and the rejected ones to a quarantine folder; the clean lines."""
    tables = source_tables(spark, source)
    quality.require_columns(tables)
    folder, database = _work(spark, "clean-lines")
    return cleaning.clean_sales_lines(tables, database("clean_sales_lines"), ParquetFolder(f"{folder}/rejected_sales_lines")).valid


def postal_code_repair_job(spark: SparkSession, source: str) -> DataFrame:
    """Store all addresses with corrected postal codes; each wrong code with its correction, or none where to ask the customer."""
    ship_to = source_tables(spark, source).ship_to
    quality.require_columns({"ship_to": ship_to})
    _, database = _work(spark, "postal-codes")
    return postal_repair.repair_postal_codes(ship_to, database("ship_to_repaired")).repairs


def commission_statements_job(spark: SparkSession, source: str) -> DataFrame:
    """Issue the monthly commission statements that are still due; all statements issued so far."""
    tables = source_tables(spark, source)
    quality.require_columns(tables)
    folder, _ = _work(spark, "statements")
    store = ParquetFolder(f"{folder}/commission_statements", partition_by="month")
    statements.issue_statements(tables, store)
    return store.read(spark, statements.STATEMENT).select("salesman_id", "month", "current_amount", "other_amount", "commission")


def category_imputation_accuracy_job(spark: SparkSession, source: str) -> DataFrame:
    """Every labelled item with the category predicted from the other folds; logs the share of correct ones."""
    scored = fix(imputation.cross_validated(source_tables(spark, source).catalog_items))
    rows, correct = scored.agg(F.count(F.lit(1)), F.count_if("correct")).first()
    LOG.info("category imputation: %d of %d held-out items correct (%.1f%%)", correct, rows, 100 * correct / max(rows, 1))
    return scored


def report_run_job(spark: SparkSession, source: str) -> DataFrame:
    """Compute and publish the ten reports for the run date; rows per report."""
    folder, database = _work(spark, "report-run")
    return publishing.run_reports(spark, source_tables(spark, source), settings.run_date(spark), f"{folder}/reports", database)


def report_history_keep_job(spark: SparkSession, source: str) -> DataFrame:
    """Publish the commission report for the day before the run date, the run date, and the run date again."""
    folder, _ = _work(spark, "report-history")
    day = settings.run_date(spark)
    spec = reports.REPORTS_BY_NAME["salesperson_commission"]
    tables = source_tables(spark, source)
    quality.require_columns(tables)
    target = publishing.run_history(tables, spec, [day - timedelta(days=1), day, day], folder)
    schema = "salesman_id bigint, total_order_amount decimal(18,2), commission decimal(18,2), current_date date"
    return spark.read.schema(schema).parquet(target.path)


def category_imputation_job(spark: SparkSession, source: str) -> DataFrame:
    """Every catalogue item with its category, missing ones predicted from the description."""
    return imputation.impute_categories(source_tables(spark, source).catalog_items)


def monthly_units_forecast_job(spark: SparkSession, source: str) -> DataFrame:
    """Next month's units per category from the monthly history."""
    return forecast.forecast_next_month(source_tables(spark, source))


def monthly_units_forecast_error_job(spark: SparkSession, source: str) -> DataFrame:
    """Forecast and ordered units per category for the last twelve months."""
    return forecast.forecast_error(source_tables(spark, source), settings.run_date(spark))


# The warehouse at ``salesmart.target``: each run starts from what earlier runs stored there.


def warehouse_snapshot_job(spark: SparkSession, source: str) -> DataFrame:
    """Store a first copy of the six tables; rows stored per table."""
    return Warehouse(*_work(spark, "warehouse")).take_snapshot(source_tables(spark, source).as_dict())


def warehouse_load_job(spark: SparkSession, source: str) -> DataFrame:
    """Append the source rows dated after the stored ones; mark and rows per table."""
    return Warehouse(*_work(spark, "warehouse")).load(source_tables(spark, source).as_dict())


def warehouse_repair_job(spark: SparkSession, source: str) -> DataFrame:
    """Append the source rows that the loads missed; rows per table."""
    return Warehouse(*_work(spark, "warehouse")).repair(source_tables(spark, source).as_dict())


def warehouse_reports_job(spark: SparkSession, source: str) -> DataFrame:
    """Publish the ten reports from the stored tables, storing the source first if nothing is; rows per report."""
    warehouse = Warehouse(*_work(spark, "warehouse"))
    if not warehouse.holds_rows(spark):
        warehouse.take_snapshot(source_tables(spark, source).as_dict())
    return warehouse.publish(spark, settings.run_date(spark))
