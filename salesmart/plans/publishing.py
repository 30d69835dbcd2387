"""Publishing reports to a database table and a date-partitioned Parquet folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.facts import share_line_aggregates
from salesmart.plans.quality import require_columns
from salesmart.plans.reports import REPORTS, ReportSpec
from salesmart.sources import ParquetFolder
from salesmart.sources.publish import fix
from salesmart.tables import SalesTables


def report_folder(spec: ReportSpec, folder_root: str) -> ParquetFolder:
    return ParquetFolder(
        f"{folder_root.rstrip('/')}/{spec.table}",
        partition_by="current_date",
        single_file=spec.single_file,
        sort_by=spec.order(),
    )


def publish_report(
    df: DataFrame,
    spec: ReportSpec,
    folder_root: str,
    database: Callable[[str], object],
) -> DataFrame:
    """Replace the report's database table, then overwrite its Parquet folder.

    Both get the same rows from one fixed evaluation.  The folder overwrite
    is static: earlier run dates are removed, as a fresh report replaces the
    old one.  Use :func:`publish_history` to keep earlier dates.
    """
    fixed = fix(df)
    database(spec.table).overwrite(fixed)
    report_folder(spec, folder_root).overwrite(fixed)
    return fixed


def publish_history(df: DataFrame, spec: ReportSpec, folder_root: str, run_date: date) -> DataFrame:
    """Replace only ``run_date``'s partition of the report folder; other dates stay."""
    fixed = fix(df)
    report_folder(spec, folder_root).replace_partition(fixed, run_date.isoformat())
    return fixed


def run_reports(
    spark: SparkSession,
    tables: SalesTables,
    run_date: date,
    folder_root: str,
    database: Callable[[str], object],
    specs: Sequence[ReportSpec] = REPORTS,
    parallelism: int = 4,
) -> DataFrame:
    """Compute and publish each report for one run date.

    Stops before computing anything when a required column is missing.
    Reports are independent, so up to ``parallelism`` of them are submitted
    at once from separate threads and Spark's scheduler interleaves their
    stages; a report whose last stages are small no longer leaves the
    cluster idle.  If any report fails, the error is raised after the
    reports already running finish.  Returns one row per report, in
    ``specs`` order, with its table name and published row count.
    """
    require_columns(tables)
    shared = share_line_aggregates(tables)

    def publish_one(spec: ReportSpec):
        spark.sparkContext.setJobGroup(f"report-{spec.name}", f"publish {spec.table}")
        fixed = publish_report(spec.build(shared, run_date), spec, folder_root, database)
        return spec.name, spec.table, fixed.count(), run_date

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        summary = list(pool.map(publish_one, specs))
    return spark.createDataFrame(summary, "report string, table_name string, rows bigint, run_date date")


def run_history(
    tables: SalesTables,
    spec: ReportSpec,
    run_dates: Iterable[date],
    folder_root: str,
) -> ParquetFolder:
    """Publish ``spec`` for each run date in turn, keeping every date's partition."""
    shared = share_line_aggregates(tables)
    for d in run_dates:
        publish_history(spec.build(shared, d), spec, folder_root, d)
    return report_folder(spec, folder_root)
