"""Run one job from the command line.

    spark-submit --py-files salesmart.zip salesmart/__main__.py report_run --source /data/sales --run-date 2025-01-15
    python -m salesmart customer_order_total --source /data/sales --output /data/out/cot

Every function of ``salesmart.plans.jobs`` is a job; its name is the job name
without the ``_report``/``_check``/``_job`` suffix.  Without ``--run-date``
reports are stamped with today's date in the session time zone, resolved
once for the whole run.  The result is written as
Parquet to ``--output`` or, without it, its first rows are printed.  Jobs
that write (loads, publishing) put their folders under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from salesmart.plans import jobs

_SUFFIXES = ("_report", "_check", "_job")


def available_jobs() -> dict:
    found = {}
    for name, job in vars(jobs).items():
        suffix = next((s for s in _SUFFIXES if name.endswith(s)), None)
        if suffix and callable(job) and not name.startswith("_"):
            found[name[: -len(suffix)]] = job
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet, or the JDBC URL of a database (connection settings: spark.salesmart.jdbc.*)")
    parser.add_argument("--output", help="Parquet folder for the result (must not exist)")
    parser.add_argument("--run-date", help="run date stamped on reports (ISO date; default: today in the session time zone)")
    parser.add_argument("--as-of", help="order-date cut-off of the as-of commission report (ISO date)")
    parser.add_argument("--snapshot-time", help="insert time the loaded snapshot was taken at (ISO timestamp, UTC)")
    parser.add_argument("--target", help="lasting folder for snapshots, loads and reports; later runs continue there")
    parser.add_argument("--schema", help="database schema for loaded and published tables (default: named after the target)")
    parser.add_argument("--database", help="JDBC URL of the database for loaded and published tables (default: the session's catalog)")
    parser.add_argument("--snapshot", help="folder of stored table snapshots that loads start from")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    if not args.run_date:
        # Resolved once, so every report of the run carries the same date.
        args.run_date = spark.range(1).select(F.current_date()).first()[0].isoformat()
    for key, value in (
        ("salesmart.run_date", args.run_date),
        ("salesmart.as_of", args.as_of),
        ("salesmart.snapshot_time", args.snapshot_time),
        ("salesmart.target", args.target),
        ("salesmart.schema", args.schema),
        ("salesmart.database", args.database),
        ("salesmart.snapshot", args.snapshot),
    ):
        if value:
            spark.conf.set(key, value)
    result = registry[args.job](spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
