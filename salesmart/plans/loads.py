"""Snapshots and mark-based incremental loads.

A full snapshot copies each source table into its own new Parquet folder.
An incremental load then appends the source rows whose creation date is
strictly after the load's high-water mark, to a Parquet folder and to a
database table.  The mark is taken per sink, over the snapshot plus what that
sink already holds, so a rerun appends nothing new and a run that stopped
between its two sinks completes the second on restart.  The rows for the
sinks come from one fixed evaluation (see ``sources.publish.fix``).

A mark-based load assumes an insert-only source whose creation dates only
grow.  Rows that arrive late with an older date, and rows with no date, are
never picked up; :func:`load_audit` and :func:`late_rows` measure them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import month_start, utc_day, utc_instant
from salesmart.operators.marks import high_water_mark, later_mark, mark_literal, rows_after
from salesmart.plans.quality import require_columns
from salesmart.sources import ParquetFolder
from salesmart.sources.publish import fix
from salesmart.tables import SNAPSHOT_ORDER


@dataclass(frozen=True)
class LoadSpec:
    """One incremental load: its source table, the name of its sinks, and sink order."""

    table: str
    sink: str
    database_first: bool = False


# The six loads in run order; the delivery-address load writes its database table first.
LOADS = (
    LoadSpec("customers", "customers_filtered"),
    LoadSpec("catalog_items", "items_filtered"),
    LoadSpec("order_details", "order_details_filtered"),
    LoadSpec("order_headers", "orders_filtered"),
    LoadSpec("salesperson", "salesperson_filtered"),
    LoadSpec("ship_to", "ship_to_filtered", database_first=True),
)

LOADS_BY_TABLE = {spec.table: spec for spec in LOADS}


@dataclass(frozen=True)
class LoadResult:
    table: str
    mark: object
    rows_appended: int
    delta: DataFrame


def full_snapshot(spark: SparkSession, sources: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Copy each table, unchanged, into a new folder ``target_root/<table>``.

    Tables are copied in the order of ``SNAPSHOT_ORDER`` (then any others);
    a folder that already exists stops the job.  Returns one row per table
    with the number of rows written, counted from the written files.
    """
    names = [n for n in SNAPSHOT_ORDER if n in sources] + [n for n in sources if n not in SNAPSHOT_ORDER]
    written = []
    for name in names:
        folder = ParquetFolder(f"{target_root.rstrip('/')}/{name}")
        folder.create(sources[name])
        written.append((name.lower(), folder.read(spark).count()))
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def snapshot_of(source: DataFrame, taken_at: datetime, inserted: str = "inserted_at") -> DataFrame:
    """The rows a snapshot taken at ``taken_at`` holds: those inserted before it."""
    return source.where(F.col(inserted) < utc_instant(taken_at))


def incremental_load(
    source: DataFrame,
    snapshot: DataFrame,
    sinks: Sequence,
    cursor: str = "created_date",
    on_empty: str = "all",
    table: str = "",
) -> LoadResult:
    """Append the rows of ``source`` created after the mark to every sink, in order.

    Each sink's mark is the greatest non-NULL ``cursor`` over the snapshot
    and that sink, asked of the sink itself (a database answers with one
    small query); all marks are taken before anything is written.  Sinks
    with the same mark get the same fixed rows.  With no mark at all,
    ``on_empty="all"`` loads every source row while the sink is still empty;
    a sink that already holds rows, none of them dated, gets only the dated
    source rows, so a rerun never appends the same undated rows twice.
    """
    spark = source.sparkSession
    base = high_water_mark(snapshot, cursor)
    per_sink = []
    timestamps = isinstance(source.schema[cursor].dataType, (T.TimestampType, T.TimestampNTZType))
    for sink in sinks:
        if timestamps:
            stored = sink.read(spark)
            state = None if stored is None else (high_water_mark(stored, cursor), stored.count())
        else:
            state = sink.cursor_state(spark, cursor)
        mark = later_mark(base, None if state is None else state[0])
        empty = mark is None and state is not None and state[1] > 0 and on_empty == "all"
        per_sink.append((sink, mark, "dated" if empty else on_empty))
    fixed: dict[str, DataFrame] = {}
    for sink, mark, when_empty in per_sink:
        key = repr((mark, when_empty))
        if key not in fixed:
            fixed[key] = fix(rows_after(source, mark, cursor, when_empty))
        sink.append(fixed[key])
    if per_sink:
        _, first_mark, first_when_empty = per_sink[0]
        first = fixed[repr((first_mark, first_when_empty))]
    else:
        first_mark, first = base, fix(rows_after(source, base, cursor, on_empty))
    return LoadResult(table, first_mark, first.count(), first)


def load_sinks(spec: LoadSpec, folder_root: str, database: Callable[[str], object]) -> list:
    """The Parquet folder and database table of a load, in write order."""
    parquet = ParquetFolder(f"{folder_root.rstrip('/')}/{spec.sink}")
    table = database(spec.sink)
    return [table, parquet] if spec.database_first else [parquet, table]


def run_incremental_loads(
    sources: dict[str, DataFrame],
    snapshots: dict[str, DataFrame],
    folder_root: str,
    database: Callable[[str], object],
    loads: Sequence[LoadSpec] = LOADS,
) -> DataFrame:
    """Run the loads in order; the first failure stops the run.

    A source lacking a required column stops the run before any load.
    Returns per table the mark used and the rows appended to each sink.
    """
    require_columns({spec.table: sources[spec.table] for spec in loads})
    results = []
    for spec in loads:
        r = incremental_load(
            sources[spec.table], snapshots[spec.table], load_sinks(spec, folder_root, database), table=spec.table
        )
        results.append(r)
    spark = next(iter(sources.values())).sparkSession
    rows = [(r.table, r.mark, r.rows_appended) for r in results]
    return spark.createDataFrame(rows, "table_name string, mark date, rows_appended bigint")


def rows_after_other_mark(source: DataFrame, other_snapshot: DataFrame, cursor: str = "created_date") -> DataFrame:
    """Rows of ``source`` created after another table's snapshot mark; none without a mark."""
    return rows_after(source, high_water_mark(other_snapshot, cursor), cursor, on_empty="none")


def current_view(source: DataFrame, snapshot: DataFrame, cursor: str = "created_date") -> DataFrame:
    """What a warehouse holds after one load: the snapshot plus the delta, as one bag.

    A snapshot whose rows are all undated has no mark; the delta is then the
    dated rows, so that no undated row appears twice.
    """
    mark = high_water_mark(snapshot, cursor)
    delta = rows_after(source, mark, cursor, on_empty="all" if mark is None and snapshot.isEmpty() else "dated")
    return snapshot.unionByName(delta)


def late_rows(source: DataFrame, taken_at: datetime, cursor: str = "created_date", inserted: str = "inserted_at") -> DataFrame:
    """Rows inserted after the snapshot whose date is NULL or at or before its mark.

    These are the rows a mark-based load never appends.  With no mark, the
    load takes everything and nothing is late.
    """
    mark = high_water_mark(snapshot_of(source, taken_at, inserted), cursor)
    if mark is None:
        return source.where(F.lit(False))
    after = F.col(inserted) >= utc_instant(taken_at)
    return source.where(after & (F.col(cursor).isNull() | (F.col(cursor) <= mark_literal(mark))))


def load_audit(tables: dict[str, DataFrame], taken_at: datetime, cursor: str = "created_date", inserted: str = "inserted_at") -> DataFrame:
    """Per table, how a load after a snapshot at ``taken_at`` splits the rows.

    One pass per table collapses rows to counts per (in snapshot, cursor
    value); the mark (a window over each table's counts) and the split are
    then computed on those counts, whose size is bounded by the number of
    distinct dates, so every table is scanned once.
    """
    buckets = None
    for name, df in tables.items():
        part = df.groupBy(
            F.lit(name).alias("table_name"),
            (F.col(inserted) < utc_instant(taken_at)).alias("in_snapshot"),
            F.col(cursor).alias("cursor"),
        ).agg(F.count(F.lit(1)).alias("n"))
        buckets = part if buckets is None else buckets.unionByName(part)
    per_table = Window.partitionBy("table_name")
    b = buckets.withColumn("mark", F.max(F.when(F.col("in_snapshot"), F.col("cursor"))).over(per_table))
    later = ~F.col("in_snapshot")

    def count_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    no_mark = F.col("mark").isNull()
    found = b.groupBy("table_name", "mark").agg(
        F.sum("n").cast("bigint").alias("source_rows"),
        count_where(F.col("in_snapshot")).alias("snapshot_rows"),
        count_where(later & (no_mark | (F.col("cursor") > F.col("mark")))).alias("delta_rows"),
        count_where(later & ~no_mark & (F.col("cursor") <= F.col("mark"))).alias("late_rows"),
        count_where(later & ~no_mark & F.col("cursor").isNull()).alias("null_cursor_rows"),
    )
    names = buckets.sparkSession.createDataFrame([(name,) for name in tables], "table_name string")
    return names.join(found, "table_name", "left").na.fill(0)  # a table without rows has counts of 0


def catch_up_in_windows(
    source: DataFrame,
    start_mark,
    sink_root: str,
    window_days: int = 30,
    cursor: str = "created_date",
) -> DataFrame:
    """Catch a far-behind load up in windows of ``window_days`` days of ``cursor``.

    Window k holds the rows with ``cursor`` in (start + (k-1)·w, start + k·w].
    Windows run in order until one holds the source's greatest date.  The rows
    still to load are first copied by month of ``cursor``, in one pass over
    the source, and a window reads only the months that it touches.  Each
    window appends its rows to a new folder under ``sink_root`` and then
    records its batch, advanced mark and folder in ``sink_root/marks``.  A
    restart resumes after the last recorded window; a window that stopped
    before recording runs again into a fresh folder, and its unrecorded
    folder is never read.  Returns the recorded rows with their batch.
    """
    spark = source.sparkSession
    root = sink_root.rstrip("/")
    log = ParquetFolder(f"{root}/marks")
    done = log.read(spark, _WINDOW_LOG)
    last = done.agg(F.max("batch")).first()[0] if done is not None else None
    batch = (last or 0) + 1
    newest = high_water_mark(source, cursor)
    if start_mark is not None and newest is not None:
        lo = start_mark + timedelta(days=window_days * (batch - 1))
        if lo < newest:
            staged = f"{root}/months-{uuid.uuid4().hex[:8]}"
            snapshot_by_month(rows_after(source, lo, cursor), staged, cursor)
            months = spark.read.schema(_with_month(source.schema)).parquet(staged)
        while lo < newest:
            hi = lo + timedelta(days=window_days)
            window = rows_between(months, lo, hi, cursor)
            folder = f"{root}/window-{batch:05d}-{uuid.uuid4().hex[:8]}"
            ParquetFolder(folder).create(window.select(F.lit(batch).alias("batch"), *source.columns))
            log.append(spark.createDataFrame([(batch, hi, folder)], _WINDOW_LOG))
            batch += 1
            lo = hi
    schema = T.StructType([T.StructField("batch", T.IntegerType())] + list(source.schema.fields))
    recorded = log.read(spark, _WINDOW_LOG)
    if recorded is None:
        return spark.createDataFrame([], schema)
    folders = [r["folder"] for r in recorded.select("folder").collect()]
    return spark.read.schema(schema).parquet(*folders)


def rows_between(months: DataFrame, lo: date, hi: date, cursor: str = "created_date") -> DataFrame:
    """The rows after ``lo`` and up to ``hi`` of a table that ``snapshot_by_month`` wrote, read from their months alone."""
    own_months = (F.col("month") >= F.lit((lo + timedelta(days=1)).replace(day=1))) & (F.col("month") <= F.lit(hi.replace(day=1)))
    return months.where(own_months & (F.col(cursor) > F.lit(lo)) & (F.col(cursor) <= F.lit(hi)))


def _with_month(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("month", T.DateType())])


_WINDOW_LOG = T.StructType(
    [T.StructField("batch", T.IntegerType()), T.StructField("mark", T.DateType()), T.StructField("folder", T.StringType())]
)


def daily_replay(source: DataFrame, cursor: str = "created_date", inserted: str = "inserted_at") -> DataFrame:
    """The rows a nightly mark-based load appends, replayed over the insert history.

    The run for UTC day D sees rows inserted before the end of D.  The first
    run appends all it sees; each later run appends rows dated after the
    greatest date already in the sink.  A row is seen first on its insert day
    and, because the mark never falls, is appended then or never.  The mark
    before day D is therefore the greatest date inserted on earlier days, a
    running maximum over one row per day, so the whole replay is one pass
    over the lines joined to a per-day table whose size is bounded by the
    number of days, not rows.
    """
    with_day = source.withColumn("run_day", utc_day(inserted))
    per_day = with_day.groupBy("run_day").agg(F.max(cursor).alias("day_max"))
    ordered = Window.orderBy("run_day")
    marks = per_day.select(
        "run_day",
        F.first("day_max").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first_max"),
        F.max("day_max").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("running_mark"),
        (F.row_number().over(ordered) == 1).alias("first_run"),
    ).select(
        "run_day",
        "first_run",
        F.when(F.col("first_max").isNull(), F.lit(None)).otherwise(F.col("running_mark")).alias("mark"),
    )
    joined = with_day.join(marks, "run_day")
    kept = joined.where(F.col("first_run") | (F.col(cursor) > F.col("mark")))
    return kept.select("run_day", *source.columns)


def snapshot_by_month(source: DataFrame, folder: str, cursor: str = "created_date", max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write every row to ``folder`` partitioned by the month of ``cursor``.

    Rows with no date go to the NULL-month partition.  A rebalance before
    the write lets adaptive execution split busy months and merge quiet ones
    into files of a reasonable size.  Returns rows per written partition.
    """
    spark = source.sparkSession
    with_month = source.withColumn("month", month_start(cursor))
    (
        with_month.hint("rebalance", "month")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("month")
        .parquet(folder)
    )
    stored = spark.read.schema(_with_month(source.schema)).parquet(folder)
    return stored.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


# Check SQL (DuckDB) stating each load result, over views named after the tables; tests compare with it.
# {snapshot_time} is the snapshot's UTC insert time, {table} a source table.

_SNAPSHOT_MARK = "(SELECT MAX(created_date) FROM {table} WHERE inserted_at < TIMESTAMPTZ '{snapshot_time}')"

INCREMENTAL_LOAD_SQL = f"""
SELECT * FROM {{table}}
WHERE created_date > {_SNAPSHOT_MARK} OR {_SNAPSHOT_MARK} IS NULL
"""

INCREMENTAL_LOAD_RUN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {_SNAPSHOT_MARK.replace('{table}', t)} AS mark,
       (SELECT COUNT(*) FROM {t} WHERE created_date > {_SNAPSHOT_MARK.replace('{table}', t)}
          OR {_SNAPSHOT_MARK.replace('{table}', t)} IS NULL) AS rows_appended"""
    for t in ("customers", "catalog_items", "order_details", "order_headers", "salesperson", "ship_to")
)

ORDER_DETAILS_AFTER_ORDERS_MARK_SQL = f"""
SELECT * FROM order_details WHERE created_date > {_SNAPSHOT_MARK.replace('{table}', 'order_headers')}
"""

SNAPSHOT_UNION_DELTA_SQL = f"""
SELECT * FROM order_details WHERE inserted_at < TIMESTAMPTZ '{{snapshot_time}}'
UNION ALL
SELECT * FROM order_details
WHERE created_date > {_SNAPSHOT_MARK.replace('{table}', 'order_details')}
   OR {_SNAPSHOT_MARK.replace('{table}', 'order_details')} IS NULL
"""

LATE_ORDER_LINES_SQL = f"""
SELECT * FROM order_details
WHERE inserted_at >= TIMESTAMPTZ '{{snapshot_time}}'
  AND {_SNAPSHOT_MARK.replace('{table}', 'order_details')} IS NOT NULL
  AND (created_date IS NULL OR created_date <= {_SNAPSHOT_MARK.replace('{table}', 'order_details')})
"""

LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, s.mark,
       COUNT(*) AS source_rows,
       COUNT(*) FILTER (WHERE s.inserted_at < TIMESTAMPTZ '{{snapshot_time}}') AS snapshot_rows,
       COUNT(*) FILTER (WHERE s.inserted_at >= TIMESTAMPTZ '{{snapshot_time}}'
                          AND (s.mark IS NULL OR s.created_date > s.mark)) AS delta_rows,
       COUNT(*) FILTER (WHERE s.inserted_at >= TIMESTAMPTZ '{{snapshot_time}}' AND s.created_date <= s.mark) AS late_rows,
       COUNT(*) FILTER (WHERE s.inserted_at >= TIMESTAMPTZ '{{snapshot_time}}' AND s.mark IS NOT NULL
                          AND s.created_date IS NULL) AS null_cursor_rows
FROM (SELECT *, {_SNAPSHOT_MARK.replace('{table}', t)} AS mark FROM {t}) s
GROUP BY s.mark"""
    for t in ("customers", "salesperson", "catalog_items", "order_headers", "order_details", "ship_to")
)

CATCH_UP_LOAD_BATCHES_SQL = f"""
SELECT CAST(CEIL((created_date - {_SNAPSHOT_MARK.replace('{table}', 'order_details')}) / 30.0) AS INTEGER) AS batch, *
FROM order_details
WHERE created_date > {_SNAPSHOT_MARK.replace('{table}', 'order_details')}
"""

SHIP_TO_LATEST_UPSERT_SQL = """
SELECT cust_id, postal_code, created_date, inserted_at FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY cust_id
    ORDER BY inserted_at DESC, created_date DESC NULLS LAST, postal_code ASC NULLS LAST) AS rn
  FROM ship_to WHERE cust_id IS NOT NULL)
WHERE rn = 1
"""

ORDER_DETAILS_SNAPSHOT_BY_MONTH_SQL = """
SELECT date_trunc('month', created_date)::DATE AS month, COUNT(*) AS "rows"
FROM order_details GROUP BY 1
"""

FULL_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in SNAPSHOT_ORDER
)

DAILY_REPLAY_LOAD_SQL = """
WITH d AS (
  SELECT *, CAST(timezone('UTC', inserted_at) AS DATE) AS run_day FROM order_details
), per_day AS (
  SELECT run_day, MAX(created_date) AS day_max FROM d GROUP BY run_day
), marks AS (
  SELECT run_day,
         run_day = MIN(run_day) OVER () AS first_run,
         MAX(day_max) OVER (ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
         FIRST_VALUE(day_max) OVER (ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_max
  FROM per_day
)
SELECT d.run_day, d.order_id, d.item_id, d.item_quantity, d.detail_unit_price, d.created_date, d.inserted_at
FROM d JOIN marks m ON m.run_day = d.run_day
WHERE m.first_run OR (m.first_max IS NOT NULL AND d.created_date > m.mark)
"""
