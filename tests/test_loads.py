import uuid
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from salesmart.operators.marks import high_water_mark
from salesmart.plans import loads, upsert
from salesmart.sources import CatalogTable, ParquetFolder
from salesmart.tables import read_tables
from tests.conftest import data_dir
from tests.oracle import assert_same_bag, duck

SNAPSHOT_TIME = datetime(2024, 7, 1, tzinfo=timezone.utc)
PARAMS = {"snapshot_time": "2024-07-01 00:00:00+00", "run_date": "2025-01-15"}
SCHEMA = "id bigint, created_date date, inserted_at timestamp"
T0 = datetime(2001, 6, 1, tzinfo=timezone.utc)


def catalog_schema(spark, folder):
    name = "t_" + uuid.uuid4().hex[:10]
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{folder}/warehouse'")
    return name


def small_source(spark):
    rows = [
        (1, date(2001, 6, 1), T0),
        (2, date(2001, 6, 2), T0),
        (3, date(2001, 6, 2), T0 + timedelta(days=5)),
        (4, date(2001, 6, 3), T0 + timedelta(days=5)),
        (5, date(2001, 5, 30), T0 + timedelta(days=5)),
        (6, None, T0 + timedelta(days=5)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r["id"] for r in df.collect())


def sinks(spark, scratch):
    schema = catalog_schema(spark, scratch)
    return [ParquetFolder(f"{scratch}/delta"), CatalogTable(f"{schema}.delta")]


def test_first_run_then_rerun_appends_nothing(spark, scratch):
    source = small_source(spark)
    snapshot = source.where(F.col("id") <= 2)
    targets = sinks(spark, scratch)
    first = loads.incremental_load(source, snapshot, targets)
    assert ids(first.delta) == [4] and first.mark == date(2001, 6, 2)
    second = loads.incremental_load(source, snapshot, targets)
    assert second.rows_appended == 0
    for sink in targets:
        assert ids(sink.read(spark)) == [4]


def test_empty_snapshot_loads_everything(spark, scratch):
    source = small_source(spark)
    result = loads.incremental_load(source, source.where(F.lit(False)), sinks(spark, scratch))
    assert ids(result.delta) == [1, 2, 3, 4, 5, 6]


def test_restart_after_stop_between_sinks(spark, scratch):
    source = small_source(spark)
    snapshot = source.where(F.col("id") <= 2)
    parquet, table = sinks(spark, scratch)
    loads.incremental_load(source, snapshot, [parquet])  # stopped before the database table
    loads.incremental_load(source, snapshot, [parquet, table])
    loads.incremental_load(source, snapshot, [parquet, table])
    assert ids(parquet.read(spark)) == [4]
    assert ids(table.read(spark)) == [4]


def test_full_snapshot_refuses_existing_folder(spark, scratch):
    source = small_source(spark)
    out = loads.full_snapshot(spark, {"customers": source}, f"{scratch}/snap")
    assert out.collect()[0]["row_count"] == 6
    with pytest.raises(Exception):
        loads.full_snapshot(spark, {"customers": source}, f"{scratch}/snap")


def test_full_snapshot_round_trip_keeps_every_row(spark, scratch):
    t = read_tables(spark, data_dir("odd"))
    loads.full_snapshot(spark, t.as_dict(), f"{scratch}/snap")
    for name, df in t.as_dict().items():
        back = spark.read.parquet(f"{scratch}/snap/{name}")
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_catch_up_resumes_after_stop(spark, scratch):
    lines = read_tables(spark, data_dir("sf0.01")).order_details
    start = high_water_mark(loads.snapshot_of(lines, SNAPSHOT_TIME))
    full = loads.catch_up_in_windows(lines, start, f"{scratch}/one_go")
    stopped_source = lines.where(F.col("created_date") <= F.lit(start + timedelta(days=60)))
    loads.catch_up_in_windows(stopped_source, start, f"{scratch}/resumed")
    resumed = loads.catch_up_in_windows(lines, start, f"{scratch}/resumed")
    assert full.exceptAll(resumed).count() == 0 and resumed.exceptAll(full).count() == 0
    assert sorted(r[0] for r in full.select("batch").distinct().collect())[:2] == [1, 2]


def replay_brute_force(rows):
    """Day-by-day simulation of a nightly load: rows are (inserted_day, created_date, payload)."""
    days = sorted({r[0] for r in rows})
    sink, mark = [], None
    for i, day in enumerate(days):
        seen_today = [r for r in rows if r[0] == day]
        if i == 0:
            taken = seen_today
        else:
            taken = [r for r in seen_today if mark is not None and r[1] is not None and r[1] > mark]
        sink += [(day, r) for r in taken]
        dates = [r[1] for _, r in sink if r[1] is not None]
        mark = max(dates) if dates else None
    return sink


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_replay_matches_day_by_day_runs(spark, scale):
    lines = read_tables(spark, data_dir(scale)).order_details
    got = loads.daily_replay(lines)
    pdf = lines.select("created_date", "inserted_at", F.monotonically_increasing_id().alias("rid")).collect()
    rows = [(r["inserted_at"].astimezone(timezone.utc).date(), r["created_date"], r["rid"]) for r in pdf]
    expected = replay_brute_force(rows)
    assert got.count() == len(expected)
    by_day = {}
    for day, _ in expected:
        by_day[day] = by_day.get(day, 0) + 1
    got_by_day = {r["run_day"]: r["count"] for r in got.groupBy("run_day").count().collect()}
    assert got_by_day == by_day


def test_upsert_does_not_depend_on_batch_split(spark, scratch):
    ship_to = read_tables(spark, data_dir("odd")).ship_to
    results = []
    for i, cut in enumerate([SNAPSHOT_TIME, datetime(2022, 1, 1, tzinfo=timezone.utc)]):
        table = upsert.KeyedTable(f"{scratch}/latest{i}", "cust_id", upsert.latest_address_rank)
        table.merge(loads.snapshot_of(ship_to, cut))
        table.merge(ship_to.where(F.col("inserted_at") >= F.lit(cut)))
        results.append(table.read(spark, ship_to.schema))
    assert results[0].exceptAll(results[1]).count() == 0 and results[1].exceptAll(results[0]).count() == 0


def test_snapshot_by_month_round_trip(spark, scratch):
    lines = read_tables(spark, data_dir("odd")).order_details
    counts = loads.snapshot_by_month(lines, f"{scratch}/by_month")
    assert_same_bag(counts, duck(data_dir("odd")), loads.ORDER_DETAILS_SNAPSHOT_BY_MONTH_SQL)
    assert counts.agg(F.sum("rows")).first()[0] == lines.count()
    back = spark.read.parquet(f"{scratch}/by_month").drop("month")
    assert back.exceptAll(lines.select(*back.columns)).count() == 0


CASES = {
    "order_details_after_orders_mark": (
        lambda t: loads.rows_after_other_mark(t.order_details, loads.snapshot_of(t.order_headers, SNAPSHOT_TIME)),
        loads.ORDER_DETAILS_AFTER_ORDERS_MARK_SQL,
    ),
    "snapshot_union_delta": (
        lambda t: loads.current_view(t.order_details, loads.snapshot_of(t.order_details, SNAPSHOT_TIME)),
        loads.SNAPSHOT_UNION_DELTA_SQL,
    ),
    "late_order_lines": (lambda t: loads.late_rows(t.order_details, SNAPSHOT_TIME), loads.LATE_ORDER_LINES_SQL),
    "load_audit": (lambda t: loads.load_audit(t.as_dict(), SNAPSHOT_TIME), loads.LOAD_AUDIT_SQL),
    "daily_replay_load": (lambda t: loads.daily_replay(t.order_details), loads.DAILY_REPLAY_LOAD_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_load_views_match_sql(spark, scale, name):
    folder = data_dir(scale)
    build, sql = CASES[name]
    assert_same_bag(build(read_tables(spark, folder)), duck(folder), sql.format(**PARAMS))


@pytest.mark.parametrize("table", ["customers", "catalog_items", "order_details", "order_headers", "salesperson", "ship_to"])
def test_incremental_load_matches_sql(spark, scratch, table):
    folder = data_dir("odd")
    source = read_tables(spark, folder).as_dict()[table]
    result = loads.incremental_load(source, loads.snapshot_of(source, SNAPSHOT_TIME), sinks(spark, scratch))
    sql = loads.INCREMENTAL_LOAD_SQL.format(table=table, **PARAMS).replace("{table}", table)
    assert_same_bag(result.delta, duck(folder), sql)


def test_catch_up_matches_sql(spark, scratch):
    folder = data_dir("sf0.01")
    lines = read_tables(spark, folder).order_details
    start = high_water_mark(loads.snapshot_of(lines, SNAPSHOT_TIME))
    got = loads.catch_up_in_windows(lines, start, f"{scratch}/catch")
    assert_same_bag(got, duck(folder), loads.CATCH_UP_LOAD_BATCHES_SQL.format(**PARAMS))


def test_upsert_matches_sql(spark, scratch):
    folder = data_dir("odd")
    ship_to = read_tables(spark, folder).ship_to
    table = upsert.KeyedTable(f"{scratch}/latest", "cust_id", upsert.latest_address_rank)
    table.merge(loads.snapshot_of(ship_to, SNAPSHOT_TIME))
    table.merge(ship_to.where(F.col("inserted_at") >= F.lit(SNAPSHOT_TIME)))
    assert_same_bag(table.read(spark, ship_to.schema), duck(folder), loads.SHIP_TO_LATEST_UPSERT_SQL)


def test_load_run_stops_on_missing_column(spark, scratch):
    from salesmart.plans.quality import MissingColumns

    t = read_tables(spark, data_dir("sf0.001"))
    sources = t.as_dict()
    sources["ship_to"] = sources["ship_to"].drop("postal_code")
    snapshots = {n: loads.snapshot_of(df, SNAPSHOT_TIME) for n, df in sources.items()}
    with pytest.raises(MissingColumns):
        loads.run_incremental_loads(sources, snapshots, scratch, lambda name: ParquetFolder(f"{scratch}/db/{name}"))
    assert ParquetFolder(f"{scratch}/customers_filtered").read(spark) is None


def test_timestamp_cursor_load(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = [(i, T0 + timedelta(hours=i)) for i in range(6)] + [(9, None)]
        source = spark.createDataFrame(rows, "id bigint, changed_at timestamp")
        snapshot = source.where(F.col("id") <= 2)
        sink = ParquetFolder(f"{scratch}/ts")
        first = loads.incremental_load(source, snapshot, [sink], cursor="changed_at")
        assert ids(first.delta) == [3, 4, 5]
        assert loads.incremental_load(source, snapshot, [sink], cursor="changed_at").rows_appended == 0
        more = source.unionByName(spark.createDataFrame([(6, T0 + timedelta(hours=6, microseconds=1))], source.schema))
        assert ids(loads.incremental_load(more, snapshot, [sink], cursor="changed_at").delta) == [6]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_each_load_uses_its_own_table_and_mark(spark, scratch):
    lines_schema = "order_id bigint, item_id bigint, item_quantity int, detail_unit_price decimal(12,2), created_date date, inserted_at timestamp"
    orders_schema = "order_id bigint, cust_id bigint, created_date date, inserted_at timestamp"
    lines = spark.createDataFrame(
        [(1, 10, 1, None, date(2001, 6, 2), T0), (2, 10, 1, None, date(2001, 6, 3), T0 + timedelta(days=3))], lines_schema
    )
    orders = spark.createDataFrame(
        [(1, 5, date(2001, 6, 4), T0), (3, 5, date(2001, 6, 5), T0 + timedelta(days=5))], orders_schema
    )
    line_snapshot = lines.where(F.col("order_id") == 1)
    order_snapshot = orders.where(F.col("order_id") == 1)
    # Lines: own mark June 2, so the June 3 line is loaded although the orders mark is June 4.
    got = loads.incremental_load(lines, line_snapshot, [ParquetFolder(f"{scratch}/lines")]).delta
    assert [r["order_id"] for r in got.collect()] == [2]
    assert loads.rows_after_other_mark(lines, order_snapshot).count() == 0
    # Orders: the orders table itself is loaded, so the new order 3 arrives.
    got = loads.incremental_load(orders, order_snapshot, [ParquetFolder(f"{scratch}/orders")]).delta
    assert [r["order_id"] for r in got.collect()] == [3]
