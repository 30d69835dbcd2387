import uuid

from pyspark.sql import functions as F

from salesmart import streaming
from salesmart.plans import analytics, reports
from salesmart.streaming.jobs import ITEM_TOTALS, SALESPERSON_TOTALS, current_totals, with_commission, with_owner
from salesmart.tables import read_tables
from tests.conftest import data_dir
from datetime import date, datetime


def land(df, folder, pieces):
    """Write ``df`` into ``folder`` as ``pieces`` appends of several files each; returns the pieces."""
    parts = df.randomSplit([1.0] * pieces, seed=7)
    return parts


def append_files(df, folder, files=3):
    df.repartition(files).write.mode("append").parquet(folder)


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_survives_stop_and_restart(spark, scratch):
    lines = read_tables(spark, data_dir("odd")).order_details
    first, second = lines.randomSplit([1.0, 1.0], seed=3)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    append_files(first, landing)
    q = streaming.ingest_files(streaming.read_file_stream(spark, landing, lines.schema, 1), sink, ckpt)
    q.awaitTermination()
    append_files(second, landing)
    q = streaming.ingest_files(streaming.read_file_stream(spark, landing, lines.schema, 1), sink, ckpt)
    q.awaitTermination()
    assert same_bag(spark.read.schema(lines.schema).parquet(sink), lines)


def test_running_category_amount_equals_batch_report(spark, scratch):
    t = read_tables(spark, data_dir("odd"))
    landing, changes, ckpt = f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/ckpt"
    for part in t.order_details.randomSplit([1.0, 1.0], seed=5):
        append_files(part, landing)
        stream = streaming.read_file_stream(spark, landing, t.order_details.schema, 2)
        streaming.running_item_revenue(stream, changes, ckpt).awaitTermination()
    got = streaming.category_amounts(current_totals(spark, changes, "item_id", ITEM_TOTALS), t.catalog_items)
    expected = reports.category_amount(t, date(2025, 1, 15)).where(F.col("sum").isNotNull()).drop("current_date")
    assert same_bag(got, expected)


def test_running_commission_equals_batch_report(spark, scratch):
    t = read_tables(spark, data_dir("odd"))
    landing, changes, ckpt = f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/ckpt"
    table = f"owners_{uuid.uuid4().hex}"
    owners = streaming.store_order_owners(t.order_headers, t.customers, t.salesperson, table, 8)
    for part in t.order_details.randomSplit([1.0, 1.0], seed=9):
        append_files(part, landing)
        stream = streaming.read_file_stream(spark, landing, t.order_details.schema, 2)
        streaming.running_salesperson_commission(stream, owners, changes, ckpt, state_partitions=8).awaitTermination()
    got = with_commission(current_totals(spark, changes, "salesman_id", SALESPERSON_TOTALS))
    expected = (
        reports.salesperson_commission(t, date(2025, 1, 15))
        .where(F.col("total_order_amount").isNotNull())
        .drop("current_date")
    )
    assert same_bag(got, expected)


def test_stored_order_owners_are_not_shuffled_again(spark):
    t = read_tables(spark, data_dir("odd"))
    owners = streaming.store_order_owners(t.order_headers, t.customers, t.salesperson, f"owners_{uuid.uuid4().hex}", 8)
    plan = with_owner(t.order_details, owners.hint("merge"))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan
    executed = with_owner(t.order_details, owners.hint("merge"))._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning(order_id") == 1


def test_dedup_keeps_one_row_per_set_of_copies(spark, scratch):
    lines = read_tables(spark, data_dir("odd")).order_details
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    first, second = lines.randomSplit([1.0, 1.0], seed=11)
    for part in (first, second):
        append_files(part, landing)
        streaming.dedup_lines(streaming.read_file_stream(spark, landing, lines.schema, 1), sink, ckpt).awaitTermination()
    assert same_bag(spark.read.parquet(sink).select(*lines.columns), lines.distinct())


def test_dedup_reads_a_batch_once_when_nothing_is_stored(spark, scratch):
    # Made-up lines: copies in the same and in a later batch, with and without values.
    schema = "order_id long, item_id long, inserted_at timestamp"
    at = datetime(2001, 1, 1, 12)
    lines = spark.createDataFrame([(1, 1, at), (1, 1, at), (None, None, at), (None, None, at), (2, None, None), (2, None, None)], schema).coalesce(1)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    rows_read = []
    for _ in range(2):
        append_files(lines, landing)
        query = streaming.dedup_lines(streaming.read_file_stream(spark, landing, lines.schema), sink, ckpt)
        query.awaitTermination()
        rows_read += [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert rows_read[0] == 6
    assert same_bag(spark.read.parquet(sink).select(*lines.columns), lines.distinct())


def test_quarantine_splits_every_row_once(spark, scratch):
    ship_to = read_tables(spark, data_dir("odd")).ship_to
    landing = f"{scratch}/landing"
    append_files(ship_to, landing)
    streaming.quarantine_addresses(
        streaming.read_file_stream(spark, landing, ship_to.schema, 1), f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/ckpt"
    ).awaitTermination()
    clean = spark.read.parquet(f"{scratch}/clean").drop("batch_id")
    bad = spark.read.parquet(f"{scratch}/bad").drop("batch_id")
    assert same_bag(clean.unionByName(bad.drop("reason")), ship_to)
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing_customer", "missing_code", "bad_code"}
    assert bad.where((F.col("reason") == "bad_code") & (F.col("postal_code") == " 560001")).count() == ship_to.where(
        (F.col("postal_code") == " 560001") & F.col("cust_id").isNotNull()
    ).count()


def test_watermarked_daily_revenue_closes_days_in_one_batch(spark, scratch):
    t = read_tables(spark, data_dir("sf0.01"))
    landing = f"{scratch}/landing"
    t.order_details.coalesce(1).write.parquet(landing)
    q = streaming.watermarked_daily_revenue(
        streaming.read_file_stream(spark, landing, t.order_details.schema), f"{scratch}/daily", f"{scratch}/ckpt", "3 days"
    )
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/daily")
    newest = t.order_details.agg(F.max("created_date")).first()[0]
    expected = analytics.daily_revenue(t).where(F.date_add("day", 1) <= F.date_sub(F.lit(newest), 3))
    assert same_bag(got.select(*expected.columns), expected)


def test_watermark_drops_lines_behind_it_across_batches(spark, scratch):
    """Brute-force check: lines dated before the previous batches' watermark are dropped."""
    import time
    from datetime import timedelta
    from decimal import Decimal

    schema = "order_id bigint, item_id bigint, item_quantity int, detail_unit_price decimal(12,2), created_date date, inserted_at timestamp"
    start = date(2024, 3, 1)
    # Made-up batches of (day offset) values: the third batch holds lines that arrive late.
    batches = [[0, 1, 2, 2], [5, 6, 9], [1, 3, 7, 8], [12], [10, 4]]
    landing = f"{scratch}/landing"
    from datetime import datetime, timezone

    for i, days in enumerate(batches):
        rows = [(i, 1, 2, Decimal("1.50"), start + timedelta(days=d), datetime(2024, 6, 1, tzinfo=timezone.utc)) for d in days]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
    stream = streaming.read_file_stream(spark, landing, spark.createDataFrame([], schema).schema, 1)
    streaming.watermarked_daily_revenue(stream, f"{scratch}/daily", f"{scratch}/ckpt", "2 days").awaitTermination()
    got = {r["day"]: r["lines"] for r in spark.read.parquet(f"{scratch}/daily").collect()}

    # Spark's rules: batch n drops lines dated before the watermark of batch n-1; the watermark of
    # batch n is the newest date of batches before n minus the allowance; a day is written once the
    # watermark reaches its end.
    watermarks, newest, kept = [None], None, {}
    for days in batches:
        late_before = watermarks[-2] if len(watermarks) > 1 else None
        for d in days:
            if late_before is None or d >= late_before:
                kept[d] = kept.get(d, 0) + 1
        newest = max(days) if newest is None else max(newest, max(days))
        watermarks.append(newest - 2)
    final = watermarks[-1]
    expected = {start + timedelta(days=d): n for d, n in kept.items() if d + 1 <= final}
    assert got == expected


def test_state_partitions_apply_to_the_new_checkpoint_only(spark, scratch):
    import glob
    import json

    t = read_tables(spark, data_dir("odd"))
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    append_files(t.order_details, landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = streaming.read_file_stream(spark, landing, t.order_details.schema)
    streaming.running_item_revenue(stream, f"{scratch}/changes", ckpt, state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    (first_offsets,) = [p for p in glob.glob(f"{ckpt}/offsets/*") if p.endswith("/0")]
    metadata = json.loads(open(first_offsets).read().splitlines()[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"
