"""Streaming queries.

Running totals are kept by Spark's stateful aggregation, keyed by item or
salesperson, so the state is as large as the number of keys, not of lines.
In update mode each micro-batch emits only the keys it changed; those rows
are appended with their batch id, and the current totals are the newest row
per key (:func:`current_totals`).  Items are mapped to categories, and totals
to commissions, when the totals are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import as_amount, commission, line_revenue
from salesmart.functions.dates import utc_day
from salesmart.functions.postal import is_six_ascii_digits
from salesmart.operators import latest_per_key, split_hot_key_join
from salesmart.sources import ParquetFolder


def read_file_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes the number of state partitions of a new checkpoint.

    A stream takes a copy of the session settings when it starts and keeps
    its state partition count for the life of its checkpoint, so the
    setting is applied only around ``start()``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if state_partitions is None:
        return writer.start()
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def ingest_files(
    stream: DataFrame, sink_folder: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Append every row of ``stream`` to a Parquet folder exactly once."""
    writer = stream.writeStream.format("parquet").option("path", sink_folder).outputMode("append")
    return _start(writer, checkpoint, available_now, state_partitions)


def _append_changes(sink_folder: str) -> Callable[[DataFrame, int], None]:
    sink = ParquetFolder(sink_folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.append(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))

    return write


def current_totals(spark: SparkSession, changes_folder: str, key: str, schema: T.StructType) -> DataFrame | None:
    """The newest emitted row per key from a folder of per-batch changes."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    changes = ParquetFolder(changes_folder).read(spark, full)
    if changes is None:
        return None
    return latest_per_key(changes, key, [-F.col("batch_id")], keep_null_key=True).drop("batch_id")


def running_item_revenue(
    lines: DataFrame, changes_folder: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep money charged per item up to date as order lines stream in.

    Lines count when their item, quantity and price are present.
    """
    qualifying = lines.where(
        F.col("item_id").isNotNull() & F.col("item_quantity").isNotNull() & F.col("detail_unit_price").isNotNull()
    )
    totals = qualifying.groupBy("item_id").agg(as_amount(F.sum(line_revenue())).alias("revenue"))
    writer = totals.writeStream.outputMode("update").foreachBatch(_append_changes(changes_folder))
    return _start(writer, checkpoint, available_now, state_partitions)


ITEM_TOTALS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("revenue", T.DecimalType(18, 2))])


def category_amounts(item_totals: DataFrame, items: DataFrame) -> DataFrame:
    """Money charged per category, from current item totals and the catalogue as it is now."""
    known = item_totals.join(items.select("item_id", "category"), "item_id")
    return known.groupBy("category").agg(as_amount(F.sum("revenue")).alias("sum"))


def store_order_owners(order_headers: DataFrame, customers: DataFrame, salesperson: DataFrame, table: str, buckets: int) -> DataFrame:
    """Store which known salesperson each order belongs to, bucketed by order, and return the table.

    A stream that joins it with as many shuffle partitions as ``buckets``
    moves only its new lines; the stored orders stay where they are.
    """
    accounts = split_hot_key_join(customers.select("cust_id", "salesman_id"), salesperson, "salesman_id", "left_semi")
    owners = split_hot_key_join(order_headers.select("order_id", "cust_id"), accounts, "cust_id").select("order_id", "salesman_id")
    rows = owners.where(F.col("order_id").isNotNull()).repartition(buckets, "order_id")
    rows.write.bucketBy(buckets, "order_id").sortBy("order_id").format("parquet").mode("overwrite").saveAsTable(table)
    return order_headers.sparkSession.table(table)


def with_owner(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Revenue and salesperson of each priced line of a known salesperson's order."""
    qualifying = lines.where(
        F.col("order_id").isNotNull() & F.col("item_quantity").isNotNull() & F.col("detail_unit_price").isNotNull()
    )
    return qualifying.select("order_id", line_revenue().alias("revenue")).join(owners, "order_id")


def running_salesperson_commission(
    lines: DataFrame,
    owners: DataFrame,
    changes_folder: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep revenue per salesperson up to date as order lines stream in.

    ``owners`` is the table that :func:`store_order_owners` has stored, with
    ``state_partitions`` buckets.
    """
    totals = with_owner(lines, owners).groupBy("salesman_id").agg(as_amount(F.sum("revenue")).alias("total_order_amount"))
    writer = totals.writeStream.outputMode("update").foreachBatch(_append_changes(changes_folder))
    return _start(writer, checkpoint, available_now, state_partitions)


SALESPERSON_TOTALS = T.StructType(
    [T.StructField("salesman_id", T.LongType()), T.StructField("total_order_amount", T.DecimalType(18, 2))]
)


def with_commission(totals: DataFrame) -> DataFrame:
    """Add the commission, rounded once from the running total."""
    return totals.withColumn("commission", commission("total_order_amount"))


def dedup_lines(stream: DataFrame, sink_folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream lines to a Parquet folder, dropping rows identical to one already seen.

    Copies share their ``inserted_at``.  The folder is partitioned by its month
    (``inserted_month``), and a micro-batch is compared with the stored months
    and insert times that it touches, so nothing is kept in a state store.  A
    batch that is run again after a failure finds its own rows stored and adds
    only what is missing.
    """
    columns = stream.columns
    stored_schema = T.StructType([*stream.schema.fields, T.StructField("inserted_month", T.StringType())])
    sink = ParquetFolder(sink_folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(F.date_format(utc_day("inserted_at"), "yyyy-MM"), F.lit("none"))
        rows = batch.distinct().withColumn("inserted_month", month)
        stored = sink.read(batch.sparkSession, stored_schema)
        if stored is not None:  # else there is nothing to compare with, and the batch is read only once
            times = F.unix_micros("inserted_at")
            first, last, earliest, latest = batch.agg(F.min(month), F.max(month), F.min(times), F.max(times)).first()
            inserted = F.col("inserted_at")
            same_time = inserted.isNull() if earliest is None else inserted.isNull() | inserted.between(F.timestamp_micros(F.lit(earliest)), F.timestamp_micros(F.lit(latest)))
            seen = stored.where(F.col("inserted_month").between(first, last) & same_time).select(*[F.col(c).alias(f"seen_{c}") for c in columns])
            rows = rows.join(seen, [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in columns], "left_anti")
        # Each month goes to few tasks, and so to few files.
        rows.hint("rebalance", "inserted_month").write.partitionBy("inserted_month").mode("append").parquet(sink_folder)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def address_reason() -> F.Column:
    """Why an address row is rejected; NULL for a good row."""
    return (
        F.when(F.col("cust_id").isNull(), F.lit("missing_customer"))
        .when(F.col("postal_code").isNull(), F.lit("missing_code"))
        .when(~is_six_ascii_digits("postal_code"), F.lit("bad_code"))
    )


def quarantine_addresses(
    stream: DataFrame, clean_folder: str, quarantine_folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Send good address rows to a clean folder and bad ones, with a reason, to a quarantine.

    The input is read once for both.  Each micro-batch has its own partition
    ``batch_id`` in either folder, which a run after a failure writes anew.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", address_reason()).persist()
        good = checked.where(F.col("reason").isNull()).drop("reason")
        bad = checked.where(F.col("reason").isNotNull())
        for rows, folder in ((good, clean_folder), (bad, quarantine_folder)):
            ParquetFolder(folder, partition_by="batch_id").replace_partition(rows, batch_id)
        checked.unpersist()

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def watermarked_daily_revenue(
    stream: DataFrame,
    sink_folder: str,
    checkpoint: str,
    lateness: str = "3 days",
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Daily lines, units and revenue by line date, closing each day after ``lateness``.

    The watermark is the greatest line date seen in earlier micro-batches
    minus the lateness allowance.  A day is written once the watermark
    passes its end, and its state is then dropped.  A micro-batch drops the
    lines dated before the previous micro-batch's watermark, so a day is
    never counted again after it was written.
    """
    daily = (
        stream.where(F.col("created_date").isNotNull())
        .withColumn("event_time", F.timestamp_seconds(F.unix_date("created_date").cast("long") * 86400))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("item_quantity").cast("bigint").alias("units"),
            as_amount(F.sum(line_revenue())).alias("revenue"),
        )
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("day"),
            "lines",
            "units",
            "revenue",
        )
    )
    return ingest_files(daily, sink_folder, checkpoint, available_now, state_partitions)
