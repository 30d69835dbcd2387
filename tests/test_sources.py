import glob
import os
import uuid
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from salesmart.plans import publishing, reports
from salesmart.sources import CatalogTable, JdbcTable, ParquetFolder, publish
from salesmart.sources.jdbc import is_missing_table
from salesmart.tables import read_tables
from tests.conftest import data_dir

RUN = date(2025, 1, 15)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def catalog(spark, folder):
    name = "t_" + uuid.uuid4().hex[:10]
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{folder}/warehouse'")
    return lambda table: CatalogTable(f"{name}.{table}")


def test_parquet_folder_modes(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k bigint, v string")
    folder = ParquetFolder(f"{scratch}/p")
    assert folder.read(spark) is None
    folder.create(df)
    with pytest.raises(Exception):
        folder.create(df)
    folder.append(df)
    assert folder.read(spark).count() == 6
    folder.overwrite(df.limit(1))
    assert folder.read(spark).count() == 1


def test_replace_partition_keeps_other_dates_and_empty_replaces(spark, scratch):
    schema = "k bigint, current_date date"
    folder = ParquetFolder(f"{scratch}/hist", partition_by="current_date")
    d1, d2 = date(2025, 1, 14), date(2025, 1, 15)
    folder.replace_partition(spark.createDataFrame([(1, d1), (2, d1)], schema), d1.isoformat())
    folder.replace_partition(spark.createDataFrame([(3, d2)], schema), d2.isoformat())
    folder.replace_partition(spark.createDataFrame([(4, d2)], schema), d2.isoformat())
    assert bag(folder.read(spark, None).select("k", "current_date")) == [(1, d1), (2, d1), (4, d2)]
    folder.replace_partition(spark.createDataFrame([], schema), d2.isoformat())
    back = spark.read.schema(schema).parquet(folder.path)
    assert bag(back) == [(1, d1), (2, d1)]


def test_publish_sends_the_same_rows_to_every_sink(spark, scratch):
    df = spark.range(50).select(F.col("id"), (F.rand(seed=3) * 100).alias("x"))
    table = catalog(spark, scratch)("published")
    folder = ParquetFolder(f"{scratch}/published")
    fixed = publish(df, [folder, table])
    assert bag(folder.read(spark)) == bag(table.read(spark)) == bag(fixed)


def test_run_reports_publishes_every_report(spark, scratch):
    tables = read_tables(spark, data_dir("sf0.01"))
    database = catalog(spark, scratch)
    summary = {r["report"]: r for r in publishing.run_reports(spark, tables, RUN, f"{scratch}/reports", database).collect()}
    assert set(summary) == {spec.name for spec in reports.REPORTS}
    for spec in reports.REPORTS:
        report = spec.build(tables, RUN)
        expected = bag(report)
        assert bag(database(spec.table).read(spark)) == expected
        folder = f"{scratch}/reports/{spec.table}"
        assert bag(spark.read.schema(report.schema).parquet(folder).select(*report.columns)) == expected
        files = glob.glob(os.path.join(folder, "current_date=2025-01-15", "*.parquet"))
        if spec.single_file:
            assert len(files) == 1
        assert summary[spec.name]["rows"] == len(expected)
    # A later run replaces the folder: the earlier date is gone.
    publishing.run_reports(spark, tables, RUN + timedelta(days=1), f"{scratch}/reports", database, reports.REPORTS[:1])
    dates = {r[0] for r in spark.read.parquet(f"{scratch}/reports/{reports.REPORTS[0].table}").select("current_date").distinct().collect()}
    assert dates == {RUN + timedelta(days=1)}


def test_single_file_report_keeps_its_order(spark, scratch):
    tables = read_tables(spark, data_dir("sf0.01"))
    spec = reports.REPORTS_BY_NAME["item_quantity"]
    publishing.publish_report(spec.build(tables, RUN), spec, f"{scratch}/r", catalog(spark, scratch))
    (path,) = glob.glob(f"{scratch}/r/{spec.table}/current_date=2025-01-15/*.parquet")
    import pyarrow.parquet as pq

    sums = pq.read_table(path).column("sum").to_pylist()
    present = [s for s in sums if s is not None]
    assert present == sorted(present, reverse=True) and sums[: len(present)] == present


def test_history_replaces_only_the_run_date(spark, scratch):
    tables = read_tables(spark, data_dir("sf0.01"))
    spec = reports.REPORTS_BY_NAME["salesperson_commission"]
    days = [RUN - timedelta(days=1), RUN, RUN]
    target = publishing.run_history(tables, spec, days, f"{scratch}/h")
    schema = "salesman_id bigint, total_order_amount decimal(18,2), commission decimal(18,2), current_date date"
    back = spark.read.schema(schema).parquet(target.path)
    expected = spec.build(tables, days[0]).unionByName(spec.build(tables, RUN))
    assert bag(back) == bag(expected)


def test_jdbc_partitioned_read_options():
    # Made-up connection settings for the test; nothing connects to them.
    table = JdbcTable(
        "jdbc:postgresql://db.example/sales",
        "order_details",
        {"user": "reader", "driver": "org.postgresql.Driver"},
        partition_column="order_id",
        num_partitions=64,
        lower_bound=1,
        upper_bound=1_000_000,
    )
    opts = table.read_options()
    assert opts["partitionColumn"] == "order_id" and opts["numPartitions"] == "64"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "1000000"
    assert opts["dbtable"] == "order_details" and opts["user"] == "reader"
    assert "partitionColumn" not in JdbcTable("jdbc:x", "t").read_options()


def test_jdbc_tables_read_nothing_until_used(spark):
    from salesmart.sources import jdbc_tables

    # Made-up connection settings for the test; no table is read, so nothing connects.
    tables = jdbc_tables(
        spark,
        "jdbc:postgresql://db.example/sales",
        {"user": "reader"},
        names={"order_headers": "orders", "catalog_items": "items"},
        partition_columns={"order_details": "order_id"},
        num_partitions=16,
    )
    assert tables.shared == {}
    assert object.__getattribute__(tables, "_frames") == {}


class DatabaseError:
    """A stand-in for a driver's exception, wrapped once."""

    def __init__(self, state, code=0, name="java.sql.SQLException", cause=None):
        self.state, self.code, self.name, self.cause = state, code, name, cause

    def getClass(self):
        return self

    def getName(self):
        return self.name

    def getSQLState(self):
        return self.state

    def getErrorCode(self):
        return self.code

    def getCause(self):
        return self.cause


@pytest.mark.parametrize(
    "state,code,missing",
    [("42P01", 0, True), ("42S02", 1146, True), ("42000", 942, True), ("42703", 0, False), ("28000", 0, False), ("42000", 904, False)],
)
def test_only_a_missing_table_reads_as_an_empty_sink(state, code, missing):
    """A missing column or role must stop the load, whatever the message says."""
    error = Exception("column or role does not exist")
    error.java_exception = DatabaseError("", name="org.apache.spark.SparkException", cause=DatabaseError(state, code))
    assert is_missing_table(error) is missing
    assert not is_missing_table(Exception("table does not exist"))


class Database:
    """A stand-in for a database connection that records what it is told, and may refuse one kind of statement."""

    def __init__(self, refuses=None):
        self.refuses, self.log = refuses, []

    def __getattr__(self, call):
        return lambda *args: self.log.append(call)

    def createStatement(self):
        return self

    def executeUpdate(self, statement):
        self.log.append(" ".join(statement.split()[:3]))
        if self.refuses and self.refuses in statement:
            raise ConnectionError("made-up failure")


@pytest.mark.parametrize("refuses", [None, "INSERT"])
def test_jdbc_append_moves_all_rows_in_one_transaction(spark, monkeypatch, refuses):
    # Made-up connection settings and a stand-in connection; nothing connects.
    database, written = Database(refuses), []
    monkeypatch.setattr(JdbcTable, "_connection", lambda self, spark: database)
    monkeypatch.setattr(JdbcTable, "_write", lambda self, df, table, mode: written.append((table, mode, df.count(), df.rdd.getNumPartitions())))
    table = JdbcTable("jdbc:postgresql://db.example/sales", "orders_filtered")
    rows = spark.range(100).repartition(6)
    if refuses:
        with pytest.raises(ConnectionError):
            table.append(rows)
    else:
        table.append(rows)
    (target, _, none, _), (staging, mode, n, parts) = written
    assert (target, none) == ("orders_filtered", 0) and staging.startswith("orders_filtered_load_")
    assert (mode, n, parts) == ("errorifexists", 100, 6)  # the tasks write in parallel
    moved = ["setAutoCommit", "INSERT INTO orders_filtered", "rollback" if refuses else "commit", "close"]
    assert database.log == [*moved, "setAutoCommit", "DROP TABLE IF", "commit", "close"]


def test_jdbc_append_drops_the_staging_table_when_its_write_fails(spark, monkeypatch):
    # A stand-in write that fails after the target table was checked; nothing connects.
    database = Database()

    def write(self, df, table, mode):
        if "_load_" in table:
            raise ConnectionError("made-up failure")

    monkeypatch.setattr(JdbcTable, "_connection", lambda self, spark: database)
    monkeypatch.setattr(JdbcTable, "_write", write)
    with pytest.raises(ConnectionError):
        JdbcTable("jdbc:postgresql://db.example/sales", "t").append(spark.range(3))
    assert "INSERT INTO t" not in database.log and "DROP TABLE IF" in database.log


def test_a_database_url_is_a_source_of_any_job(spark, monkeypatch):
    from salesmart.plans import jobs
    from salesmart.sources.settings import source_tables

    # Made-up settings; reads are answered from Parquet files instead of a database.
    local, asked = read_tables(spark, data_dir("odd")), {}
    stored = {"orders": "order_headers", "sales.lines": "order_details"}

    def read(self, spark, schema=None):
        asked[self.table] = self
        return getattr(local, stored.get(self.table, self.table))

    monkeypatch.setattr(JdbcTable, "read", read)
    settings = {"option.user": "reader", "table.order_headers": "orders", "table.order_details": "sales.lines", "partition_column.order_details": "order_id", "partitions": "8"}
    for name, value in settings.items():
        spark.conf.set(f"spark.salesmart.jdbc.{name}", value)
    try:
        url = "jdbc:postgresql://db.example/sales"
        assert bag(jobs.customer_order_total_report(spark, url)) == bag(jobs.customer_order_total_report(spark, data_dir("odd")))
        source_tables(spark, url).order_details
        assert {"orders", "sales.lines", "customers"} <= set(asked)
        lines, orders = asked["sales.lines"], asked["orders"]
        assert (lines.url, lines.properties, lines.partition_column, lines.num_partitions) == (url, {"user": "reader"}, "order_id", 8)
        assert (orders.partition_column, orders.num_partitions) == (None, 1)
    finally:
        for name in settings:
            spark.conf.unset(f"spark.salesmart.jdbc.{name}")
