"""A warehouse over several runs, on small rows made up for the test and on the odd tables."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from salesmart.plans import loads, reports
from salesmart.plans import warehouse as plans
from salesmart.plans.warehouse import Warehouse, missing_rows
from salesmart.sources import ParquetFolder
from salesmart.tables import read_tables
from tests.conftest import data_dir

T0 = datetime(2001, 6, 1, tzinfo=timezone.utc)
RUN = date(2025, 1, 15)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def warehouse(folder):
    return Warehouse(folder, lambda name: ParquetFolder(f"{folder}/database/{name}"))


def summary(df):
    return {r["table_name"]: (r["mark"], r["rows_appended"], r["rows_stored"]) for r in df.collect()}


def test_missing_rows_is_a_bag_difference(spark):
    schema = "k int, v string, created_date date"
    d1, d2 = date(2001, 1, 1), date(2001, 1, 2)
    source = spark.createDataFrame([(1, "a", d1), (1, "a", d1), (1, "a", d1), (2, None, None), (2, None, None), (3, "c", d2), (4, "d", d2)], schema)
    stored = spark.createDataFrame([(1, "a", d1), (2, None, None), (3, "c", d2), (4, "d", d2)], schema)
    assert bag(missing_rows(source, stored)) == bag(spark.createDataFrame([(1, "a", d1), (1, "a", d1), (2, None, None)], schema))
    assert missing_rows(source, source).count() == 0
    assert missing_rows(source, source.limit(0)).count() == 7
    # One row was exchanged for another on the same day: the number of rows alone would not show it.
    other = stored.where("k < 4").unionByName(spark.createDataFrame([(5, "e", d2)], schema))
    assert ("d" in {r["v"] for r in missing_rows(stored, other).collect()})


def test_runs_start_from_what_is_stored(spark, scratch):
    t = read_tables(spark, data_dir("odd"))
    sources = t.as_dict()
    early = {n: loads.snapshot_of(df, datetime(2023, 1, 1, tzinfo=timezone.utc)) for n, df in sources.items()}
    stored = summary(warehouse(scratch).take_snapshot(early))
    assert all(stored[n] == (None, df.count(), df.count()) for n, df in early.items())

    loaded = summary(warehouse(scratch).load(sources))
    for name, df in sources.items():
        mark = early[name].agg(F.max("created_date")).first()[0]
        new = df.where(F.col("created_date") > F.lit(mark)).count()
        assert loaded[name] == (mark, new, early[name].count() + new)
    assert all(r[1] == 0 for r in summary(warehouse(scratch).load(sources)).values())

    repaired = summary(warehouse(scratch).repair(sources))
    held = warehouse(scratch).tables(spark).as_dict()
    for name, df in sources.items():
        assert repaired[name][1:] == (df.count() - loaded[name][2], df.count())
        assert bag(held[name].select(*df.columns)) == bag(df)
    assert all(r[1] == 0 for r in summary(warehouse(scratch).repair(sources)).values())
    # The database holds the same deltas as the folders.
    for spec in loads.LOADS:
        folder, database = (ParquetFolder(f"{scratch}/{part}{spec.sink}").read(spark) for part in ("", "database/"))
        assert bag(folder) == bag(database.select(*folder.columns))


def test_load_counts_stored_rows_without_reading_them_all_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(Warehouse, "stored", None)
    day = date(2001, 1, 1)
    source = spark.createDataFrame([(1, "a", 1, None), (1, "a", 1, None), (2, "b", 1, day)], "cust_id long, cust_name string, salesman_id long, created_date date")
    assert summary(warehouse(scratch).load({"customers": source})) == {"customers": (None, 3, 3)}
    other = f"{scratch}/other"
    warehouse(other).take_snapshot({"customers": source.where("created_date IS NULL")})
    assert summary(warehouse(other).load({"customers": source})) == {"customers": (None, 1, 3)}


def test_repair_compares_the_source_once_unless_folder_and_database_differ(spark, scratch, monkeypatch):
    compared = []
    monkeypatch.setattr(plans, "missing_rows", lambda *args: compared.append(args) or missing_rows(*args))
    schema = "cust_id long, cust_name string, salesman_id long, created_date date"
    day = date(2001, 1, 1)
    # Made-up customers: a repeated row, rows without a date or a name, and a late row.
    source = spark.createDataFrame([(1, "a", 1, day), (2, None, None, None), (2, None, None, None), (3, "c", 1, day), (4, "d", 1, RUN)], schema)
    warehouse(scratch).take_snapshot({"customers": source.where("cust_id = 1")})
    warehouse(scratch).load({"customers": source})
    assert summary(warehouse(scratch).repair({"customers": source})) == {"customers": (None, 3, 5)}
    assert len(compared) == 1

    more = source.unionByName(spark.createDataFrame([(5, None, 2, None), (5, None, 2, None)], schema))
    ParquetFolder(f"{scratch}/customers_filtered").append(more.where("cust_id = 5").limit(1))  # the database lacks this row
    assert summary(warehouse(scratch).repair({"customers": more}))["customers"][2] == 7
    assert len(compared) == 3
    for part in ("", "database/"):
        held = ParquetFolder(f"{scratch}/{part}customers_filtered").read(spark, more.schema)
        assert bag(held) == bag(more.where("cust_id > 1"))


def test_reports_read_the_stored_tables_alone(spark, scratch):
    t = read_tables(spark, data_dir("odd"))
    early = {n: loads.snapshot_of(df, datetime(2023, 1, 1, tzinfo=timezone.utc)) for n, df in t.as_dict().items()}
    warehouse(scratch).take_snapshot(early)
    published = warehouse(scratch).publish(spark, RUN)
    assert published.count() == len(reports.REPORTS)
    spec = reports.REPORTS_BY_NAME["customer_order_total"]
    expected = spec.build(t.replace(**early), RUN)
    found = spark.read.schema(expected.schema).parquet(f"{scratch}/reports/{spec.table}")
    assert bag(found.select(*expected.columns)) == bag(expected)


class FailsOnce:
    """A stand-in for a database table that refuses its first append."""

    def __init__(self, sink):
        self.sink, self.failed = sink, False

    def __getattr__(self, name):
        return getattr(self.sink, name)

    def append(self, df):
        if not self.failed:
            self.failed = True
            raise ConnectionError("made-up failure")
        self.sink.append(df)


def test_a_run_that_stops_in_the_middle_keeps_earlier_loads_and_completes_later(spark, scratch):
    sources = read_tables(spark, data_dir("odd")).as_dict()
    early = {n: loads.snapshot_of(df, datetime(2024, 7, 1, tzinfo=timezone.utc)) for n, df in sources.items()}
    failing = FailsOnce(ParquetFolder(f"{scratch}/database/order_details_filtered"))

    def database(name):
        return failing if name == "order_details_filtered" else ParquetFolder(f"{scratch}/database/{name}")

    with pytest.raises(ConnectionError):
        loads.run_incremental_loads(sources, early, scratch, database)
    done = [spec.sink for spec in loads.LOADS if ParquetFolder(f"{scratch}/database/{spec.sink}").read(spark) is not None]
    assert done == ["customers_filtered", "items_filtered"]
    first = bag(ParquetFolder(f"{scratch}/customers_filtered").read(spark))

    loads.run_incremental_loads(sources, early, scratch, database)
    assert bag(ParquetFolder(f"{scratch}/customers_filtered").read(spark)) == first
    for spec in loads.LOADS:
        mark = early[spec.table].agg(F.max("created_date")).first()[0]
        expected = bag(sources[spec.table].where(F.col("created_date") > F.lit(mark)))
        for part in ("", "database/"):
            assert bag(ParquetFolder(f"{scratch}/{part}{spec.sink}").read(spark).select(*sources[spec.table].columns)) == expected


def test_windows_read_only_their_own_months(spark, scratch):
    from tests.test_plans import plan

    lines = read_tables(spark, data_dir("sf0.01")).order_details
    loads.snapshot_by_month(lines, f"{scratch}/months")
    months = spark.read.parquet(f"{scratch}/months")
    lo = date(2024, 1, 31)
    window = loads.rows_between(months, lo, lo + timedelta(days=30))
    text = plan(window)
    partition_filters = next(line for line in text.splitlines() if "PartitionFilters" in line)
    assert "2024-02-01" in partition_filters and "2024-03-01" in partition_filters
    assert len({f.rsplit("/month=", 1)[1].split("/")[0] for f in window.inputFiles()} & {"2024-02-01", "2024-03-01"}) == 2
    assert bag(window.drop("month")) == bag(lines.where(F.col("created_date").between(F.lit(date(2024, 2, 1)), F.lit(date(2024, 3, 1)))))
