"""Statements that stay as issued, and loads from a source whose columns change."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.plans import loads, reports
from salesmart.plans.evolving import EvolvingTable, IncompatibleColumn, can_hold
from salesmart.plans.statements import COMMISSION_STATEMENTS_SQL, STATEMENT, issue_statements
from salesmart.sources import ParquetFolder
from salesmart.tables import read_tables
from tests.conftest import data_dir
from tests.oracle import assert_same_bag, duck

COLUMNS = ["salesman_id", "month", "current_amount", "other_amount", "commission"]


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statements_match_sql_however_often_they_are_issued(spark, scratch, scale):
    t = read_tables(spark, data_dir(scale))
    store = ParquetFolder(f"{scratch}/statements", partition_by="month")
    # The source as it was at the end of 2022, then as it is; the last month is issued once it is over.
    early = t.replace(**{n: loads.snapshot_of(df, datetime(2023, 1, 1, tzinfo=timezone.utc)) for n, df in t.as_dict().items()})
    issue_statements(early, store, date(2022, 12, 31))
    first = bag(store.read(spark, STATEMENT))
    assert first and issue_statements(early, store, date(2022, 12, 31)).count() == 0
    issue_statements(t, store, date(2024, 6, 30))
    issue_statements(t, store)
    stored = store.read(spark, STATEMENT)
    assert_same_bag(stored.select(*COLUMNS), duck(data_dir(scale)), COMMISSION_STATEMENTS_SQL)
    assert bag(stored.where("month < '2023-01-01'")) == first

    paid = {r[0]: r[1] for r in stored.groupBy("salesman_id").agg(F.sum("commission")).collect()}
    report = reports.salesperson_commission(t, date(2025, 1, 15)).where("commission IS NOT NULL").collect()
    assert paid == {r["salesman_id"]: r["commission"] for r in report}


def rows(spark, schema, *values):
    return spark.createDataFrame(list(values), schema)


def test_loads_follow_changed_columns(spark, scratch):
    table = EvolvingTable(f"{scratch}/lines")
    d = [date(2001, 1, i) for i in range(1, 9)]
    assert table.read(spark) is None
    table.load(rows(spark, "id int, created_date date", (1, d[1]), (2, None)))
    second = table.load(rows(spark, "id int, price decimal(8,2), created_date date", (1, None, d[1]), (3, Decimal(5), d[2]), (4, Decimal(6), None)))
    assert second.rows == 1 and second.mark == d[1] and second.changes == (("price", "added", None, "decimal(8,2)"),)
    third = table.load(rows(spark, "CREATED_DATE date, PRICE decimal(12,4), ID bigint", (d[3], Decimal(7), 1 << 40)))
    assert {(c[0], c[1]) for c in third.changes} == {("CREATED_DATE", "spelling"), ("PRICE", "type"), ("PRICE", "spelling"), ("ID", "type"), ("ID", "spelling"), ("*", "order")}
    stored = table.read(spark)
    assert stored.dtypes == [("load", "int"), ("id", "bigint"), ("created_date", "date"), ("price", "decimal(12,4)")]
    assert [(r["load"], r["id"], r["price"] and int(r["price"])) for r in stored.orderBy("load", "id").collect()] == [(1, 1, None), (1, 2, None), (2, 3, 5), (3, 1 << 40, 7)]

    with pytest.raises(IncompatibleColumn, match="id is int now"):
        table.load(rows(spark, "id int, created_date date", (9, d[5])))
    assert table.read(spark).count() == 4
    fourth = table.load(rows(spark, "id bigint, created_date date", (9, d[5])))
    assert ("PRICE", "missing", "decimal(12,4)", None) in fourth.changes and table.read(spark).count() == 5


def test_wider_types_hold_narrower_ones():
    decimal = T.DecimalType
    wider = [(T.LongType(), T.IntegerType()), (decimal(12, 2), decimal(10, 2)), (decimal(21, 2), T.LongType()), (T.DoubleType(), T.IntegerType()), (T.DoubleType(), T.FloatType())]
    assert all(can_hold(a, b) and not can_hold(b, a) for a, b in wider)
    assert not can_hold(decimal(12, 4), decimal(12, 2)) and not can_hold(T.DoubleType(), T.LongType()) and not can_hold(T.DateType(), T.StringType())
