from collections import Counter
"""Property tests on generated small tables."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.operators import not_in, split_hot_key_join
from salesmart.plans import loads, reports
from salesmart.tables import SalesTables

from tests.plain_reports import collected, report_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.one_of(st.none(), st.integers(min_value=0, max_value=8))
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(left=st.lists(keys, max_size=12), right=st.lists(keys, max_size=12))
def test_not_in_equals_sql(spark, left, right):
    l_df = spark.createDataFrame([(k,) for k in left], "k bigint")
    r_df = spark.createDataFrame([(k,) for k in right], "k bigint")
    l_df.createOrReplaceTempView("prop_left")
    r_df.createOrReplaceTempView("prop_right")
    expected = spark.sql("SELECT k FROM prop_left WHERE k NOT IN (SELECT k FROM prop_right)")
    assert bag(not_in(l_df, r_df, "k")) == bag(expected)


@SETTINGS
@given(
    left=st.lists(st.tuples(keys, st.integers(0, 99)), max_size=30),
    hot=st.integers(0, 8),
    copies=st.integers(0, 30),
    how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]),
)
def test_split_hot_key_join_equals_join(spark, left, hot, copies, how):
    rows = left + [(hot, i) for i in range(copies)]
    l_df = spark.createDataFrame(rows, "k bigint, v int")
    r_df = spark.createDataFrame([(k, f"n{k}") for k in range(0, 9, 2)], "k bigint, name string")
    got = split_hot_key_join(l_df, r_df, "k", how, hot_share=0.2)
    cols = ["k", "v"] + (["name"] if how in ("inner", "left") else [])
    assert bag(got) == bag(l_df.join(r_df, "k", how).select(*cols))


row = st.tuples(
    st.one_of(st.none(), st.integers(0, 30)),  # created day offset, NULL allowed
    st.integers(0, 60),  # inserted day offset
)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25), cut=st.integers(0, 60))
def test_load_partitions_source(spark, scratch, rows, cut):
    """Snapshot, delta, late and undated rows make up the source; a second load adds nothing."""
    base = date(2024, 1, 1)
    data = [
        (i, None if c is None else base + timedelta(days=c), T0 + timedelta(days=ins)) for i, (c, ins) in enumerate(rows)
    ]
    source = spark.createDataFrame(data, "id bigint, created_date date, inserted_at timestamp")
    taken_at = T0 + timedelta(days=cut)
    snapshot = loads.snapshot_of(source, taken_at)
    audit = loads.load_audit({"t": source}, taken_at).first()
    assert audit["snapshot_rows"] + audit["delta_rows"] + audit["late_rows"] + audit["null_cursor_rows"] == len(rows)
    if audit["mark"] is not None:
        view = loads.current_view(source, snapshot)
        late = loads.late_rows(source, taken_at)
        assert bag(view.unionByName(late)) == bag(source)
    from salesmart.sources import ParquetFolder

    sink = ParquetFolder(f"{scratch}/sink-{cut}-{len(rows)}-{abs(hash(tuple(rows)))}")
    loads.incremental_load(source, snapshot, [sink])
    assert loads.incremental_load(source, snapshot, [sink]).rows_appended == 0


money = st.one_of(st.none(), st.decimals(min_value=0, max_value=50, places=2, allow_nan=False, allow_infinity=False))
line = st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(-2, 5)), money)


@SETTINGS
@given(
    lines=st.lists(line, max_size=25),
    orders=st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 4))), max_size=8, unique_by=lambda o: o[0]),
    customers=st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 2))), max_size=5, unique_by=lambda c: c[0]),
)
def test_reports_equal_plain_computation(spark, lines, orders, customers):
    ts = T0
    t = SalesTables(
        salesperson=spark.createDataFrame([(s, None, ts) for s in range(2)], "salesman_id bigint, created_date date, inserted_at timestamp"),
        customers=spark.createDataFrame(
            [(c, f"c{c}", s, None, ts) for c, s in customers],
            "cust_id bigint, cust_name string, salesman_id bigint, created_date date, inserted_at timestamp",
        ),
        catalog_items=spark.createDataFrame(
            [(i, f"i{i}", ["a", "b", None][i % 3], Decimal("1.50"), None, ts) for i in range(4)],
            "item_id bigint, item_description string, category string, unit_price decimal(12,2), created_date date, inserted_at timestamp",
        ),
        order_headers=spark.createDataFrame(
            [(o, c, None, ts) for o, c in orders], "order_id bigint, cust_id bigint, created_date date, inserted_at timestamp"
        ),
        order_details=spark.createDataFrame(
            [(o, i, q, p, None, ts) for o, i, q, p in lines],
            "order_id bigint, item_id bigint, item_quantity int, detail_unit_price decimal(12,2), created_date date, inserted_at timestamp",
        ),
        ship_to=spark.createDataFrame([], "cust_id bigint, postal_code string, created_date date, inserted_at timestamp"),
    )
    run = date(2025, 1, 15)
    data = collected(t)
    for name in ("customer_order_total", "customer_order_count", "salesperson_commission", "category_amount"):
        got = Counter(tuple(r) for r in reports.REPORTS_BY_NAME[name].build(t, run).collect())
        assert got == report_rows(name, data, run), name


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 10))),  # (insert day, created day or NULL)
        min_size=1,
        max_size=25,
    )
)
def test_daily_replay_equals_day_by_day_runs(spark, rows):
    from tests.test_loads import replay_brute_force

    base = date(2024, 1, 1)
    data = [
        (i, None if c is None else base + timedelta(days=c), T0 + timedelta(days=ins, hours=i % 20))
        for i, (ins, c) in enumerate(rows)
    ]
    source = spark.createDataFrame(data, "id bigint, created_date date, inserted_at timestamp")
    got = sorted((r["run_day"], r["id"]) for r in loads.daily_replay(source).collect())
    simulated = replay_brute_force([((T0 + timedelta(days=ins, hours=i % 20)).date(), cd, i) for i, (_, cd, _) in enumerate(data) for ins in [rows[i][0]]])
    assert got == sorted((day, r[2]) for day, r in simulated)
