import pytest

from salesmart.plans import analytics
from salesmart.tables import read_tables
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_tolerance(spark, scale):
    folder = data_dir(scale)
    got = {r["item_id"]: r["approx_buyers"] for r in analytics.approx_distinct_buyers_per_item(read_tables(spark, folder)).collect()}
    exact = dict(
        duck(folder)
        .execute(
            """SELECT od.item_id, COUNT(DISTINCT o.cust_id) FROM order_details od
               JOIN order_headers o ON o.order_id = od.order_id
               WHERE od.item_id IN (SELECT item_id FROM catalog_items) AND o.cust_id IS NOT NULL
               GROUP BY od.item_id"""
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for item, n in exact.items():
        assert abs(got[item] - n) <= 0.15 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_items(spark, scale):
    folder = data_dir(scale)
    got = {r["item_id"]: r["share"] for r in analytics.approx_frequent_items(read_tables(spark, folder)).collect()}
    shares = dict(
        duck(folder)
        .execute(
            """SELECT item_id, COUNT(*) / SUM(COUNT(*)) OVER () FROM order_details
               WHERE item_id IS NOT NULL GROUP BY item_id"""
        )
        .fetchall()
    )
    for item, share in shares.items():
        if share >= 0.01:
            assert item in got and abs(got[item] - share) <= 0.001
        if share < 0.009:
            assert item not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_revenue_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    got = {r["category"]: r for r in analytics.approx_line_revenue_quantiles(read_tables(spark, folder)).collect()}
    rows = (
        duck(folder)
        .execute(
            """SELECT i.category, CAST(od.item_quantity * od.detail_unit_price AS DOUBLE) AS v
               FROM order_details od JOIN catalog_items i ON i.item_id = od.item_id
               WHERE od.item_quantity IS NOT NULL AND od.detail_unit_price IS NOT NULL"""
        )
        .fetchall()
    )
    values = {}
    for cat, v in rows:
        values.setdefault(cat, []).append(v)
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            positions = [i + 1 for i, v in enumerate(vs) if abs(v - got[cat][col]) < 1e-9]
            assert positions, (cat, col)
            assert min(abs(r - q * n) for r in positions) <= 0.01 * n + 1


def test_distinct_buyers_hold_one_sketch_at_a_time(spark):
    # Sketches of a fixed size would be kept for all items of a task at once; these fall back to sorted rows.
    from tests.test_plans import plan

    steps = plan(analytics.approx_distinct_buyers_per_item(read_tables(spark, data_dir("sf0.01"))))
    sketches = [step for step in steps.split("\n\n") if "(cust_id" in step and "Functions" in step]
    assert len(sketches) == 2 and all(") ObjectHashAggregate" in step for step in sketches)
