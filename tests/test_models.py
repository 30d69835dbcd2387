from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.plans import forecast, imputation, propensity
from salesmart.tables import read_tables
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("scale, as_of", [("sf0.01", date(2024, 10, 1)), ("sf0.1", date(2024, 10, 1)), ("sf0.1", date(2024, 4, 1)), ("sf0.1", date(2023, 7, 1))])
def test_likely_customers_order_more_often(spark, scale, as_of):
    """Judged by what happened in the 90 days after."""
    t = read_tables(spark, data_dir(scale))
    found = {r["cust_id"]: r["probability"] for r in propensity.customers_likely_to_order(t, as_of).collect()}
    after = t.order_headers.where(F.col("created_date").between(F.lit(as_of), F.date_add(F.lit(as_of), 89)))
    came = {r[0] for r in after.select("cust_id").distinct().collect()}
    best = sorted(found, key=lambda c: (-found[c], c))
    share = len(came & set(best)) / len(best)
    assert len(best) > 1000 and all(0 <= p <= 1 for p in found.values())
    assert sum(c in came for c in best[: len(best) // 10]) / (len(best) // 10) >= 1.8 * share
    assert np.mean([(found[c] - (c in came)) ** 2 for c in best]) < share * (1 - share)


def test_predictions_do_not_look_ahead(spark):
    t = read_tables(spark, data_dir("odd"))
    as_of = date(2023, 10, 1)
    past = t.replace(order_headers=t.order_headers.where(F.col("created_date") < F.lit(as_of)))
    assert sorted(propensity.customers_likely_to_order(t, as_of).collect()) == sorted(propensity.customers_likely_to_order(past, as_of).collect())
    assert propensity.customers_likely_to_order(t, date(2019, 1, 1)).count() == 0


@pytest.mark.parametrize("scale, bar", [("sf0.01", 0.7), ("odd", 0.7), ("sf0.1", 0.8)])
def test_imputation_beats_majority_on_held_out_items(spark, scale, bar):
    items = read_tables(spark, data_dir(scale)).catalog_items
    scored = imputation.cross_validated(items)
    n, hits = scored.agg(F.count("*"), F.count_if("correct")).first()
    groups = items.where(F.col("category").isNotNull()).groupBy(imputation.category_group().alias("g")).count()
    majority = groups.agg(F.max("count")).first()[0]
    assert n == items.where(F.col("category").isNotNull()).count()
    assert hits / n >= bar and hits > majority


def test_imputation_fills_only_missing_categories(spark):
    items = read_tables(spark, data_dir("odd")).catalog_items
    out = imputation.impute_categories(items)
    assert out.count() == items.count()
    kept = out.where(~F.col("imputed")).join(items.select("item_id", F.col("category").alias("stored")), "item_id")
    assert kept.where(~F.col("category").eqNullSafe(F.col("stored"))).count() == 0
    filled = out.where(F.col("imputed"))
    known_spellings = {r[0] for r in items.select("category").distinct().collect() if r[0] is not None}
    assert {r[0] for r in filled.select("category").distinct().collect()} <= known_spellings
    missing_with_text = items.where(F.col("category").isNull() & F.col("item_description").isNotNull()).count()
    assert filled.count() == missing_with_text


def test_forecast_matches_numpy(spark):
    folder = data_dir("sf0.01")
    got = {r["category"]: r for r in forecast.forecast_next_month(read_tables(spark, folder)).collect()}
    rows = (
        duck(folder)
        .execute(
            """SELECT i.category, date_trunc('month', od.created_date)::DATE AS m, SUM(od.item_quantity) AS u
               FROM order_details od JOIN catalog_items i ON i.item_id = od.item_id
               WHERE od.item_quantity IS NOT NULL AND od.created_date IS NOT NULL GROUP BY 1, 2"""
        )
        .fetchall()
    )
    last = max(m for _, m, _ in rows)

    def index(m):
        return (m.year - last.year) * 12 + m.month - last.month

    series = {}
    for cat, m, u in rows:
        series.setdefault(cat, {})[index(m)] = float(u)
    assert set(got) == set(series)
    next_moy = last.month % 12 + 1
    for cat, pts in series.items():
        ts = np.arange(min(pts), 1)
        ys = np.array([pts.get(t, 0.0) for t in ts])
        months = np.array([(last.month - 1 + t) % 12 + 1 for t in ts])
        slope, intercept = np.polyfit(ts, ys, 1, w=2.0 ** (ts / 24)) if len(ts) > 1 else (0.0, ys.mean())
        mean_all = ys.mean()
        moy = ys[months == next_moy]
        idx = (moy.mean() if len(moy) else mean_all) / mean_all if mean_all > 0 else 1.0
        expected = max((intercept + slope) * idx, 0.0)
        assert got[cat]["forecast_units"] == pytest.approx(expected, rel=1e-6, abs=1e-6), cat
        assert got[cat]["history_months"] == len(ts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_last_month(spark, scale):
    t = read_tables(spark, data_dir(scale))
    rows = forecast.forecast_error(t, date(2025, 1, 15)).collect()
    categories = t.catalog_items.select("category").distinct().count()
    assert len(rows) == 12 * categories and len({(r["category"], r["month"]) for r in rows}) == len(rows)
    assert sum(abs(r["forecast"] - r["units"]) for r in rows) < sum(abs(r["previous_units"] - r["units"]) for r in rows)


def test_forecast_knows_nothing_of_its_own_month(spark):
    t = read_tables(spark, data_dir("odd"))
    earlier = t.order_details.where(F.col("created_date") < "2024-07-01")
    cut = t.replace(order_details=earlier)
    whole, part = (
        {(r["category"], r["month"]): r["forecast"] for r in forecast.forecast_error(x, date(2025, 1, 15)).collect() if r["month"] <= date(2024, 7, 1)}
        for x in (t, cut)
    )
    assert part == pytest.approx(whole)
