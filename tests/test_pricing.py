"""Pricing rules on hand-made bounds, including the edge cases."""

import datetime as dt

import pytest

from stallsight.operators import pricing as P

P_DATE = dt.date(2023, 5, 1)
KPI = "property_code string, category string, period date, occupancy_pct double, market_price double, total_units bigint, current_price double"


@pytest.mark.parametrize("occ, market, lower, upper, comp, price, status", [
    (75.0, 100.0, 1.0, 1.1, None, 110.0, "optimal"),
    (0.0, 30.0, 0.9, 1.1, None, 27.0, "indifferent"),
    (0.0, 0.0, 1.0, 1.1, None, 0.0, "indifferent"),
    (75.0, 100.0, 1.0, 1.1, 100.0, 105.0, "optimal"),
    (75.0, 100.0, 1.0, 1.1, 0.0, 110.0, "optimal"),
    (75.0, 100.0, 1.0, 1.1, 80.0, None, "infeasible"),
])
def test_price_cases(spark, occ, market, lower, upper, comp, price, status):
    kpis = spark.createDataFrame([("p1", "Storage", P_DATE, occ, market, 4, 50.0)], KPI)
    bounds = P.bounds_for_rows(kpis, lower, upper)
    comps = spark.createDataFrame([("p1", "Storage", 2023, comp)],
                                  "property_code string, category string, year int, comp_price double")
    if comp is not None:
        bounds = P.competitor_capped_bounds(bounds, comps)
    row = P.optimize_prices(bounds).first()
    assert row["status"] == status
    assert (row["price"] is None and price is None) or row["price"] == pytest.approx(price)


def test_raising_upper_never_lowers_objective(spark):
    rows = [(f"p{i}", "Storage", P_DATE, float(i * 7 % 100), float(20 + i), i % 5, 10.0) for i in range(40)]
    kpis = spark.createDataFrame(rows, KPI)
    out = {(r["lower_factor"], r["upper_factor"]): r["objective"]
           for r in P.price_limit_scenarios(kpis).collect()}
    assert out[(0.9, 1.1)] >= out[(0.9, 1.0)]
    assert out[(1.0, 1.2)] >= out[(1.0, 1.1)]


def test_prices_within_bounds(spark):
    rows = [(f"p{i}", "Indoor Parking", P_DATE, float(i % 3) * 40, float(i), 3, 1.0) for i in range(30)]
    prices = P.optimize_prices(P.bounds_for_rows(spark.createDataFrame(rows, KPI))).collect()
    for r in prices:
        assert r["lower"] <= r["price"] <= r["upper"]
