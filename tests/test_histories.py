"""Histories, responses and repeats on small made-up rows and against plainer ways to the same result."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stallsight.operators import histories as H
from stallsight.operators import leases as L
from stallsight.operators import repeats
from stallsight.operators import reports as R
from stallsight.operators import response
from stallsight.operators import restatements
from stallsight.operators.kpis import KPI_METRICS, monthly_kpis
from stallsight.operators.pricing import bounds_for_rows, optimize_prices
from stallsight.plans.jobs import Portfolio

D = date


def test_overlapping_and_endless_leases_count_days_once(spark):
    rows = [("a", "p", "u", D(2024, 1, 10), D(2024, 1, 20), D(2024, 1, 1)), ("a", "p", "u", D(2024, 1, 15), D(2024, 2, 3), D(2024, 1, 1)),
            ("a", "p", "u", D(2024, 1, 16), D(2024, 1, 17), D(2024, 1, 1)), ("a", "p", "u", D(2024, 3, 30), None, D(2024, 3, 1)),
            ("a", "p", "v", D(1900, 1, 1), D(9999, 12, 31), D(2024, 3, 1)), ("a", "p", "w", D(2024, 2, 5), D(2024, 2, 4), D(2024, 3, 1))]
    leases = spark.createDataFrame(rows, "portfolio string, property_code string, unit_code string, lease_from date, last_lease_to date, last_period date")
    got = {(r["unit_code"], r["period"].month): r["days"] for r in H.let_days(leases, D(2024, 1, 1), D(2024, 3, 1)).collect()}
    assert got == {("u", 1): 22, ("u", 2): 3, ("u", 3): 2, ("v", 1): 31, ("v", 2): 29, ("v", 3): 31}


def test_restated_kpis_equal_those_of_each_upload_alone(spark, data_dir):
    p = Portfolio(spark, f"{data_dir}/odd")
    replaced = restatements.replacements(p.periods)
    got = {(r["upload_id"], r["property_code"], r["category"], r["kpi"]): (r["old_value"], r["new_value"])
           for r in restatements.kpi_restatement_log(p.src.rent_roll_rows, replaced).collect()}

    def alone(upload):
        one = p.periods.filter(F.col("upload_id") == upload).select("upload_id", "portfolio", "period")
        leases = R.lease_rows(R.line_class(R.report_lines(p.src.rent_roll_rows, one)))
        kpis = monthly_kpis(L.lease_flags(leases), R.report_properties(R.header_lines(p.src.rent_roll_rows, one)))
        return {(r["property_code"], r["category"], m): float(r[m]) for r in kpis.collect() for m in KPI_METRICS}

    pairs = replaced.limit(6).collect()
    assert pairs
    for r in pairs:
        old, new = alone(r["replaced_upload_id"]), alone(r["upload_id"])
        expected = {(r["upload_id"], *k): (old.get(k), new.get(k)) for k in old.keys() | new.keys()
                    if None in (old.get(k), new.get(k)) or old[k] != pytest.approx(new[k], rel=1e-9, abs=0)}
        assert {k: v for k, v in got.items() if k[0] == r["upload_id"]} == expected


def test_prices_with_a_response_beat_every_other_price(spark):
    rows = [(f"p{i}", "Storage", D(2024, 1, 1), units, float(occupancy), market, current)
            for i, (units, occupancy, market, current) in enumerate(
                (u, o, m, c) for u in (0, 10) for o in (0, 35, 90, 100) for m in (0.0, 50.0, 90.0) for c in (0.0, 40.0, 100.0)
                if u or not o)]
    kpis = spark.createDataFrame(rows, "property_code string, category string, period date, total_units long, occupancy_pct double, "
                                       "market_price double, current_price double")
    for lower, upper, slope in ((1.0, 1.1, -2.0), (0.2, 3.0, -0.7), (0.2, 3.0, 0.4), (0.5, 2.0, None), (1.2, 1.0, -1.0)):
        prices = optimize_prices(bounds_for_rows(kpis, lower, upper))
        known = spark.createDataFrame([("Storage", slope)], "category string, slope double")
        for r in response.demand_aware_prices(prices, kpis, known).collect():
            _, _, _, units, occupancy, market, current = rows[int(r["property_code"][1:])]

            def revenue(p):
                moved = occupancy + (slope or 0) * 100 * (p / current - 1) if current > 0 else occupancy
                return p * units * min(100, max(0, moved)) / 100

            if lower * market > upper * market:
                assert (r["price"], r["expected_revenue"], r["expected_occupancy_pct"]) == (None, None, None)
                continue
            grid = [market * (lower + (upper - lower) * k / 2000) for k in range(2001)]
            assert r["expected_revenue"] == pytest.approx(revenue(r["price"])) and r["expected_revenue"] >= max(map(revenue, grid)) - 1e-6
            assert market * lower <= r["price"] <= market * upper
            if not slope:
                assert r["price"] == r["rigid_price"]


def test_response_without_a_change_of_price_has_no_slope(spark):
    rows = [("p", "Storage", D(2024, m, 1), 5, price, occupancy) for m, price, occupancy in
            ((1, 10.0, 50.0), (2, 11.0, 50.0), (3, 12.1, 40.0), (4, 12.1, 30.0), (6, 12.1, 30.0), (7, 24.2, 30.0), (8, 24.2, 30.0))]
    kpis = spark.createDataFrame(rows, "property_code string, category string, period date, total_units long, current_price double, occupancy_pct double")
    got = response.price_response(kpis).first()
    assert (got["cases"], got["mean_occupancy_change"]) == (3, pytest.approx(-20 / 3))
    assert response.price_response(kpis.filter("period between '2024-06-01' and '2024-08-01'")).first()["slope"] is None


def test_fingerprints_ignore_order_and_copies_but_no_space(spark):
    # Made-up report lines.
    lines = [(k, f"U{k}", "Indoor Stall", None, 1.0 * k) for k in range(1, 9000, 7)]
    changed = [(k, c, d + " " if k == 8 else d, t, r) for k, c, d, t, r in lines]
    moved = [(k, c, t, d, r) if k == 8 else (k, c, d, t, r) for k, c, d, t, r in lines]
    uploads = {1: lines, 2: lines[::-1] + lines[:50], 3: changed, 4: moved, 5: lines[:-1], 6: [(k + 1, *rest) for k, *rest in lines]}
    rows = spark.createDataFrame([(u, *line) for u, ls in uploads.items() for line in ls],
                                 "upload_id long, row_no int, code string, description string, tenant string, market_rent double")
    got = {r["upload_id"]: (r["lines"], r["fingerprint"]) for r in repeats.upload_fingerprints(rows.repartition(5)).collect()}
    assert got[1] == got[2] and got[1][0] == len(lines)
    assert len(set(got.values())) == 5


def test_held_reports_repeat_only_reports_of_their_own_month(spark):
    # Made-up uploads, among them some of an unknown portfolio and one without lines.
    at = lambda k: datetime(2024, 5, k)
    jan, feb = D(2024, 1, 1), D(2024, 2, 1)
    uploads = spark.createDataFrame([
        (1, False, "a", jan, at(1)), (2, False, "a", feb, at(1)), (3, False, None, jan, at(1)), (4, False, "b", jan, at(1)), (5, False, "a", jan, at(9)),
        (1, True, "a", jan, at(2)), (7, True, None, jan, at(2)), (8, True, "c", jan, at(2)), (9, True, "c", jan, at(3)), (10, True, "a", jan, at(4))],
        "upload_id long, pending boolean, portfolio string, period date, uploaded_at timestamp_ntz")
    beside = repeats.beside_pending(uploads)
    assert {r["upload_id"] for r in beside.filter("not pending").collect()} == {1, 3, 5}

    rows = lambda *ids: spark.createDataFrame([(u, k, c) for u in ids for k, c in ((1, "U1"), (2, None))] * 2, "upload_id long, row_no int, code string")
    verdicts = lambda known, lines: sorted(map(str, repeats.line_fingerprints(known, lines, rows(1, 7, 8, 9)).filter("pending").collect()))
    every = verdicts(uploads, rows(1, 2, 3, 4, 5))
    assert verdicts(beside, rows(1, 3, 5)) == every and len(every) == 5 and sum("is_repeat=True" in r for r in every) == 3
