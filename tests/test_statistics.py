"""Approximate and exact statistics against brute force on the same rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from stallsight.operators import stats as ST
from stallsight.plans import jobs as J


def test_exact_quantiles_match_numpy(spark):
    # Made-up values with heavy repeats, a single-value group and nulls.
    vals = [("a", float(v)) for v in [5, 1, 1, 1, 9, 3, 3, 7, 7, 7, 7, 2]] + [("b", 4.0), ("c", None)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r["g"]: r for r in ST.exact_quantiles(df, ["g"], "v", {"q1": 0.25, "m": 0.5, "p9": 0.9}).collect()}
    a = np.array([v for g, v in vals if g == "a"])
    assert got["a"]["q1"] == pytest.approx(np.quantile(a, 0.25))
    assert got["a"]["m"] == pytest.approx(np.quantile(a, 0.5))
    assert got["a"]["p9"] == pytest.approx(np.quantile(a, 0.9))
    assert got["b"]["m"] == 4.0 and got["b"]["n"] == 1
    assert "c" not in got


def test_approx_quantiles_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    approx = J.approx_occupancy_quantiles(spark, base).collect()
    kpis = J.monthly_kpis(spark, base).groupBy("category", "period").agg(
        F.sort_array(F.collect_list("occupancy_pct")).alias("xs")).collect()
    groups = {(r["category"], r["period"]): r["xs"] for r in kpis}
    for r in approx:
        xs = groups[(r["category"], r["period"])]
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert ranks, r
        assert any(abs(k - r["quantile"] * n) <= max(0.01 * n, 1) for k in ranks)


def test_approx_distinct_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    leases = J.ingest_rent_rolls(spark, base)
    exact = {(r["category"], r["year"]): r["n"] for r in leases.groupBy(
        "category", F.year("period").alias("year")).agg(
        F.count_distinct("property_code", "unit_code").alias("n")).collect()}
    for r in J.approx_distinct_units(spark, base).collect():
        e = exact[(r["category"], r["year"])]
        assert abs(r["distinct_units"] - e) <= 0.05 * e


def test_bootstrap_band_against_numpy(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    res = J.prediction_residuals(spark, base).toPandas()
    band = {r["category"]: r for r in J.bootstrap_prediction_band(spark, base).collect()}
    rng = np.random.default_rng(7)
    for cat, g in res.groupby("category"):
        p, r = g["predicted"].to_numpy(), g["residual"].to_numpy()
        lows, highs = [], []
        for _ in range(1000):
            s = p + r[rng.integers(0, len(r), len(r))]
            lows.append(np.percentile(s, 2.5))
            highs.append(np.percentile(s, 97.5))
        span = (p.max() + r.max()) - (p.min() + r.min())
        got = band[cat]
        assert got["lower"] <= got["upper"]
        assert p.min() + r.min() - 1e-9 <= got["lower"] and got["upper"] <= p.max() + r.max() + 1e-9
        assert abs(got["lower"] - np.median(lows)) <= 0.05 * span + 1e-9
        assert abs(got["upper"] - np.median(highs)) <= 0.05 * span + 1e-9


def test_correlations_symmetric_and_bounded(spark, data_dir):
    rows = J.kpi_correlations(spark, f"{data_dir}/sf0.001").collect()
    r = {(x["category"], x["metric_a"], x["metric_b"]): x["r"] for x in rows}
    for (c, a, b), v in r.items():
        assert v == r[(c, b, a)] or (v is not None and math.isclose(v, r[(c, b, a)], abs_tol=1e-9))
        assert v is None or -1.0 <= v <= 1.0
        if a == b:
            assert v in (1.0, None)


def test_constant_group_falls_in_the_middle_bin(spark):
    rows = spark.createDataFrame([("a", 1.53), ("a", 1.53)], "g string, v double")
    got = {r["bin"]: r["count"] for r in ST.histogram(rows, ["g"], "v").collect()}
    assert got == {k: 2 if k == 5 else 0 for k in range(10)}
