"""Occupancy model behaviour: split sizes, importances, prediction ranges, reload."""

import datetime as dt
import math
import threading

import numpy as np
from pyspark.sql import functions as F

from stallsight.functions import columns as C
from stallsight.plans import jobs as J


def test_categories_are_worked_on_at_the_same_time(spark):
    together = threading.Barrier(len(C.CATEGORIES), timeout=60)

    def work(category):
        together.wait()  # passes only when every category has got here
        return spark.range(1).select(F.lit(category)).first()[0]

    assert J._per_category(spark, work) == {c: c for c in C.CATEGORIES}


def test_test_predictions_within_training_labels(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    models = J.OccupancyModels(J.Portfolio(spark, base))
    preds = models.test_predictions().collect()
    assert preds
    for c in {r["category"] for r in preds}:
        train, _ = models.train_test(c)
        lo, hi = train.agg(F.min("label"), F.max("label")).first()
        for r in preds:
            if r["category"] == c:
                assert lo - 1e-9 <= r["predicted"] <= hi + 1e-9


def test_features_and_residuals_of_a_chosen_month(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    kpis = J.Portfolio(spark, base).kpis.where("category = 'Storage'")
    months = sorted(r["period"] for r in kpis.select("period").distinct().collect())
    target, before = months[-3], months[-4]
    value = {(r["property_code"], r["period"]): r for r in kpis.collect()}
    got = J.occupancy_features(spark, base, True, "Storage", str(target)).collect()
    assert {r["category"] for r in got} == {"Storage"}
    assert {r["property_code"] for r in got} == {p for p, m in value if m == target}
    named = {r["feature"].split(":")[1] for r in got if not r["feature"].startswith("comp_price")}
    assert named == {f"{m:%Y-%m}" for m in months if m < target}
    for r in got:
        assert r["label"] == value[r["property_code"], target]["occupancy_pct"]
        if r["feature"] == f"market_price:{before:%Y-%m}":
            row = value.get((r["property_code"], before))
            assert r["value"] == ((row and row["market_price"]) or 0.0)
    residuals = {r["property_code"]: r["residual"] for r in J.prediction_residuals(spark, base, target).where("category = 'Storage'").collect()}
    assert residuals == {p: value[p, target]["occupancy_pct"] - value[p, before]["occupancy_pct"]
                         for p, m in value if m == target and (p, before) in value}


def test_scoring_and_model_shape_take_month_and_forest(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    small = {"numTrees": 3, "maxDepth": 4}
    shape = {r["category"]: r for r in J.occupancy_model_fit(spark, base, small).collect()}
    assert {r["trees"] for r in shape.values()} == {3}
    kpis = J.Portfolio(spark, base).kpis.select("property_code", "category", "period", "occupancy_pct").collect()
    month = sorted({r["period"] for r in kpis})[-2]
    scored = J.score_occupancy_batch(spark, base, f"{tmp_path}/models", str(month), small).collect()
    assert sorted((r["category"], r["property_code"]) for r in scored) == sorted(
        (r["category"], r["property_code"]) for r in kpis if r["period"] == month)
    for r in scored:
        labels = [k["occupancy_pct"] for k in kpis if (k["category"], k["period"]) == (r["category"], month)]
        assert r["period"] == month and min(labels) <= r["predicted"] <= max(labels)
