"""How well next month's occupancy could have been forecast in past months.

For every calendar year and category, a least-squares model learns from the
months of earlier years how occupancy moves from one month to the next.  Its
inputs are sums that add up over years, so one pass over the KPIs serves all
models, and only those sums (a few numbers per category and year) reach Spark's
driver.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a forecast knows, all of it from months before the one forecast.
INPUTS = ["one", "previous", "from_mean", "moved", "ending", "arriving"]
#: Shrinks the weights towards a forecast that repeats the month before.
RIDGE = 1e-3


def forecast_inputs(kpis: DataFrame) -> DataFrame:
    """Rows with a row in the calendar month before: category, property_code, period, year, actual and ``INPUTS``.

    ``from_mean`` is the distance of the month before from the mean of the
    twelve months up to it, ``moved`` its distance from the month before that
    (0 if there is none), ``ending`` and ``arriving`` are its shares of ending
    and of new leases.
    """
    rows = kpis.withColumn("month_no", F.year("period") * 12 + F.month("period"))
    over = lambda first, last: Window.partitionBy("property_code", "category").orderBy("month_no").rangeBetween(first, last)
    before = lambda c: F.first(c).over(over(-1, -1))
    share = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("total_units")), F.lit(0.0))
    known = rows.select(
        "category", "property_code", "period", F.year("period").alias("year"), F.col("occupancy_pct").alias("actual"), F.lit(1.0).alias("one"),
        before("occupancy_pct").alias("previous"), F.avg("occupancy_pct").over(over(-12, -1)).alias("mean"),
        F.first("occupancy_pct").over(over(-2, -2)).alias("earlier"), before(share("ending_leases")).alias("ending"),
        before(share("new_leases")).alias("arriving")).where("previous is not null")
    return known.select("category", "property_code", "period", "year", "actual", "one", "previous", (F.col("previous") - F.col("mean")).alias("from_mean"),
                        F.coalesce(F.col("previous") - F.col("earlier"), F.lit(0.0)).alias("moved"), "ending", "arriving")


def yearly_weights(rows: DataFrame) -> DataFrame:
    """(category, year, weights): for each year with rows, what the years before it teach; none for a first year."""
    terms = [*(F.col(c) for c in INPUTS), F.col("actual") - F.col("previous")]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.groupBy("category", "year").agg(F.array(*(F.sum(terms[i] * terms[j]) for i, j in pairs)).alias("sums")).orderBy("category", "year")
    total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((len(terms), len(terms))))
    found = []
    for r in sums.collect():
        products = total[r["category"]]
        if products.any():
            inputs = products[:-1, :-1]
            shrunk = inputs + np.diag(RIDGE * np.diag(inputs) + 1e-9)
            found.append((r["category"], r["year"], np.linalg.solve(shrunk, products[:-1, -1]).tolist()))
        for (i, j), s in zip(pairs, r["sums"], strict=True):
            products[i, j] += s
            products[j, i] = products[i, j]
    return rows.sparkSession.createDataFrame(found, "category string, year int, weights array<double>")


def past_forecasts(kpis: DataFrame) -> DataFrame:
    """Every forecast that could be made after the first year: category, property_code, period, actual, previous, forecast.

    Where earlier years taught nothing, the forecast repeats the month before.
    """
    rows = forecast_inputs(kpis).checkpoint()
    first = kpis.agg(F.min(F.year("period"))).first()[0]
    move = sum((F.col(c) * F.col("weights")[i] for i, c in enumerate(INPUTS)), F.lit(0.0))
    forecast = F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("previous") + F.coalesce(move, F.lit(0.0))))
    later = rows.where(F.col("year") > F.lit(first)).join(F.broadcast(yearly_weights(rows)), ["category", "year"], "left")
    return later.select("category", "property_code", "period", "actual", "previous", forecast.alias("forecast"))


def forecast_backtest(kpis: DataFrame) -> DataFrame:
    """Error of the forecasts per category and month, next to that of repeating the month before."""
    error = lambda c: F.sqrt(F.avg((F.col("actual") - F.col(c)) ** 2))
    return past_forecasts(kpis).groupBy("category", "period").agg(
        F.count("*").alias("properties"), error("previous").alias("naive_rmse"), error("forecast").alias("forecast_rmse"))
