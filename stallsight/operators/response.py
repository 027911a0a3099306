"""How occupancy responds to price, and prices that take the response into account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def price_response(kpis: DataFrame) -> DataFrame:
    """Per category, the change of occupancy in the month after a change of price.

    A case needs rows for three calendar months in a row, with units in all of
    them and a charged price in the first two; missing months aren't bridged.
    The slope of the least-squares line comes from sums that tasks add up
    before the shuffle.  It is null when all price changes are equal.
    """
    order = Window.partitionBy("property_code", "category").orderBy("period")
    row = F.struct("period", "total_units", "current_price", "occupancy_pct")
    rows = kpis.select("category", row.alias("now"), F.lag(row).over(order).alias("before"), F.lead(row).over(order).alias("after"))
    cases = (rows.filter((F.col("before.period") == F.add_months("now.period", -1))
                         & (F.col("after.period") == F.add_months("now.period", 1))
                         & (F.least("before.total_units", "now.total_units", "after.total_units") > 0)
                         & (F.least("before.current_price", "now.current_price") > 0))
             .select("category", ((F.col("now.current_price") / F.col("before.current_price") - 1) * 100).alias("x"),
                     (F.col("after.occupancy_pct") - F.col("now.occupancy_pct")).alias("y")))
    return (cases.groupBy("category")
            .agg(F.count("*").alias("cases"), F.avg("x").alias("mean_price_change"), F.avg("y").alias("mean_occupancy_change"),
                 F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")).alias("slope")))


def demand_aware_prices(prices: DataFrame, kpis_at_p: DataFrame, responses: DataFrame) -> DataFrame:
    """The price of greatest expected revenue within each row's limits.

    ``prices`` are optimal prices that ignore the response.  Expected
    occupancy is a line in the price, kept within 0 to 100, so revenue is
    greatest at a limit, where the line leaves that range, or at the top of
    the parabola in between; a row's candidates are compared where it stands.
    """
    rows = (prices.select("property_code", "category", "period", "weight", "lower", "upper", F.col("price").alias("rigid_price"))
            .join(kpis_at_p.select("property_code", "category", "total_units", "current_price"), ["property_code", "category"])
            .join(responses.select("category", F.col("slope").alias("_slope")), "category", "left")
            .withColumn("slope", F.coalesce("_slope", F.lit(0.0))))
    moves = F.col("current_price") > 0

    def occupancy(price: Column) -> Column:
        moved = F.col("weight") + F.col("slope") * 100 * (price / F.when(moves, F.col("current_price")) - 1)
        return F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.coalesce(moved, F.col("weight"))))

    per_price = F.when(moves, F.col("slope") * 100 / F.col("current_price"))
    at_zero = F.col("weight") - F.col("slope") * 100
    inner = [F.try_divide(F.lit(100.0) - at_zero, per_price), F.try_divide(-at_zero, per_price), F.try_divide(-at_zero, 2 * per_price)]
    within = lambda p: F.greatest(F.col("lower"), F.least(F.col("upper"), p))
    candidates = F.array(F.col("lower"), F.col("upper"), *(F.coalesce(within(p), F.col("lower")) for p in inner))
    valued = F.transform(candidates, lambda p: F.struct(
        (p * F.col("total_units") * occupancy(p) / 100).alias("revenue"), (-p).alias("negative"), occupancy(p).alias("occupancy")))
    best = F.when(F.col("lower") <= F.col("upper"), F.array_max(valued))
    return rows.withColumn("best", best).select(
        "property_code", "category", "period", "slope", (-F.col("best.negative")).alias("price"),
        F.col("best.occupancy").alias("expected_occupancy_pct"), F.col("best.revenue").alias("expected_revenue"), "rigid_price")
