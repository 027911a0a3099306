"""Bounded, revenue-maximising prices and their comparisons.

The pricing problem maximises the sum of occupancy x price with each
property's price inside its own bounds.  No constraint links two
properties, so the optimum decomposes row by row: the upper bound where the
weight is positive, the lower bound where it is zero (any price is optimal),
and no price where the bounds cross.  That makes the solver a column
expression that scales with the KPI table and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallsight.operators.kpis import previous_month_prices, rows_at_period

DEFAULT_SCENARIOS = [(0.9, 1.0), (0.9, 1.1), (1.0, 1.1), (1.0, 1.2)]


def bounds_for_rows(kpis: DataFrame, lower_factor=1.0, upper_factor=1.1) -> DataFrame:
    """Price range per KPI row: ``max(0, lower x market)`` to ``upper x market``.

    The factors may be numbers or columns (for scenario grids).
    """
    lo = lower_factor if not isinstance(lower_factor, (int, float)) else F.lit(float(lower_factor))
    hi = upper_factor if not isinstance(upper_factor, (int, float)) else F.lit(float(upper_factor))
    return kpis.select(
        "property_code", "category", "period", "market_price",
        F.col("occupancy_pct").alias("weight"),
        F.greatest(F.lit(0.0), lo * F.col("market_price")).alias("lower"),
        (hi * F.col("market_price")).alias("upper"))


def price_bounds(kpis: DataFrame, period=None, lower_factor: float = 1.0,
                 upper_factor: float = 1.1) -> DataFrame:
    """Price ranges for the KPI rows of one period (default: the latest)."""
    return bounds_for_rows(rows_at_period(kpis, period), lower_factor, upper_factor)


def competitor_capped_bounds(bounds: DataFrame, comps: DataFrame, factor: float = 1.05) -> DataFrame:
    """Caps the upper bound at ``factor`` x the competitor price of the same year.

    A 0, null or missing competitor price is no quote and leaves the range
    unchanged.  The lower bound is never moved, so a range may become empty.
    """
    quotes = comps.select("property_code", "category", "year", "comp_price")
    joined = (bounds.withColumn("year", F.year("period"))
              .join(quotes, ["property_code", "category", "year"], "left"))
    has_quote = F.col("comp_price").isNotNull() & (F.col("comp_price") != 0)
    return joined.select(
        "property_code", "category", "period", "weight", "lower",
        F.when(has_quote, F.least(F.col("upper"), F.lit(factor) * F.col("comp_price")))
        .otherwise(F.col("upper")).alias("upper"),
        "comp_price", has_quote.alias("capped"))


def optimize_prices(bounds: DataFrame) -> DataFrame:
    """Optimal price and status per row: ``optimal``, ``indifferent`` or ``infeasible``."""
    crossed = F.col("lower") > F.col("upper")
    positive = F.col("weight") > 0
    price = F.when(crossed, F.lit(None).cast("double")).when(positive, F.col("upper")).otherwise(F.col("lower"))
    status = F.when(crossed, "infeasible").when(positive, "optimal").otherwise("indifferent")
    return bounds.withColumn("price", price).withColumn("status", status)


def pricing_objective(prices: DataFrame, by: tuple[str, ...] = ("category",)) -> DataFrame:
    """Occupancy-weighted sum of chosen prices per category, with row and infeasible counts."""
    return (prices.groupBy(*by)
            .agg(F.count("*").alias("properties"),
                 F.count_if(F.col("status") == "infeasible").alias("infeasible"),
                 F.coalesce(F.sum(F.col("weight") * F.col("price")), F.lit(0.0)).alias("objective")))


def revenue_impact(prices: DataFrame, base_kpis: DataFrame) -> DataFrame:
    """Monthly revenue per category at current and at recommended prices.

    ``prices`` are optimal prices at P (their weight is occupancy at P);
    ``base_kpis`` the KPI rows of the base month B supplying unit counts and
    current prices.
    """
    base = base_kpis.select("property_code", "category",
                            F.col("total_units").alias("u"), F.col("current_price").alias("base_price"))
    pairs = prices.join(base, ["property_code", "category"], "inner")
    share = F.col("u") * F.col("weight") * F.lit(0.01)
    return (pairs.groupBy("category")
            .agg(F.count("*").alias("properties"),
                 F.sum(F.col("base_price") * share).alias("current_revenue"),
                 F.sum(F.coalesce(F.col("price"), F.lit(0.0)) * share).alias("optimized_revenue"))
            .withColumn("change", F.col("optimized_revenue") - F.col("current_revenue")))


def price_comparison(prices: DataFrame, kpis: DataFrame) -> DataFrame:
    """Optimal prices next to last month's charged price and the difference."""
    prev = previous_month_prices(kpis).select("property_code", "category", "period", "previous_price")
    return (prices.join(prev, ["property_code", "category", "period"], "left")
            .select("property_code", "category", "period",
                    F.col("price").alias("optimized_price"), "previous_price",
                    (F.col("price") - F.col("previous_price")).alias("difference"), "status"))


def price_limit_scenarios(kpis_at_p: DataFrame, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    """Objective, optimised revenue and infeasible count per limit pair and category.

    The scenario list is a literal exploded onto each KPI row, so every
    scenario is evaluated in the same single aggregation.
    """
    grid = F.array(*[F.struct(F.lit(float(lo)).alias("lower_factor"), F.lit(float(hi)).alias("upper_factor"))
                     for lo, hi in scenarios])
    rows = kpis_at_p.withColumn("s", F.explode(grid)).select("*", "s.lower_factor", "s.upper_factor")
    b = rows.select(
        "lower_factor", "upper_factor", "category", "total_units",
        F.col("occupancy_pct").alias("weight"),
        F.greatest(F.lit(0.0), F.col("lower_factor") * F.col("market_price")).alias("lower"),
        (F.col("upper_factor") * F.col("market_price")).alias("upper"))
    p = optimize_prices(b)
    share = F.col("total_units") * F.col("weight") * F.lit(0.01)
    return (p.groupBy("lower_factor", "upper_factor", "category")
            .agg(F.coalesce(F.sum(F.col("weight") * F.col("price")), F.lit(0.0)).alias("objective"),
                 F.sum(F.coalesce(F.col("price"), F.lit(0.0)) * share).alias("optimized_revenue"),
                 F.count_if(F.col("status") == "infeasible").alias("infeasible")))


def price_position(kpis_with_comp: DataFrame) -> DataFrame:
    """Charged price against the competitor price, where both are known (non-zero)."""
    return (kpis_with_comp.filter((F.col("comp_price") > 0) & (F.col("current_price") > 0))
            .select("property_code", "category", "period", "current_price", "comp_price",
                    (F.col("current_price") - F.col("comp_price")).alias("gap"),
                    (F.col("current_price") / F.col("comp_price")).alias("ratio"),
                    (F.col("current_price") > F.col("comp_price")).alias("above")))
