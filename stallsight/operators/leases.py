"""Per-lease derived values and the reports built directly on lease rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallsight.functions import columns as C

FLAG_COLUMNS = ["term_months", "occupied", "future_move_in", "imminent_move_in",
                "recent_move_in", "moving_out"]


def lease_flags(leases: DataFrame) -> DataFrame:
    """Adds lease term (days / 30.4) and the 0/1 occupancy and move flags.

    ``d`` is days from lease start to the report month, ``e`` days from the
    report month to lease end.  Occupied means a known, non-zero term: open
    ended and zero-length leases are not occupied, whatever the report date.
    Ending counts every lease with ``e <= 91``, including long-ended ones.
    """
    d = F.datediff(F.col("period"), F.col("lease_from"))
    e = F.datediff(F.col("lease_to"), F.col("period"))
    term = F.datediff(F.col("lease_to"), F.col("lease_from")) / F.lit(C.DAYS_PER_MONTH)
    return leases.withColumns({
        "term_months": term,
        "occupied": C.flag(term != 0),
        "future_move_in": C.flag(d < 0),
        "imminent_move_in": C.flag((d >= -C.IMMINENT_DAYS) & (d <= -1)),
        "recent_move_in": C.flag((d >= 1) & (d <= C.RECENT_DAYS)),
        "moving_out": C.flag(e <= C.ENDING_DAYS),
    })


def expiring_units(leases: DataFrame, horizon_days: int = C.ENDING_DAYS) -> DataFrame:
    """Unit lines whose lease ends within the horizon after their report month began."""
    days_left = F.datediff(F.col("lease_to"), F.col("period"))
    return (leases.withColumn("days_left", days_left.cast("int"))
            .filter((F.col("days_left") >= 0) & (F.col("days_left") <= horizon_days))
            .select("upload_id", "row_no", "portfolio", "period", "property_code", "unit_code",
                    "category", "lease_to", "days_left"))


def lease_expiry_schedule(leases: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Leases expiring in each of the next ``months_ahead`` calendar months, per report month."""
    expiry = F.trunc(F.col("lease_to"), "month")
    ahead = F.months_between(expiry, F.col("period")).cast("int")
    return (leases.filter(F.col("lease_to").isNotNull())
            .withColumn("expiry_month", expiry)
            .filter((ahead >= 1) & (ahead <= months_ahead))
            .groupBy("property_code", "category", "period", "expiry_month")
            .agg(F.count("*").alias("leases")))


def upcoming_move_ins(flagged: DataFrame) -> DataFrame:
    """Future, imminent and recent move-in totals per property, category and month."""
    return (flagged.groupBy("property_code", "category", "period")
            .agg(F.count("*").alias("units"),
                 F.sum("future_move_in").cast("long").alias("future_move_ins"),
                 F.sum("imminent_move_in").cast("long").alias("imminent_move_ins"),
                 F.sum("recent_move_in").cast("long").alias("recent_move_ins")))


def rent_to_market_gap(flagged: DataFrame) -> DataFrame:
    """How far charged rents of occupied units sit from asking rents."""
    compared = flagged.filter((F.col("occupied") == 1)
                              & F.col("market_rent").isNotNull() & (F.col("market_rent") != 0)
                              & F.col("current_rent").isNotNull() & (F.col("current_rent") != 0))
    return (compared.groupBy("property_code", "category", "period")
            .agg(F.count("*").alias("units_compared"),
                 F.avg(F.col("current_rent") - F.col("market_rent")).alias("mean_gap"),
                 F.avg((F.col("current_rent") < F.col("market_rent")).cast("double"))
                 .alias("below_market_share")))


def lease_term_stats(flagged: DataFrame) -> DataFrame:
    """Count, mean, min, median and max lease term per category and month.

    Terms are whole months, so a group has few distinct ones.  All figures,
    the exact median too, come from the count of each.
    """
    counts = (flagged.filter(F.col("term_months").isNotNull())
              .groupBy("category", "period", "term_months").agg(F.count("*").alias("n")))
    term, n = F.col("term_months"), F.col("n")
    return (counts.groupBy("category", "period")
            .agg(F.sum(n).alias("leases"), (F.sum(term * n) / F.sum(n)).alias("mean_term"), F.min(term).alias("min_term"),
                 F.percentile(term, F.lit(0.5), n).alias("median_term"), F.max(term).alias("max_term")))


def new_properties_by_period(properties: DataFrame) -> DataFrame:
    """The first period in which each portfolio's reports print each property."""
    return (properties.groupBy("portfolio", "property_code")
            .agg(F.min("period").alias("first_period")))


def properties_missing_from_latest(properties: DataFrame) -> DataFrame:
    """Properties printed in the month before a portfolio's latest report but not in it.

    These are the properties last printed in exactly that month.
    """
    last = properties.groupBy("portfolio", "property_code").agg(F.max("period").alias("previous_period"))
    latest = last.groupBy("portfolio").agg(F.max("previous_period").alias("latest_period"))
    return (last.join(latest, "portfolio")
            .filter(F.col("previous_period") == F.add_months("latest_period", -1))
            .select("portfolio", "property_code", "previous_period", "latest_period"))


def portfolio_kpi_rollup(flagged: DataFrame) -> DataFrame:
    """Unit counts and occupancy per portfolio and for the whole estate.

    Both levels come from one ``rollup`` over (category, period, portfolio),
    so the lease rows are shuffled once and pre-aggregated map-side.
    """
    agg = (flagged.rollup("category", "period", "portfolio")
           .agg(F.count("*").alias("total_units"),
                F.sum("occupied").cast("long").alias("occupied_units"),
                F.grouping_id().alias("gid")))
    levels = agg.filter(F.col("gid").isin(0, 1)).withColumn(
        "level", F.when(F.col("gid") == 0, "portfolio").otherwise("all"))
    return levels.select("level", "portfolio", "category", "period", "total_units", "occupied_units",
                         C.pct(F.col("occupied_units"), F.col("total_units")).alias("occupancy_pct"))
