"""The nine monthly KPIs and the time-series views built on them.

KPI rows are keyed by ``(property_code, category, period)``.  Month-to-month
comparisons are equi-joins on ``add_months(period, -1)`` rather than ``lag``,
because report months can have gaps and a gap must not be bridged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallsight.functions import columns as C

KPI_KEY = ["property_code", "category", "period"]
KPI_METRICS = ["total_units", "occupied_units", "occupancy_pct", "new_leases", "ending_leases",
               "market_price", "current_price", "turnover_pct", "ending_lease_rate_pct"]
KPI_COLUMNS = KPI_KEY + KPI_METRICS
COUNT_METRICS = ["total_units", "occupied_units", "new_leases", "ending_leases"]


def monthly_kpis(flagged: DataFrame, properties: DataFrame,
                 categories: list[str] = C.CATEGORIES, per: list[str] | None = None) -> DataFrame:
    """Nine KPIs for every printed property, every category and every month.

    Units are pooled over portfolios.  A property printed in a month gets a
    row for each category even without units; its counts and prices are 0.
    One ``groupBy`` computes all aggregates (partial aggregation runs before
    the shuffle); the property-by-category grid is an ``explode`` of a
    literal list, not a join.  Columns named in ``per`` keep apart what would
    be pooled otherwise, such as the uploads of one month.
    """
    key = [*(per or []), *KPI_KEY]
    agg = (flagged.groupBy(*key)
           .agg(F.count("*").alias("total_units"),
                F.sum("occupied").cast("long").alias("occupied_units"),
                F.sum("recent_move_in").cast("long").alias("new_leases"),
                F.sum("moving_out").cast("long").alias("ending_leases"),
                F.mode(C.nonzero(F.col("market_rent")), True).alias("market_price"),
                F.avg(C.nonzero(F.col("current_rent"))).alias("current_price")))
    grid = (properties.select(*(per or []), "period", "property_code").distinct()
            .select(*(per or []), "property_code",
                    F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"),
                    "period"))
    full = grid.join(agg, key, "left")
    z = {m: F.coalesce(F.col(m), F.lit(0).cast("long")) for m in COUNT_METRICS}
    z.update({m: F.coalesce(F.col(m), F.lit(0.0)) for m in ("market_price", "current_price")})
    return full.select(
        *key, z["total_units"].alias("total_units"), z["occupied_units"].alias("occupied_units"),
        C.pct(z["occupied_units"], z["total_units"]).alias("occupancy_pct"),
        z["new_leases"].alias("new_leases"), z["ending_leases"].alias("ending_leases"),
        z["market_price"].alias("market_price"), z["current_price"].alias("current_price"),
        C.pct(z["ending_leases"], z["total_units"]).alias("turnover_pct"),
        C.pct(z["market_price"], z["total_units"]).alias("ending_lease_rate_pct"))


def latest_period(kpis: DataFrame, order: str = "calendar") -> DataFrame:
    """One row ``(period, label)``: the month the model and pricing work on.

    ``calendar`` takes the latest date; ``label`` the greatest text label
    (``2023May`` beats ``2023Jun``), which is how month names sort as text.
    """
    periods = kpis.select("period").distinct().withColumn("label", C.period_label(F.col("period")))
    if order == "calendar":
        pick = periods.agg(F.max("period").alias("period"))
    elif order == "label":
        pick = periods.agg(F.max_by("period", "label").alias("period"))
    else:
        raise ValueError(f"unknown order {order!r}")
    return pick.select("period", C.period_label(F.col("period")).alias("label"))


def rows_at_period(kpis: DataFrame, period=None) -> DataFrame:
    """KPI rows of one period: a date or text, a one-row ``period`` DataFrame, or the latest."""
    if period is None:
        period = latest_period(kpis)
    if isinstance(period, DataFrame):
        return kpis.join(period.select("period"), "period", "left_semi")
    return kpis.filter(F.col("period") == F.lit(period).cast("date"))


def _shifted(kpis: DataFrame, cols: dict[str, str], months: int) -> DataFrame:
    """The KPI rows keyed ``months`` later, with ``cols`` renamed."""
    return kpis.select("property_code", "category",
                       F.add_months("period", months).alias("period"),
                       *[F.col(src).alias(dst) for src, dst in cols.items()])


def previous_month_prices(kpis: DataFrame) -> DataFrame:
    """Each KPI row with the current price of the exact previous calendar month."""
    prev = _shifted(kpis, {"current_price": "previous_price"}, 1)
    return (kpis.select(*KPI_KEY, "current_price")
            .join(prev, KPI_KEY, "left")
            .select(*KPI_KEY, "current_price",
                    F.add_months("period", -1).alias("previous_period"), "previous_price"))


def kpi_month_over_month(kpis: DataFrame) -> DataFrame:
    """Occupancy and unit-count change from the exact previous calendar month."""
    prev = _shifted(kpis, {"occupancy_pct": "prev_occupancy_pct", "total_units": "prev_total_units"}, 1)
    return (kpis.select(*KPI_KEY, "occupancy_pct", "total_units")
            .join(prev, KPI_KEY, "left")
            .select(*KPI_KEY, "occupancy_pct", "prev_occupancy_pct",
                    (F.col("occupancy_pct") - F.col("prev_occupancy_pct")).alias("occupancy_change"),
                    "total_units", "prev_total_units",
                    (F.col("total_units") - F.col("prev_total_units")).alias("units_change")))


def occupancy_moving_average(kpis: DataFrame, months: int = 3) -> DataFrame:
    """Trailing mean occupancy over calendar months; absent months are skipped.

    A range frame over the month number covers exactly the calendar months,
    whatever gaps the history has.
    """
    month_no = F.year("period") * 12 + F.month("period")
    w = (Window.partitionBy("property_code", "category").orderBy("month_no")
         .rangeBetween(-(months - 1), 0))
    return (kpis.select(*KPI_KEY, "occupancy_pct").withColumn("month_no", month_no)
            .select(*KPI_KEY, "occupancy_pct",
                    F.avg("occupancy_pct").over(w).alias("avg_occupancy_3m"),
                    F.count("*").over(w).cast("int").alias("months_used")))


def vacancy_streaks(kpis: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar months with units but none occupied.

    Gaps-and-islands: among vacant months of a property and category,
    month number minus row number is constant along a run of consecutive
    months, so it identifies the run.
    """
    vacant = (kpis.filter((F.col("total_units") > 0) & (F.col("occupied_units") == 0))
              .select("property_code", "category", "period",
                      (F.year("period") * 12 + F.month("period")).alias("month_no")))
    w = Window.partitionBy("property_code", "category").orderBy("month_no")
    return (vacant.withColumn("run", F.col("month_no") - F.row_number().over(w))
            .groupBy("property_code", "category", "run")
            .agg(F.min("period").alias("start_period"), F.max("period").alias("end_period"),
                 F.count("*").cast("int").alias("months"))
            .drop("run"))


def append_periods(*histories: DataFrame) -> DataFrame:
    """Accumulate KPI histories by month; a month is taken whole from the first history that has it.

    Rows keep their keys, so a changed property list cannot shift numbers
    between properties.
    """
    tagged = reduce(DataFrame.unionByName, (
        h.select(*KPI_COLUMNS, F.lit(rank).alias("_rank")) for rank, h in enumerate(histories)))
    first = tagged.groupBy("period").agg(F.min("_rank").alias("_rank"))
    return tagged.join(first, ["period", "_rank"]).select(*KPI_COLUMNS)
