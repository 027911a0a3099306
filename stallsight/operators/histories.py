"""What becomes of leases and units over the monthly reports.

A lease is a portfolio's unit with one start date, however many months report
it.  Codes compare exactly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallsight.operators.kpis import KPI_KEY

UNIT_KEY = ["portfolio", "property_code", "unit_code"]
LEASE_KEY = [*UNIT_KEY, "lease_from"]


def lease_histories(leases: DataFrame) -> DataFrame:
    """One row per lease: when it was first and last reported, and its rent and end date then.

    Months missing in between don't split a lease.  Of several lines in one
    month the first one counts.  Everything comes from one aggregate that
    starts before the shuffle; only the set of months grows, with the
    calendar.
    """
    state = F.struct("current_rent", "lease_to", "category")
    return (leases.filter(F.col("lease_from").isNotNull())
            .groupBy(*LEASE_KEY)
            .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                 F.size(F.collect_set("period")).cast("long").alias("months_reported"),
                 F.min_by(state, F.struct("period", "row_no")).alias("first"),
                 F.max_by(state, F.struct(F.col("period"), -F.col("row_no"))).alias("last"))
            .select(*LEASE_KEY, "last.category", "first_period", "last_period", "months_reported",
                    F.col("first.current_rent").alias("first_rent"), F.col("last.current_rent").alias("last_rent"),
                    F.col("first.lease_to").alias("first_lease_to"), F.col("last.lease_to").alias("last_lease_to")))


def unit_relets(histories: DataFrame) -> DataFrame:
    """Each lease with the one before it for the same unit: days empty in between and change of rent.

    Overlapping leases give negative days.  A rent of 0 or null is no rent,
    so no change is given for it.
    """
    before = Window.partitionBy(*UNIT_KEY).orderBy("lease_from")
    known = lambda c: F.when(F.col(c) != 0, F.col(c))
    return (histories
            .select(*LEASE_KEY, "category", F.lag("lease_from").over(before).alias("prev_lease_from"),
                    F.lag("last_lease_to").over(before).alias("prev_lease_to"),
                    F.lag("last_rent").over(before).alias("prev_rent"), F.col("first_rent").alias("new_rent"))
            .filter(F.col("prev_lease_from").isNotNull())
            .select(*LEASE_KEY, "category", "prev_lease_from", "prev_lease_to",
                    (F.datediff("lease_from", "prev_lease_to") - 1).alias("days_empty"), "prev_rent", "new_rent",
                    (known("new_rent") - known("prev_rent")).alias("rent_change")))


def let_days(histories: DataFrame, first: date, last: date) -> DataFrame:
    """Days of each month on which a unit was let: (*unit, period, days), months without any left out.

    A unit's leases are first merged into stretches that don't overlap, then
    cut at month ends.  Only the months from ``first`` to ``last`` are
    covered, so an endless lease makes no more rows than there are months.
    """
    end = F.coalesce("last_lease_to", F.last_day("last_period"))
    covered = (histories.filter(F.col("lease_from") <= end)
               .select(*UNIT_KEY, F.greatest("lease_from", F.lit(first)).alias("start"),
                       F.least(end, F.last_day(F.lit(last))).alias("end"))
               .filter(F.col("start") <= F.col("end")))
    order = Window.partitionBy(*UNIT_KEY).orderBy("start", "end")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # Days that an earlier lease covers are taken off the start, so no day counts twice.
    own = (covered.withColumn("done", F.max("end").over(earlier))
           .withColumn("start", F.greatest(F.col("start"), F.date_add("done", 1)))
           .filter(F.col("start") <= F.col("end")))
    months = own.select("*", F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"),
                                                  F.expr("interval 1 month"))).alias("period"))
    days = F.datediff(F.least("end", F.last_day("period")), F.greatest("start", "period")) + 1
    return months.groupBy(*UNIT_KEY, "period").agg(F.sum(days).alias("days"))


def occupancy_by_days(leases: DataFrame, histories: DataFrame, kpis: DataFrame, first: date, last: date) -> DataFrame:
    """Share of unit days let per property, category and month, next to the reported occupancy.

    A unit counts once in each month that lists it, in the category of its
    first line there.  ``first`` and ``last`` are the earliest and latest month.
    """
    units = leases.groupBy(*UNIT_KEY, "period").agg(F.min_by("category", "row_no").alias("category"))
    days = F.day(F.last_day("period"))
    total = (units.join(let_days(histories, first, last), [*UNIT_KEY, "period"], "left")
             .groupBy(*KPI_KEY)
             .agg(F.count("*").alias("units"), (F.count("*") * days).alias("unit_days"),
                  F.coalesce(F.sum("days"), F.lit(0)).cast("long").alias("let_days")))
    return (total.join(kpis.select(*KPI_KEY, "occupancy_pct"), KPI_KEY, "left")
            .select(*KPI_KEY, "units", "unit_days", "let_days",
                    (F.col("let_days") / F.col("unit_days") * 100).alias("let_pct"),
                    F.col("occupancy_pct").alias("reported_pct")))
