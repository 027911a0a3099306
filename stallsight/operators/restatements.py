"""Which KPI values changed when a month was uploaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallsight.operators import leases as L
from stallsight.operators import reports as R
from stallsight.operators.kpis import KPI_METRICS, monthly_kpis

#: Values that differ by less than this share of the larger one are equal.
TOLERANCE = 1e-9


def replacements(periods: DataFrame) -> DataFrame:
    """(upload_id, replaced_upload_id, portfolio, period) for every valid upload but a month's first."""
    order = Window.partitionBy("portfolio", "period").orderBy("uploaded_at", "upload_id")
    return (periods.select("upload_id", F.lag("upload_id").over(order).alias("replaced_upload_id"), "portfolio", "period")
            .filter(F.col("replaced_upload_id").isNotNull()))


def kpi_restatement_log(rent_roll_rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """One row per replacing upload, property, category and KPI whose value changed.

    Each upload's KPIs come from its own lines.  ``replaced`` comes from
    :func:`replacements`; only the lines of its uploads are read.  Both
    uploads' values are brought together by one aggregate instead of a join,
    so a property that only one of them prints needs no special case.
    """
    both = F.explode(F.array(*(F.struct(F.col(c).alias("upload_id"), "portfolio", "period") for c in ("upload_id", "replaced_upload_id"))))
    uploads = replaced.select(both.alias("u")).select("u.*").distinct()
    lines = R.line_class(R.report_lines(rent_roll_rows, uploads))
    printed = R.header_lines(rent_roll_rows, uploads).select("upload_id", "period", F.col("header_code").alias("property_code"))
    kpis = monthly_kpis(L.lease_flags(R.lease_rows(lines)), printed, per=["upload_id"]).select(
        F.col("upload_id").alias("of"), "property_code", "category", F.struct(*(F.col(m).cast("double").alias(m) for m in KPI_METRICS)).alias("values"))
    sides = replaced.select("upload_id", "replaced_upload_id", "portfolio", "period", F.explode(F.array(
        F.struct(F.col("upload_id").alias("of"), F.lit(True).alias("is_new")),
        F.struct(F.col("replaced_upload_id").alias("of"), F.lit(False).alias("is_new")))).alias("s")).select("*", "s.*").drop("s")
    keys = ["upload_id", "replaced_upload_id", "portfolio", "period", "property_code", "category"]
    pairs = sides.join(kpis, "of").groupBy(*keys).agg(
        F.max(F.when(~F.col("is_new"), F.col("values"))).alias("old"), F.max(F.when(F.col("is_new"), F.col("values"))).alias("new"))
    each = F.inline(F.array(*(F.struct(F.lit(m).alias("kpi"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value"))
                              for m in KPI_METRICS)))
    old, new = F.col("old_value"), F.col("new_value")
    same = F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    return pairs.select(*keys, each).filter(~F.coalesce(same, F.lit(False)))
