"""Jobs that follow leases, prices and uploads over time.

Like all jobs, each takes ``(spark, base_path)``, where ``base_path`` holds
the raw tables as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallsight.operators import forecasts
from stallsight.operators import histories as H
from stallsight.operators import repeats
from stallsight.operators import reports as R
from stallsight.operators import response
from stallsight.operators import restatements
from stallsight.plans.jobs import Portfolio
from stallsight.sources.storage import durable
from stallsight.sources.tables import read_table


def lease_histories(spark: SparkSession, base_path: str) -> DataFrame:
    """One row per lease over all monthly reports, with its first and last state."""
    return H.lease_histories(Portfolio(spark, base_path).leases)


def unit_relets(spark: SparkSession, base_path: str) -> DataFrame:
    """Days that units stood empty between two leases, and how their rent changed."""
    return H.unit_relets(lease_histories(spark, base_path))


def occupancy_by_days(spark: SparkSession, base_path: str) -> DataFrame:
    """Share of unit days let per property, category and month, next to the reported occupancy."""
    p = Portfolio(spark, base_path)
    p.outline = durable(R.report_outline(p.src.rent_roll_rows, p.current))
    p.leases = durable(p.leases)  # the KPIs come from the stored leases too
    months = p.periods.agg(F.min("period"), F.max("period")).first()
    return H.occupancy_by_days(p.leases, H.lease_histories(p.leases), p.kpis, *months)


def price_response(spark: SparkSession, base_path: str) -> DataFrame:
    """Change of occupancy in the month after a change of price, per category."""
    return response.price_response(Portfolio(spark, base_path).kpis)


def demand_aware_prices(spark: SparkSession, base_path: str, lower_factor: float = 1.0, upper_factor: float = 1.1,
                        period=None) -> DataFrame:
    """Prices of greatest expected revenue when occupancy responds to price."""
    p = Portfolio(spark, base_path)
    month = p.latest.first()["period"] if period is None else period
    prices = p.prices(lower_factor, upper_factor, period=month)
    return response.demand_aware_prices(prices, p.kpis_at(month), response.price_response(p.kpis))


def forecast_backtest(spark: SparkSession, base_path: str) -> DataFrame:
    """Error of next-month occupancy forecasts in past months, per category and month."""
    return forecasts.forecast_backtest(Portfolio(spark, base_path).kpis)


def kpi_restatement_log(spark: SparkSession, base_path: str) -> DataFrame:
    """KPI values that changed when a month was uploaded again."""
    p = Portfolio(spark, base_path)
    return restatements.kpi_restatement_log(p.src.rent_roll_rows, durable(restatements.replacements(p.periods)))


def _uploads_and_rows(spark: SparkSession, base_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    stored, pending = (read_table(spark, base_path, n) for n in ("file_uploads", "pending_uploads"))
    return (repeats.every_upload(stored, pending), read_table(spark, base_path, "rent_roll_rows"),
            read_table(spark, base_path, "pending_rows"))


def rent_roll_line_fingerprints(spark: SparkSession, base_path: str) -> DataFrame:
    """Stored and pending uploads, and the earlier upload whose lines they repeat exactly."""
    return repeats.line_fingerprints(*_uploads_and_rows(spark, base_path))


def misfiled_reports(spark: SparkSession, base_path: str, min_share: float = 0.9) -> DataFrame:
    """Uploads with nearly the same lines under different months or portfolios."""
    return repeats.misfiled_reports(*_uploads_and_rows(spark, base_path), min_share)
