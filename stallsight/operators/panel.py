"""Wide KPI panels: the export layout, and reading such a panel back into rows.

A panel holds one category: a row per property, the competitor price of
each year, then nine columns per month named ``<metric> (<yyyyMon>)
(<category>)`` in date order.  The month list and competitor years are
metadata (a few dozen values) and are the only things brought to the
driver; the pivot itself is one conditional aggregation by property.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallsight.functions import columns as C
from stallsight.operators.kpis import COUNT_METRICS, KPI_METRICS

# Panel column labels of the nine KPIs, in panel order.
METRIC_LABELS = {
    "total_units": "Total Units",
    "occupied_units": "Occupied",
    "occupancy_pct": "Percentage%",
    "new_leases": "New Lease",
    "ending_leases": "Ending Lease",
    "market_price": "Market Price",
    "current_price": "Current Price",
    "turnover_pct": "Lease_Turnover_Rate%",
    "ending_lease_rate_pct": "Ending_Lease_Rate%",
}
# Short category words used in competitor column names.
CATEGORY_WORDS = {C.INDOOR: "Indoor", C.OUTDOOR: "Outdoor", C.STORAGE: "Storage"}

_COLUMN = re.compile(r"^(?P<metric>.+) \((?P<label>\d{4}[A-Z][a-z]{2})\) \((?P<category>[^)]+)\)$")
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def panel_column(metric: str, period_label: str, category: str) -> str:
    return f"{METRIC_LABELS[metric]} ({period_label}) ({category})"


def comp_column(year: int, category: str) -> str:
    return f"{year} {CATEGORY_WORDS.get(category, category)} Comp price"


def _label(d) -> str:
    return f"{d.year}{_MONTHS[d.month - 1]}"


def wide_panel(kpis: DataFrame, comps: DataFrame | None, category: str) -> DataFrame:
    """One category's KPIs as a wide panel; a missing month or price is 0."""
    rows = kpis.filter(F.col("category") == category)
    periods = sorted(r["period"] for r in rows.select("period").distinct().collect())
    aggs = []
    for p in periods:
        label = _label(p)
        hit = F.col("period") == F.lit(p)
        for m in KPI_METRICS:
            aggs.append(F.coalesce(F.max(F.when(hit, F.col(m))), F.lit(0)).alias(panel_column(m, label, category)))
    wide = rows.groupBy("property_code").agg(*aggs) if aggs else rows.select("property_code").distinct()
    if comps is None:
        return wide
    cat_comps = comps.filter(F.col("category") == category)
    years = sorted(r["year"] for r in cat_comps.select("year").distinct().collect())
    if not years:
        return wide
    comp_wide = (cat_comps.groupBy("property_code")
                 .agg(*[F.max(F.when(F.col("year") == y, F.col("comp_price"))).alias(comp_column(y, category))
                        for y in years]))
    joined = wide.join(comp_wide, "property_code", "left")
    comp_cols = [F.coalesce(F.col(f"`{comp_column(y, category)}`"), F.lit(0.0)).alias(comp_column(y, category))
                 for y in years]
    return joined.select("property_code", *comp_cols, *[F.col(f"`{c}`") for c in wide.columns[1:]])


def from_wide_panel(wide: DataFrame) -> DataFrame:
    """Long KPI rows recovered from a panel's column names.

    Metric, month and category are parsed from each name; the values of one
    month become one struct, and ``inline`` turns the structs into rows.
    """
    label_to_metric = {v: k for k, v in METRIC_LABELS.items()}
    months: dict[tuple[str, str], dict[str, str]] = {}
    for name in wide.columns:
        m = _COLUMN.match(name)
        if m and m.group("metric") in label_to_metric:
            months.setdefault((m.group("label"), m.group("category")), {})[label_to_metric[m.group("metric")]] = name
    structs = []
    for (label, category), cols in sorted(months.items()):
        year, month = int(label[:4]), _MONTHS.index(label[4:]) + 1
        fields = [F.lit(category).alias("category"),
                  F.make_date(F.lit(year), F.lit(month), F.lit(1)).alias("period")]
        for metric in KPI_METRICS:
            col = F.col(f"`{cols[metric]}`") if metric in cols else F.lit(0)
            cast = "long" if metric in COUNT_METRICS else "double"
            fields.append(F.round(col).cast(cast).alias(metric) if cast == "long" else col.cast(cast).alias(metric))
        structs.append(F.struct(*fields))
    if not structs:
        raise ValueError("no KPI columns found in the panel")
    return wide.select("property_code", F.inline(F.array(*structs))).select(
        "property_code", "category", "period", *KPI_METRICS)


def category_panel(kpis: DataFrame, category: str) -> DataFrame:
    """One category's KPI rows with the nine metrics in panel order."""
    return kpis.filter(F.col("category") == category).select("property_code", "period", *KPI_METRICS)


def fill_missing_metrics(df: DataFrame, extra: tuple[str, ...] = ("comp_price",)) -> DataFrame:
    """Missing KPI values (and competitor prices) become 0, counts staying whole numbers."""
    fills = {m: 0 for m in COUNT_METRICS}
    fills.update({m: 0.0 for m in KPI_METRICS if m not in COUNT_METRICS})
    fills.update({c: 0.0 for c in extra})
    return df.fillna({k: v for k, v in fills.items() if k in df.columns})
