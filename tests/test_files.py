"""Snapshot files: discovery, row order across split files, round trips."""

import datetime as dt
import tempfile

import pandas as pd
import pytest

from stallsight.functions.columns import parse_lease_date
from stallsight.operators import kpis as K

SCHEMA = "Code string, Description string, `Market Rent` double, `Current Rent` double, `Lease From` string, `Lease To` string"


def _write_csvs(folder, n_rows=3000):
    # Made-up rent-roll lines; the code column records the original line number.
    for name in ["2023 Jun.csv", "2023 May.csv", "notes.csv"]:
        rows = pd.DataFrame({"Code": [f"{name[:8]}-{i:05d}" for i in range(1, n_rows + 1)],
                             "Description": ["Indoor Stall, Level 1" if i % 7 == 0 else "Outdoor Stall"
                                             for i in range(n_rows)],
                             "Market Rent": [50.0] * n_rows, "Current Rent": [45.0] * n_rows,
                             "Lease From": ["2023-01-01"] * n_rows, "Lease To": [""] * n_rows})
        rows.to_csv(f"{folder}/{name}", index=False)


def test_append_periods_takes_each_month_from_one_history(spark):
    cols = ", ".join(f"{c} {'bigint' if c in K.COUNT_METRICS else 'double'}" for c in K.KPI_METRICS)
    schema = f"property_code string, category string, period date, {cols}"
    one = spark.createDataFrame([("p1", "Storage", dt.date(2023, 5, 1), 1, 1, 1.0, 0, 0, 1.0, 1.0, 0.0, 0.0)], schema)
    two = spark.createDataFrame([("p1", "Storage", dt.date(2023, 5, 1), 9, 9, 9.0, 9, 9, 9.0, 9.0, 9.0, 9.0),
                                 ("p2", "Storage", dt.date(2023, 6, 1), 2, 2, 2.0, 0, 0, 2.0, 2.0, 0.0, 0.0),
                                 ("p3", "Storage", dt.date(2023, 5, 1), 3, 3, 3.0, 0, 0, 3.0, 3.0, 0.0, 0.0)], schema)
    got = {r["property_code"]: r["total_units"] for r in K.append_periods(one, two).collect()}
    assert got == {"p1": 1, "p2": 2}


def test_category_panel_and_fill(spark):
    from stallsight.operators import panel as W
    cols = ", ".join(f"{c} {'bigint' if c in K.COUNT_METRICS else 'double'}" for c in K.KPI_METRICS)
    schema = f"property_code string, category string, period date, {cols}"
    rows = [("p1", "Storage", dt.date(2023, 5, 1), None, 1, None, 0, 0, 1.0, None, 0.0, 0.0),
            ("p1", "Indoor Parking", dt.date(2023, 5, 1), 1, 1, 1.0, 0, 0, 1.0, 1.0, 0.0, 0.0)]
    df = W.fill_missing_metrics(spark.createDataFrame(rows, schema))
    got = W.category_panel(df, "Storage").first()
    assert got["total_units"] == 0 and got["occupancy_pct"] == 0.0 and got["current_price"] == 0.0
    assert W.category_panel(df, "Storage").columns == ["property_code", "period", *K.KPI_METRICS]


def test_dates_and_a_following_line_end(spark):
    rows = spark.createDataFrame([("2023-01-01",), ("2023-01-01\n",), ("1/2/2023\n",)], "t string")
    assert [r[0] for r in rows.select(parse_lease_date(rows.t)).collect()] == [dt.date(2023, 1, 1), None, None]
