"""Stored tables change only where new input touches them, and a stopped write changes nothing."""

from datetime import date, datetime

import pytest

from stallsight.operators import landed
from stallsight.sources.parts import PartTable
from stallsight.sources.tables import read_table

D = date


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_a_stopped_write_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    table = PartTable(spark, str(tmp_path / "t"), "name string, period date, n long")
    of = lambda rows: spark.createDataFrame(rows, "name string, period date, n long")
    why = lambda *months: spark.createDataFrame([(m, s) for m, s in months], "period date, source string")
    jan, feb, mar = (D(2024, m, 1) for m in (1, 2, 3))
    assert rows_of(table.read()) == []
    table.replace(of([("a", jan, 1), ("b", jan, 2), ("c", feb, 3)]), why((jan, "1"), (feb, "1"), (mar, "1")))
    before = table.read()
    assert rows_of(before) == [("a", jan, 1), ("b", jan, 2), ("c", feb, 3)]
    assert rows_of(table.outdated(why((jan, "1"), (feb, "2"), (mar, "1")))) == [(feb, "2")]

    with monkeypatch.context() as m:  # the rows are written, but the step that makes them visible fails
        m.setattr(table, "parts", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace(of([("x", jan, 9)]), why((jan, "2")))
    assert rows_of(table.read()) == rows_of(before)

    table.replace(of([("d", feb, 4)]), why((feb, "2"), (jan, "2")))
    assert rows_of(table.read()) == [("d", feb, 4)]
    assert rows_of(before) == [("a", jan, 1), ("b", jan, 2), ("c", feb, 3)]


LINES = ("upload_id long, row_no int, code string, description string, tenant string, market_rent double, current_rent double, "
         "lease_from string, lease_to string, remarks string")


def test_lines_and_prices_come_from_any_order_of_columns(spark):
    # Made-up sheets.
    cells = [(1, 0, "S", 0, ["Lease To", "Code", "Note", "Market Rent"], [None] * 4), (1, 0, "S", 1, [None, "Oak (p1)", ""], [None] * 3),
             (1, 0, "S", 2, ["2024-05-01", "U1", None, "50"], [None, None, None, 50.0]), (1, 1, "Notes", 1, ["x"], [None]),
             (1, 0, "S", 4, [None, "U2", "seen", "ask"], [None] * 4),
             (2, 0, "Parking Rev", 2, ["Average Garage", "Property Code", "2 Average Garage", "Average Surface"], [None] * 4),
             (2, 0, "Parking Rev", 3, ["10", "p1", "n/a", "7"], [10.0, None, None, 7.0]), (2, 0, "Parking Rev", 4, ["1", "p2"], [1.0, None]),
             (2, 0, "Parking Rev", 5, ["2", "p2"], [2.0, None]), (2, 0, "Parking Rev", 6, ["3"], [3.0]),
             (2, 1, "Storage Rev", 1, ["Property Code", "Average Charge"], [None] * 2), (2, 1, "Storage Rev", 2, ["p2", "4"], [None, 4.0]),
             (3, None, None, -1, None, None)]
    cells = spark.createDataFrame(cells, "upload_id long, sheet_no int, sheet string, row_no int, cells array<string>, numbers array<double>")
    assert rows_of(landed.report_rows(cells.where("upload_id = 1"))) == [
        (1, 1, "Oak (p1)", None, None, None, None, None, None), (1, 2, "U1", None, 50.0, None, None, "2024-05-01", True),
        (1, 4, "U2", None, None, None, None, None, True)]
    at, years = datetime(2024, 1, 1), ["2023", "2024", "2025"]
    files = spark.createDataFrame([(2, "pf", "Parking Storage Rev Final v1.xlsx", "price_book", at, years), (3, "pf", "2024 May.xlsx", "rent_roll", at, None)],
                                  "file_id long, portfolio string, file_name string, kind string, uploaded_at timestamp_ntz, year_inputs array<string>")
    manifest = landed.workbook_manifest(files, cells)
    assert rows_of(landed.set_aside(manifest, cells)) == [(3, "rent_roll", "unreadable")]
    prices, repeated = landed.book_prices(manifest, cells)
    assert rows_of(prices.drop("upload_id", "uploaded_at")) == [
        ("p1", "Indoor Parking", 2023, 10.0), ("p1", "Indoor Parking", 2024, None), ("p1", "Outdoor Parking", 2024, 7.0), ("p2", "Storage", 2025, 4.0)]
    assert rows_of(repeated) == [(2, "Parking Rev", 4, "p2"), (2, "Parking Rev", 5, "p2")]
