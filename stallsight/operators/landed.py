"""Reports and price books read from the cells of landed workbooks.

Both come out in the layout of the raw tables, so the rules for uploads,
report lines and competitor prices apply to them unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallsight.functions import columns as C
from stallsight.operators.uploads import validate_uploads
from stallsight.sources.workbooks import decode_workbooks

#: Rows, from 0, that hold the headers of a price book's sheets.
BOOK_HEADERS = {C.PARKING_SHEET: 2, C.STORAGE_SHEET: 1}
#: Sheet, words in the header and category of each kind of price column, in the order of a book's start years.
BOOK_PRICES = [(C.PARKING_SHEET, "Average Garage", C.INDOOR), (C.PARKING_SHEET, "Average Surface", C.OUTDOOR),
               (C.STORAGE_SHEET, "Average Charge", C.STORAGE)]


def workbook_cells(files: DataFrame) -> DataFrame:
    """Decoded rows of ``files`` (file_id, content), keyed by ``upload_id``; a damaged file has one row without a sheet."""
    cells = decode_workbooks(files.select(F.col("file_id").cast("string").alias("path"), "content"))
    return cells.withColumn("source_file", F.col("source_file").cast("long")).withColumnRenamed("source_file", "upload_id")


def workbook_manifest(files: DataFrame, cells: DataFrame) -> DataFrame:
    """The files in the layout of the upload manifest, with the header cells found in them."""
    is_header = (F.col("kind") == "rent_roll") & (F.col("sheet_no") == 0) & (F.col("row_no") == 0)
    for sheet, row_no in BOOK_HEADERS.items():
        is_header |= (F.col("kind") == "price_book") & (F.col("sheet") == sheet) & (F.col("row_no") == row_no)
    known = files.select(F.col("file_id").alias("upload_id"), "portfolio", "file_name", "kind", "uploaded_at", "year_inputs")
    sheets = cells.join(known.select("upload_id", "kind"), "upload_id").where(is_header).groupBy("upload_id").agg(
        F.collect_list(F.struct(F.col("sheet").alias("name"), F.col("row_no").alias("header_row"), "cells")).alias("sheets"))
    return known.join(sheets, "upload_id", "left")


def set_aside(manifest: DataFrame, cells: DataFrame) -> DataFrame:
    """(upload_id, kind, reason) of files that can't be opened or break a rule for uploads."""
    damaged = cells.where("sheet is null").select("upload_id", F.lit("unreadable").alias("damage"))
    return validate_uploads(manifest).join(damaged, "upload_id", "left").where("not ok or damage is not null").select(
        "upload_id", "kind", F.coalesce("damage", "reason").alias("reason"))


def report_rows(cells: DataFrame) -> DataFrame:
    """Printed lines below the header of each workbook's first sheet, whatever order its columns stand in.

    ``filled`` is set where any cell besides the code has content, as only
    property headers have none.  Empty text counts as an empty cell.
    """
    first = cells.where("sheet_no = 0")
    headers = first.where("row_no = 0").select("upload_id", F.col("cells").alias("header"))
    place = lambda name: (F.array_position("header", name) - 1).cast("int")
    text = lambda name: F.nullif(F.get("cells", place(name)), F.lit(""))
    number = lambda name: F.get("numbers", place(name))
    others = F.filter("cells", lambda cell, at: (F.coalesce(cell, F.lit("")) != "") & (at != place("Code")))
    return first.where("row_no > 0").join(headers, "upload_id").select(
        "upload_id", "row_no", text("Code").alias("code"), text("Description").alias("description"),
        number("Market Rent").alias("market_rent"), number("Current Rent").alias("current_rent"),
        text("Lease From").alias("lease_from"), text("Lease To").alias("lease_to"), F.when(F.size(others) > 0, True).alias("filled"))


def book_prices(manifest: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prices that valid books state, and the rows set aside because their property has several in a sheet.

    The first table has property_code, category, year, comp_price, upload_id
    and uploaded_at; the second upload_id, sheet, row_no and property_code.
    """
    valid = validate_uploads(manifest).where("ok and kind = 'price_book'").select("upload_id")
    books = manifest.join(valid, "upload_id").select("upload_id", "uploaded_at", "year_inputs", F.explode("sheets").alias("s")).select(
        "upload_id", "uploaded_at", "year_inputs", F.col("s.name").alias("sheet"), "s.header_row", F.col("s.cells").alias("header"))
    code = F.nullif(F.get("cells", (F.array_position("header", "Property Code") - 1).cast("int")), F.lit(""))
    rows = cells.join(books, ["upload_id", "sheet"]).where("row_no > header_row").withColumn("property_code", code).where("property_code is not null")
    copies = rows.groupBy("upload_id", "sheet", "property_code").agg(F.count("*").alias("copies"))
    rows = rows.join(copies, ["upload_id", "sheet", "property_code"])

    def prices(words: str, category: str, kind: int) -> Column:
        columns = F.filter(F.sequence(F.lit(0), F.size("header") - 1), lambda i: F.coalesce(F.get("header", i).contains(words), F.lit(False)))
        return F.transform(columns, lambda i, k: F.struct(
            F.lit(category).alias("category"), (F.col("year_inputs")[kind].cast("int") + k).cast("int").alias("year"), F.get("numbers", i).alias("comp_price")))

    every = [F.when(F.col("sheet") == sheet, prices(words, category, kind)).otherwise(F.array()) for kind, (sheet, words, category) in enumerate(BOOK_PRICES)]
    found = rows.where("copies = 1").select("property_code", "upload_id", "uploaded_at", F.explode(F.concat(*every)).alias("p"))
    return (found.select("property_code", "p.category", "p.year", "p.comp_price", "upload_id", "uploaded_at"),
            rows.where("copies > 1").select("upload_id", "sheet", "row_no", "property_code"))
