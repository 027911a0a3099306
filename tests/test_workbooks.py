"""The workbook decoder reads what a minimal workbook writer wrote."""

import io
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from stallsight.sources.workbooks import decode_workbooks, decode_xlsx


def _xlsx(sheets, cell=None):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names, rels = [], []
        for k, (name, rows) in enumerate(sheets, start=1):
            names.append(f'<sheet name="{escape(name)}" sheetId="{k}" r:id="rId{k}"/>')
            rels.append(f'<Relationship Id="rId{k}" Target="worksheets/s{k}.xml" Type="worksheet"/>')
            body = "".join(
                f'<row r="{r + 1}">' + (cell or "".join(
                    f'<c r="{chr(65 + i)}{r + 1}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
                    for i, v in enumerate(cells) if v is not None)) + "</row>" for r, cells in rows)
            z.writestr(f"xl/worksheets/s{k}.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/'
                       f'spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>')
        z.writestr("xl/styles.xml", '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts><numFmt numFmtId="164" '
                   'formatCode="yyyy\\-mm\\-dd hh:mm"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f'<sheets>{"".join(names)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   f'package/2006/relationships">{"".join(rels)}</Relationships>')
    return buf.getvalue()


def test_round_trip_with_gaps(spark):
    # Made-up sheet contents for the test.
    sheets = [("Sheet1", [(0, ["Code", "Description", None, "Market Rent"]), (1, ["A (p1)"]), (3, ["U1", "Indoor Stall", None, "50"])]),
              ("Storage Rev", [(1, ["Property Code", "Average Charge"])])]
    assert [r[:4] for r in decode_xlsx(_xlsx(sheets))] == [
        (0, "Sheet1", 0, ["Code", "Description", None, "Market Rent"]), (0, "Sheet1", 1, ["A (p1)"]),
        (0, "Sheet1", 3, ["U1", "Indoor Stall", None, "50"]), (1, "Storage Rev", 1, ["Property Code", "Average Charge"])]
    broken = _xlsx([("Sheet1", [(0, ["x"])])], cell='<c r="A1" t="s"><v>7</v></c>')
    files = spark.createDataFrame([("a.xlsx", _xlsx(sheets)), ("bad.xlsx", b"not a zip"), ("absent text.xlsx", broken), ("none.xlsx", None)],
                                  "path string, content binary")
    rows = decode_workbooks(files).collect()
    assert len(rows) == 7
    assert {r["source_file"] for r in rows if r["sheet"] is None} == {"bad.xlsx", "absent text.xlsx", "none.xlsx"}


def test_dates_and_numbers_are_told_apart(spark):
    cell = '<c r="A1" s="1"><v>45292</v></c><c r="B1" s="2"><v>45292.5</v></c><c r="C1"><v>45292</v></c><c r="D1" t="str"><f>A1</f><v>7</v></c>'
    (row,) = decode_xlsx(_xlsx([("S", [(0, ["x"])])], cell=cell))
    assert row[3:] == (["2024-01-01", "2024-01-01 12:00:00", "45292", "7"], [None, None, 45292.0, None])


def test_workbooks_stored_together_are_decoded_by_many_tasks(spark):
    content = _xlsx([("S", [(0, ["x"])])])
    together = spark.createDataFrame([(f"{k}.xlsx", content) for k in range(16)], "path string, content binary").coalesce(1)
    rows = decode_workbooks(together).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r["source_file"] for r in rows) == sorted(f"{k}.xlsx" for k in range(16))
    assert len({r["task"] for r in rows}) == spark.sparkContext.defaultParallelism
