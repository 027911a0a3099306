"""Bulk decoding of uploaded ``.xlsx`` workbooks into sheet cells.

Workbooks arrive as binary files.  Spark's ``binaryFile`` source lists and
reads them, and ``mapInArrow`` decodes them on the executors.  Workbooks are
small next to what decoding them takes, so they are first dealt out evenly:
thousands of uploads decode in parallel, however few files of a table hold
them (one workbook cannot be split).  An ``.xlsx`` file is a zip of XML parts; the decoder reads the
sheet list, shared strings, inline strings and cached cell values, which is
all a rent roll or price book needs.  Formulas are not evaluated.  Numbers
formatted as dates are given as dates.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import lru_cache
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "source_file string, sheet_no int, sheet string, row_no int, cells array<string>, numbers array<double>"
#: Rows that a decoder hands to Spark at a time.
PIECE = 10_000
#: Most workbooks that one task decodes, if there are enough for every core.
FILES_AT_ONCE = 100

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_NAMES = ["source_file", "sheet_no", "sheet", "row_no", "cells", "numbers"]
_TYPES = [pa.int32(), pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.float64())]
_REF = re.compile(r"^([A-Z]+)(\d+)$")
# Whole tags are found much faster than prefixed ones.
_ROW, _CELL, _VALUE, _INLINE = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "is"))


@lru_cache(1000)
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    # Built-in formats 14 to 22 and 45 to 47 are dates and times; own formats are if letters of dates are left without quoted text.
    dates = {*map(str, (*range(14, 23), *range(45, 48)))}
    for f in root.findall("m:numFmts/m:numFmt", _NS):
        if re.search("[ymdhs]", re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode") or "").lower()):
            dates.add(f.get("numFmtId"))
    return {str(k) for k, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if xf.get("numFmtId") in dates}


@lru_cache(100_000)
def _date_text(serial: float) -> str:
    """A day number of the 1900 date system as text; a whole day has no time."""
    at = datetime(1899, 12, 30) + timedelta(seconds=round(serial * 86400))
    return at.strftime("%Y-%m-%d" if serial == int(serial) else "%Y-%m-%d %H:%M:%S")


def decode_xlsx(content: bytes) -> Iterator[tuple[int, str, int, list, list]]:
    """``(sheet_no, sheet, row_no, cells, numbers)`` for every non-empty row of every sheet, counted from 0.

    ``cells`` holds every cell as text, ``numbers`` the value of cells that are numbers and no dates.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names, date_styles, shared = set(z.namelist()), _date_styles(z), []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS):
                target = rel.get("Target").lstrip("/")
                rels[rel.get("Id")] = target if target.startswith("xl/") else f"xl/{target}"

        def value(c: ElementTree.Element) -> tuple[str | None, float | None]:
            kind, v = c.get("t"), c.find(_VALUE)
            if kind == "inlineStr":
                text = c.find(_INLINE)
                return (None if text is None else _text(text)), None
            if v is None or v.text is None:
                return None, None
            if kind == "s":
                return shared[int(v.text)], None
            if kind in (None, "n"):
                number = float(v.text)
                return (_date_text(number), None) if c.get("s") in date_styles else (v.text, number)
            return v.text, None

        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for sheet_no, sheet in enumerate(book.findall("m:sheets/m:sheet", _NS)):
            part = rels.get(sheet.get(f"{{{_NS['r']}}}id"))
            if part not in names:
                continue
            row_no = -1
            with z.open(part) as stream:
                for _, row in ElementTree.iterparse(stream):
                    if row.tag != _ROW:
                        continue
                    row_no = int(row.get("r", row_no + 2)) - 1
                    cells, at = {}, -1
                    for c in row.findall(_CELL):
                        ref = _REF.match(c.get("r") or "")
                        at = _column_index(ref.group(1)) if ref else at + 1
                        cells[at] = value(c)
                    if cells:
                        both = [cells.get(i, (None, None)) for i in range(max(cells) + 1)]
                        yield sheet_no, sheet.get("name"), row_no, [t for t, _ in both], [n for _, n in both]
                    row.clear()


def _decode_batches(batches):
    """One file at a time; a file counts as damaged as a whole, whatever its decoding stops at."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            try:
                rows = list(decode_xlsx(content.as_py()))
            except Exception:  # a damaged file can fail in any part of the decoder
                rows = [(None, None, -1, None, None)]
            for k in range(0, len(rows), PIECE):
                columns = list(zip(*rows[k:k + PIECE], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(columns[0]), pa.string()),
                     *(pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True))], names=_NAMES)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Sheet cells of binary workbook files (``path``, ``content`` as from ``binaryFile``).

    A file that is not a readable workbook yields one row with a null sheet,
    so a bad upload is reported rather than stopping the batch.
    """
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-files.count() // FILES_AT_ONCE))
    return files.select("path", "content").repartition(tasks).mapInArrow(_decode_batches, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, path_glob: str) -> DataFrame:
    """Decode every workbook matching ``path_glob``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path_glob)
    return decode_workbooks(files)
