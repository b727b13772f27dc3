"""Workbook uploads as Spark tables of cells.

A workbook is a set of sheets; each sheet is rows of text cells: ``(workbook, sheet_index,
sheet_name, row_index, cells)``. ``read_workbooks`` decodes ``.xlsx`` files into that shape on
the executors (one file per task; scale comes from many files). Everything after that is
DataFrame work: finding each sheet's header row among its first four rows, mapping cells to
header names and typing them.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "workbook string, sheet_index int, sheet_name string, row_index bigint, cells array<string>"

HEADER_ROWS = 4  # a header must be among the first four rows of a sheet
HEADER_MARKER = "id"  # the header's first cell contains this text, case-sensitively
SERIAL_DAY_ZERO = "1899-12-30"  # spreadsheet serial day numbers count from this date

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


# ---------------------------------------------------------------- decoding .xlsx files


def _column_number(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _cell_text(cell, shared: list[str]) -> str:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return ""
    text = value.text
    if kind == "s":
        return shared[int(text)]
    if kind in ("str", "b", "e"):
        return text
    try:
        number = float(text)
    except ValueError:
        return text
    return str(int(number)) if number.is_integer() else text


def decode_xlsx(path: str, content: bytes) -> list[tuple]:
    """Rows of every sheet of one ``.xlsx`` file, in workbook order.

    A row spans up to its last cell element; cells missing before it become empty strings, and
    rows missing from the file are blank rows (empty arrays).
    """
    rows: list[tuple] = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for index, sheet in enumerate(book.find("m:sheets", _NS)):
            target = targets[sheet.get(_REL_NS)].lstrip("/")
            target = target if target.startswith("xl/") else f"xl/{target}"
            data = ElementTree.fromstring(z.read(target)).find("m:sheetData", _NS)
            next_row = 0
            for row in data.findall("m:row", _NS) if data is not None else []:
                r = int(row.get("r", next_row + 1)) - 1
                while next_row < r:  # rows missing from the file are blank rows
                    rows.append((path, index, sheet.get("name"), next_row, []))
                    next_row += 1
                cells: dict[int, str] = {}
                for pos, cell in enumerate(row.findall("m:c", _NS)):
                    ref = cell.get("r")
                    cells[_column_number(ref) if ref else pos] = _cell_text(cell, shared)
                width = max(cells) + 1 if cells else 0
                rows.append((path, index, sheet.get("name"), r, [cells.get(i, "") for i in range(width)]))
                next_row = r + 1
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["workbook", "sheet_index", "sheet_name", "row_index", "cells"]
    for batch in batches:
        out: list[tuple] = []
        for path, content in zip(batch["path"], batch["content"]):
            out.extend(decode_xlsx(path, bytes(content)))
        yield pd.DataFrame(out, columns=cols)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Cell rows of every ``.xlsx`` file under ``path``, decoded on the executors."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return files.select("path", "content").mapInPandas(_decode_batches, CELL_SCHEMA)


# ---------------------------------------------------------------- headers


def _sheet_keys() -> list[str]:
    return ["workbook", "sheet_index"]


def header_rows(rows: DataFrame) -> DataFrame:
    """Per sheet, the least row among the first four whose first cell contains the marker.

    Only those four rows per sheet are aggregated, so the work is independent of sheet length.
    """
    first = F.try_element_at(F.col("cells"), F.lit(1))
    candidates = rows.filter((F.col("row_index") < HEADER_ROWS) & first.contains(HEADER_MARKER))
    pick = F.min_by(F.struct("sheet_name", "row_index", "cells"), F.col("row_index"))
    return candidates.groupBy(*_sheet_keys()).agg(pick.alias("_h")).select(
        "workbook",
        "sheet_index",
        F.col("_h.sheet_name").alias("sheet_name"),
        F.col("_h.row_index").alias("header_row"),
        F.col("_h.cells").alias("header"),
    )


def header_errors(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Sheets without a header in their first four rows (``headers`` if already found)."""
    found = header_rows(rows) if headers is None else headers
    sheets = rows.select("workbook", "sheet_index", "sheet_name").distinct()
    return sheets.join(found.select(*_sheet_keys()), _sheet_keys(), "left_anti")


# ---------------------------------------------------------------- typed sheets


def _int_text(c: Column) -> Column:
    """Integer text, accepting a trailing ``.0`` as written by spreadsheets."""
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.0+)?$"), F.regexp_replace(c, r"\.0+$", ""))


def typed_cell(c: Column, dtype: str) -> Column:
    """Type one cell's text: empty is null; integers accept ``.0``; dates are ISO or serial days."""
    c = F.when(c != "", c)
    if dtype in ("bigint", "int"):
        return _int_text(c).try_cast(dtype)
    if dtype.startswith("decimal"):
        return c.try_cast(dtype)
    if dtype == "date":
        serial = _int_text(c).try_cast("int")
        return F.coalesce(
            F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date")),
            F.when(serial.isNotNull(), F.date_add(F.lit(SERIAL_DAY_ZERO).cast("date"), serial)),
        )
    return c


def data_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows below each sheet's header that hold at least one non-empty cell, with the header."""
    h = headers.select("workbook", "sheet_index", "header_row", "header")
    return (
        rows.join(h, ["workbook", "sheet_index"])
        .filter((F.col("row_index") > F.col("header_row")) & F.exists("cells", lambda x: x != ""))
        .select("workbook", "sheet_index", "row_index", "cells", "header")
    )


def typed_sheet(data: DataFrame, sheet_index: int, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed data rows of one sheet position across workbooks.

    ``columns`` maps a header name to (target column, type); a header name missing from a
    workbook gives a null column.
    """
    cols = [F.col("workbook"), F.col("row_index")]
    for name, (target, dtype) in columns.items():
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        cell = F.when(pos > 0, F.try_element_at(F.col("cells"), pos))
        cols.append(typed_cell(cell, dtype).alias(target))
    return data.filter(F.col("sheet_index") == sheet_index).select(*cols)


def sheet_data(
    rows: DataFrame, headers: DataFrame, sheet_index: int, columns: dict[str, tuple[str, str]]
) -> DataFrame:
    """Typed data rows of one sheet position: ``data_rows`` then ``typed_sheet``."""
    return typed_sheet(data_rows(rows.filter(F.col("sheet_index") == sheet_index), headers), sheet_index, columns)
