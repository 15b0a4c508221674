"""Reading line exports saved as workbooks (.xlsx).

The files are listed and loaded by Spark's ``binaryFile`` source, one row per
file, and parsed inside the tasks with the standard library (a workbook is a
zip of XML parts), so files are read in parallel across the cluster. Only the
first sheet is read; its first row is the header. Each file's headers are
resolved to the canonical columns in the task, and every data row is emitted
as the 13 canonical columns in raw text, which the loader then parses with the
same rules as every other text export. A workbook cannot be split, so
parallelism comes from the number of files.

The legacy binary ``.xls`` format is listed but not decoded: such files give
no rows.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.schema import HEADER_ALIASES

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)
_DAY_COUNT = re.compile(r"\d+(\.\d+)?")

CANONICAL = list(HEADER_ALIASES)
_SALE_DATE = CANONICAL.index("Date_Of_Sale")
WORKBOOK_ROWS_SCHEMA = ", ".join(
    ["file_name string", "row_no int"] + [f"`{c}` string" for c in CANONICAL]
)


def _column_index(ref: str | None, following: int) -> int:
    """Column of a cell from its reference; cells without a usable one follow the cell before."""
    letters = re.match(r"[A-Z]{1,3}(?=[0-9])", ref or "")
    if not letters:
        return following
    index = 0
    for ch in letters.group(0):
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iter(f"{_MAIN}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "dy")
    xfs = root.find(f"{_MAIN}cellXfs")
    styles = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fmt_id = int(xf.get("numFmtId", "0"))
        if fmt_id in _DATE_FORMAT_IDS or custom.get(fmt_id, False):
            styles.add(i)
    return styles


def _first_sheet(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def day_of_number(number: float) -> dt.datetime | None:
    """The moment that a day count stands for, or None outside the calendar."""
    try:
        return _EPOCH + dt.timedelta(days=number)
    except (OverflowError, ValueError):
        return None


def sale_date_text(text: str | None) -> str | None:
    """The text of a sale date; a plain number is a day count, of which the time of day is dropped."""
    if text is None or not _DAY_COUNT.fullmatch(text):
        return text
    moment = day_of_number(float(text))
    return moment and moment.date().isoformat()


def _number_text(value: str, as_date: bool) -> str:
    """A number as plain digits, or as a date where the cell shows one. Anything else stays as it is."""
    try:
        number = float(value)
    except ValueError:
        return value
    moment = day_of_number(number) if as_date else None
    if moment:
        return moment.strftime("%Y-%m-%d" if moment.time() == dt.time(0) else "%Y-%m-%d %H:%M:%S")
    if not math.isfinite(number):
        return value
    return str(int(Decimal(value))) if number.is_integer() else format(Decimal(repr(number)), "f")


def _cell_text(cell: ElementTree.Element, strings: list[str], dates: set[int]) -> str | None:
    """The text of one cell; absent values and errors are None."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
    value = cell.findtext(f"{_MAIN}v")
    if not value or kind == "e":
        return None
    if kind == "s":
        return strings[int(value)] if value.isdecimal() and int(value) < len(strings) else None
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    if kind == "d":
        # ISO 8601: a date, alone or with a time.
        date, _, time = value.partition("T")
        return f"{date} {time[:8]}" if time[:8].strip("0:") else date
    if kind == "str":
        return value
    return _number_text(value, cell.get("s", "0") in dates)


def workbook_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet, row by row; empty cells and errors are None."""
    book = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(book)
    dates = {str(style) for style in _date_styles(book)}
    sheet = ElementTree.fromstring(book.read(_first_sheet(book)))
    rows = []
    for row in sheet.iter(f"{_MAIN}row"):
        cells: dict[int, str | None] = {}
        column = -1
        for cell in row.iter(f"{_MAIN}c"):
            column = _column_index(cell.get("r"), column + 1)
            cells[column] = _cell_text(cell, strings, dates)
        rows.append([cells.get(i) for i in range(max(cells, default=-1) + 1)])
    return rows


def _canonical_rows(file_name: str, content: bytes) -> list[tuple]:
    from tillscope.sources.files import resolve_aliases

    if not file_name.lower().endswith(".xlsx"):
        raise ValueError(f"{file_name}: the legacy .xls format can't be read; save it as .xlsx")
    rows = workbook_rows(content)
    if not rows:
        return []
    header = [h if h is not None else "" for h in rows[0]]
    chosen = resolve_aliases(header)
    positions = {c: (header.index(chosen[c]) if chosen[c] is not None else None) for c in CANONICAL}
    out = []
    for row_no, cells in enumerate(rows[1:], start=1):
        values = [
            cells[positions[c]] if positions[c] is not None and positions[c] < len(cells) else None
            for c in CANONICAL
        ]
        values[_SALE_DATE] = sale_date_text(values[_SALE_DATE])
        out.append((file_name, row_no, *values))
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_name", "row_no", *CANONICAL]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield pd.DataFrame(_canonical_rows(path, bytes(content)), columns=columns)


def scan_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every workbook under ``path`` as raw text in the 13 canonical columns.

    ``path`` may be one file or a folder; files that are no workbooks give no
    rows, and a legacy ``.xls`` file stops the load with an error naming it.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .where(F.lower(F.col("path")).rlike(r"\.xlsx?$"))
        .select("path", "content")
    )
    # The file source spreads whole files over tasks; each is parsed where it was read.
    return files.mapInPandas(_parse_batches, WORKBOOK_ROWS_SCHEMA)
