"""Workbook exports load to the same lines as the equivalent CSV export."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from compare import compare_frames

from tillscope.sources.delivered import delivered_lines, parse_files, unusable_files
from tillscope.sources.files import load_sales
from tillscope.sources.workbooks import workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path: str, header: list[str], rows: list[list]) -> None:
    """Write a minimal one-sheet workbook: text as shared strings, numbers as numbers,
    dates as serial numbers with a date style."""
    strings: list[str] = []

    def cell(ref: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, dt.date):
            serial = (value - dt.date(1899, 12, 30)).days
            return f'<c r="{ref}" s="1"><v>{serial}</v></c>'
        if isinstance(value, (int, float)):
            return f'<c r="{ref}"><v>{value}</v></c>'
        strings.append(value)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'

    sheet_rows = []
    for r, values in enumerate([header] + rows, start=1):
        cells = "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(values))
        sheet_rows.append(f'<row r="{r}">{cells}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    shared = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("[Content_Types].xml", "<Types/>")
        book.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            '<sheet name="Sales" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        book.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        book.writestr("xl/worksheets/sheet1.xml", sheet)
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        book.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )


# Rows are made up for the test.
HEADER = ["Store Name", "SKU", "Qty", "Sales", "RRP", "Vendor", "Sale Date", "Till_No"]
ROWS = [
    ["North 01 ", "00123", 2, 10.5, 6, "Acme", dt.date(2024, 3, 5), "T1"],
    ["North 01 ", "00124", "abc", None, 4.25, "Acme", "2024-02-30", "T2"],
    ["South", "7", -1, -3, 3, None, "3/6/2024", None],
]


def as_csv_text(value) -> str:
    if value is None:
        return ""
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def test_workbook_cells(scratch):
    path = os.path.join(scratch, "a.xlsx")
    write_workbook(path, HEADER, ROWS)
    with open(path, "rb") as f:
        rows = workbook_rows(f.read())
    assert rows[0] == HEADER
    assert rows[1][:3] == ["North 01 ", "00123", "2"] and rows[1][6] == "2024-03-05"
    assert rows[2][3] is None and rows[3][5] is None


def test_workbook_loads_like_csv(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    write_workbook(os.path.join(folder, "store.XLSX"), HEADER, ROWS)
    csv_path = os.path.join(scratch, "store.csv")
    with open(csv_path, "w") as f:
        f.write(",".join(HEADER) + "\n")
        for row in ROWS:
            f.write(",".join(as_csv_text(v) for v in row) + "\n")
    from_book = load_sales(spark, folder, fmt="workbook")
    from_csv = load_sales(spark, csv_path)
    problems = compare_frames(from_book.toPandas(), from_csv.toPandas())
    assert not problems, "\n".join(problems)
    first = from_book.where("Item_Code = '00123'").first()
    assert first.Date_Of_Sale == dt.date(2024, 3, 5) and first.realised_unit_price == 5.25


def book_of_cells(*rows: str) -> bytes:
    """A workbook whose sheet has the given cells, row by row."""
    sheet = "".join(f"<row>{cells}</row>" for cells in rows)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>shared </t></si></sst>')
        book.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    return file.getvalue()


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>12</v></c>", "12"),
        ("<c><v>5012345678901</v></c>", "5012345678901"),
        ("<c><v>123456789012345678</v></c>", "123456789012345678"),
        ("<c><v>1.2E+3</v></c>", "1200"),
        ("<c><v>0.00001</v></c>", "0.00001"),
        ("<c><v>2.50</v></c>", "2.5"),
        ("<c><v>odd</v></c>", "odd"),
        ('<c s="1"><v>45355</v></c>', "2024-03-04"),
        ('<c s="1"><v>45355.5</v></c>', "2024-03-04 12:00:00"),
        ('<c s="1"><v>20240304</v></c>', "20240304"),
        ('<c s="x"><v>45355</v></c>', "45355"),
        ('<c t="d"><v>2024-03-04</v></c>', "2024-03-04"),
        ('<c t="d"><v>2024-03-04T00:00:00.000Z</v></c>', "2024-03-04"),
        ('<c t="d"><v>2024-03-04T08:30:00</v></c>', "2024-03-04 08:30:00"),
        ('<c t="e"><v>#REF!</v></c>', None),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ('<c t="s"><v>0</v></c>', "shared "),
        ('<c t="s"><v>7</v></c>', None),
        ('<c t="str"><f>A1</f><v>result</v></c>', "result"),
        ('<c t="inlineStr"><is><t>in</t><t>line</t></is></c>', "inline"),
        ("<c/>", None),
    ],
)
def test_every_kind_of_cell(cell, text):
    assert workbook_rows(book_of_cells(cell)) == [[text]]


def test_cells_without_references_follow_each_other():
    rows = workbook_rows(book_of_cells("<c><v>1</v></c><c r='D1'><v>4</v></c><c><v>5</v></c><c r='ZZZZZZ1'><v>6</v></c>", ""))
    assert rows == [["1", None, None, "4", "5", "6"], []]


def test_no_value_stops_the_load_of_other_files(spark):
    header = "".join(f'<c t="str"><v>{name}</v></c>' for name in ("Store", "SKU", "Sale Date"))

    def line(store: str, date: str) -> str:
        return f'<c t="str"><v>{store}</v></c><c><v>7</v></c>{date}'

    books = {
        # Made-up mistakes: a date typed as one number, a barcode, an error, and a file that is cut off.
        "odd.xlsx": book_of_cells(
            header, line("A", "<c><v>20240304</v></c>"), line("B", "<c s='1'><v>5012345678901</v></c>"), line("C", '<c t="e"><v>#N/A</v></c>'), ""
        ),
        "good.xlsx": book_of_cells(header, line("D", "<c><v>45355.75</v></c>"), line("E", '<c t="d"><v>2024-03-05</v></c>')),
        "cut.xlsx": book_of_cells(header)[:200],
    }
    cells = parse_files(spark.createDataFrame([(n, bytearray(b)) for n, b in books.items()], "file_name string, content binary"))
    found = sorted((r.Store_Name or "", r.Item_Code, r.Date_Of_Sale) for r in delivered_lines(cells).collect())
    assert found == [
        ("", None, None), ("A", "7", None), ("B", "7", None), ("C", "7", None),
        ("D", "7", dt.date(2024, 3, 4)), ("E", "7", dt.date(2024, 3, 5)),
    ]
    assert [r.file_name for r in unusable_files(cells).collect()] == ["cut.xlsx"]
