"""Header resolution, value parsing and format dispatch for raw exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillscope.functions.parsing import clean_header, file_extension, parse_number, parse_sale_date
from tillscope.sources import exports
from tillscope.sources.files import detect_format, has_line_breaks, load_sales, resolve_aliases, scan_csv
from tillscope.sources.pos import normalise_lines


def test_header_cleaning_and_aliases():
    chosen = resolve_aliases([" Store Name ", "Sub-Dept", "Qty", "Vendor", "Sale Date"])
    assert chosen["Store_Name"] == " Store Name "
    assert chosen["Sub_Department"] == "Sub-Dept"
    assert chosen["Quantity"] == "Qty"
    assert chosen["Supplier"] == "Vendor"
    assert chosen["Date_Of_Sale"] == "Sale Date"


def test_first_alias_wins_and_case_matters():
    assert resolve_aliases(["Store_Name", "Store"])["Store_Name"] == "Store"
    chosen = resolve_aliases(["qty", "Date of Sale"])
    assert chosen["Quantity"] is None and chosen["Date_Of_Sale"] is None


def test_header_expression_matches_python_rule(spark):
    raw = [" Store Name ", "Sub-Dept", "\tQty\n", "Date of Sale", "Item-Barcode"]
    df = spark.createDataFrame([(h,) for h in raw], "h string")
    got = [r.c for r in df.select(clean_header(F.col("h")).alias("c")).collect()]
    assert got == ["Store_Name", "Sub_Dept", "Qty", "Date_of_Sale", "Item_Barcode"]


def test_number_parsing(spark):
    texts = ["12", "12.00", "1e2", "1.2e+06", "-3.5", "abc", "1,200", "12d", "NaN", "", "#VALUE!", "-"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    assert got == [12.0, 12.0, 100.0, 1.2e6, -3.5] + [None] * 7


def test_date_parsing(spark):
    texts = [
        "2024-01-05", "2024-01-05 10:00:00", "1/5/2024", "01/05/2024",
        "2024-02-30", "13/45/2024", "00/00/0000", "2024-01-05 25:00:00", "junk",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_sale_date(F.col("t")).alias("d")).collect()]
    jan5 = dt.date(2024, 1, 5)
    assert got == [jan5, jan5, jan5, jan5, None, None, None, None, None]


def test_file_extensions(spark):
    names = ["a.CSV", "b.txt", "c.XLSX", "d.pq", "e.json", "dir/f.Parquet", ".hidden", "noext"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.e for r in df.select(file_extension(F.col("n")).alias("e")).collect()]
    assert got == ["csv", "txt", "xlsx", "pq", "json", "parquet", "", ""]


def test_format_dispatch():
    assert detect_format("x.CSV") == "csv"
    assert detect_format("x.txt") == "csv"
    assert detect_format("x.pq") == "parquet"
    assert detect_format("x.xlsx") == "workbook"
    with pytest.raises(ValueError):
        detect_format("x.json")


def test_csv_load_keeps_text_and_parses_values(spark, scratch):
    path = os.path.join(scratch, "export.CSV")
    with open(path, "w") as f:
        f.write("Store,Store_Name,SKU,Qty,Sales,RRP,Vendor,Sale Date,Till_No\n")
        f.write("North 01 ,ignored,00123,2,10.50,6,Acme,1/5/2024,T1\n")
        f.write("North 01 ,ignored,00124,abc,NA,,Acme,2024-02-30,T1\n")
    lines = load_sales(spark, path).collect()
    assert [r.Store_Name for r in lines] == ["North 01 ", "North 01 "]
    assert [r.Item_Code for r in lines] == ["00123", "00124"]
    first, second = lines
    assert (first.Quantity, first.Total_Sales, first.RRP) == (2.0, 10.5, 6.0)
    assert first.realised_unit_price == 5.25 and first.Date_Of_Sale == dt.date(2024, 1, 5)
    assert (second.Quantity, second.Total_Sales, second.RRP, second.Date_Of_Sale) == (None,) * 4
    assert first.Description is None and first.Supplier == "Acme"


def test_parquet_load_by_extension(spark, scratch):
    path = os.path.join(scratch, "export.pq")
    spark.createDataFrame([("S1", "7", 3, 9.0)], "StoreName string, ItemCode string, Units int, Sales_Value double").write.parquet(path)
    row = load_sales(spark, path).first()
    assert (row.Store_Name, row.Item_Code, row.Quantity, row.Total_Sales) == ("S1", "7", 3.0, 9.0)
    assert row.realised_unit_price == 3.0


def test_unsupported_extension_is_rejected(spark):
    with pytest.raises(ValueError):
        load_sales(spark, "/nowhere/export.json")


def test_line_schema_validation(spark):
    bad = spark.createDataFrame([("x",)], "Store_Name string")
    with pytest.raises(ValueError, match="missing column"):
        normalise_lines(bad)


def test_export_rows_align_by_position(spark):
    # File and row contents are made up for the test.
    files = spark.createDataFrame(
        [
            (1, "a.csv", dt.datetime(2024, 3, 1), ["Qty", " Store ", "Sale Date", "Store_Name"]),
            (2, "b.json", dt.datetime(2024, 3, 2), ["Qty"]),
            (3, "c.XLSX", dt.datetime(2024, 3, 3), ["SKU", "Units", "Sales"]),
        ],
        "file_id bigint, file_name string, received_at timestamp, header array<string>",
    )
    rows = spark.createDataFrame(
        [
            (1, 1, ["2", "S1", "3/5/2024", "other"]),
            (1, 2, ["N/A", "S1"]),
            (2, 1, ["5"]),
            (3, 1, ["007", None, "12.5"]),
        ],
        "file_id bigint, row_no int, fields array<string>",
    )
    loaded = {(r.file_id, r.row_no): r for r in exports.load_exports(files, rows).collect()}
    assert set(loaded) == {(1, 1), (1, 2), (3, 1)}
    assert loaded[(1, 1)].Store_Name == "S1" and loaded[(1, 1)].Quantity == 2.0
    assert loaded[(1, 1)].Date_Of_Sale == dt.date(2024, 3, 5)
    assert loaded[(1, 2)].Quantity is None and loaded[(1, 2)].Date_Of_Sale is None
    assert loaded[(3, 1)].Item_Code == "007" and loaded[(3, 1)].Quantity is None
    rejected = exports.rejected_files(files).collect()
    assert [(r.file_id, r.extension) for r in rejected] == [(2, "json")]
    mapping = {
        (r.file_id, r.canonical_column): (r.source_header, r.source_position)
        for r in exports.map_export_headers(files).collect()
    }
    assert mapping[(1, "Store_Name")] == (" Store ", 2)
    assert mapping[(1, "Item_Code")] == (None, None)
    assert mapping[(3, "Quantity")] == ("Units", 2)
    report = {
        (r.file_id, r.canonical_column): (r.non_null_raw, r.unparsed)
        for r in exports.export_parse_report(files, rows).collect()
    }
    assert report == {
        (1, "Quantity"): (1, 0),
        (1, "Date_Of_Sale"): (1, 0),
        (3, "Quantity"): (0, 0),
        (3, "Total_Sales"): (1, 0),
    }


def test_dataframe_helpers(spark):
    from tillscope.sources.files import coerce_date, coerce_numeric, normalize_headers

    df = spark.createDataFrame([("12", "1/5/2024"), ("12d", "2024-02-30")], "` Qty ` string, `Sale-Date` string")
    cleaned = normalize_headers(df)
    assert cleaned.columns == ["Qty", "Sale_Date"]
    typed = coerce_date(coerce_numeric(cleaned, ["Qty"]), "Sale_Date").collect()
    assert [(r.Qty, r.Sale_Date) for r in typed] == [(12.0, dt.date(2024, 1, 5)), (None, None)]


def test_text_is_split_unless_fields_go_over_lines(spark, scratch):
    # Made-up exports: only the second has a line break in a field.
    for name, field in (("plain", '"a ""b"" c"'), ("broken", '"first\nsecond, ""x"""')):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.write("Store,Description\n" + f"A,{field}\n" * 3)
    assert not has_line_breaks(spark, f"{scratch}/plain.csv") and has_line_breaks(spark, f"{scratch}/broken.csv")
    assert [r.Description for r in load_sales(spark, f"{scratch}/plain.csv").collect()] == ['a "b" c'] * 3
    assert [r.Description for r in load_sales(spark, f"{scratch}/broken.csv").collect()] == ['first\nsecond, "x"'] * 3
    # Reading in parts gives the same rows as reading in one.
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        parts = scan_csv(spark, f"{scratch}/plain.csv")
        assert parts.rdd.getNumPartitions() > 1 and parts.count() == 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.unset("spark.sql.files.openCostInBytes")
