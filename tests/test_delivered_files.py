"""Folders of delivered files load each file by its own header; awkward values and tables stay right."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillscope.functions.parsing import parse_number
from tillscope.operators.profile import profile_histogram
from tillscope.plans import catalog
from tillscope.schema import LINE_SCHEMA
from tillscope.sources.delivered import files_in_folder, parse_files, unusable_files
from tillscope.sources.files import load_export_folder, load_sales
from tillscope.sources.results import read_result, table_dir, write_table


def test_each_file_is_read_by_its_own_header(spark, scratch):
    # Made-up deliveries: same columns under other names and in another order.
    with open(f"{scratch}/one.csv", "w", encoding="utf-8-sig", newline="") as file:
        file.write('Store,SKU,Qty,Total Sales,Sale Date,Description\r\nA,007,2,5.0,2024-03-04,"two\nlines, ""x"""\r\n\r\n')
    with open(f"{scratch}/two.TXT", "w", encoding="utf-8") as file:
        file.write("Total_Sales,Item_Code,Store_Name,Quantity\n9,8,B,3\n4,9,B\n")
    pq.write_table(
        pa.table({"Units": [1.5], "StoreName": ["C"], "Date_Of_Sale": [dt.date(2024, 3, 5)]}), f"{scratch}/three.pq"
    )
    with open(f"{scratch}/four.parquet", "wb") as file:
        file.write(b"cut off")
    lines = load_export_folder(spark, scratch).select("Store_Name", "Item_Code", "Quantity", "Total_Sales", "Date_Of_Sale", "Description")
    assert sorted(map(tuple, lines.collect()), key=str) == [
        ("A", "007", 2.0, 5.0, dt.date(2024, 3, 4), 'two\nlines, "x"'),
        ("B", "8", 3.0, 9.0, None, None),
        ("B", "9", None, 4.0, None, None),
        ("C", None, 1.5, None, dt.date(2024, 3, 5), None),
    ]
    refused = unusable_files(parse_files(files_in_folder(spark, scratch))).collect()
    assert [r.file_name.rsplit("/", 1)[1] for r in refused] == ["four.parquet"]


def test_long_field_is_read_whole(spark, scratch):
    # A made-up delivery with one very long description.
    with open(f"{scratch}/long.csv", "w", encoding="utf-8") as file:
        file.write(f"Store,SKU,Qty,Description\nA,1,2,{'x' * 200_000}\nA,2,3,short\n")
    lines = load_export_folder(spark, scratch).select("Item_Code", "Description").collect()
    assert sorted((r.Item_Code, len(r.Description)) for r in lines) == [("1", 200_000), ("2", 5)]


def test_legacy_workbook_stops_the_load(spark, scratch):
    with open(f"{scratch}/old.xls", "wb") as file:
        file.write(b"legacy")
    with pytest.raises(Exception, match="old.xls"):
        load_sales(spark, f"{scratch}/old.xls").collect()


def test_number_with_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "t string").select(parse_number(F.col("t")).alias("n"))
    assert [r.n for r in rows.collect()] == [None, 12.0]


def test_constant_column_fills_the_first_bin(spark):
    lines = spark.createDataFrame([(3.0,)] * 5, "Quantity double")
    lines = lines.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "Quantity" else F.col("Quantity") for f in spark.createDataFrame([], LINE_SCHEMA).schema])
    counts = profile_histogram(lines).where("column_name = 'Quantity'").orderBy("bin")
    assert [r["count"] for r in counts.collect()] == [5] + [0] * 9


def test_parquet_copy_never_disagrees_with_the_csv(spark, scratch):
    first = read_result(spark, scratch, "price_index")
    row = spark.range(3).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in first.schema])
    write_table(row, scratch, "price_index", also_parquet=True)
    write_table(row.limit(1), scratch, "price_index")
    assert spark.read.parquet(table_dir(scratch, "price_index", "parquet")).count() == 1


def test_loaded_exports_of_two_folders_stay_readable(spark, data_root):
    small = catalog.load_exports(spark, f"{data_root}/sf0.001")
    count = small.count()
    catalog.load_exports(spark, f"{data_root}/sf0.01")
    assert small.count() == count
