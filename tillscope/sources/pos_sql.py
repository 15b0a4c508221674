"""Reference SQL (DuckDB dialect) for loading the typed line export."""

from __future__ import annotations

LOAD_POS_PARQUET_SQL = """
SELECT Store_Name, Item_Code, Item_Barcode, Description, Category, Department, Sub_Department,
       Section, Quantity, Total_Sales, RRP, Supplier, Date_Of_Sale,
       CASE WHEN Quantity > 0 THEN Total_Sales / Quantity END AS realised_unit_price
FROM pos_lines
"""
