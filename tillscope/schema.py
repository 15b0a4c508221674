"""Canonical column names and types of the line table and of the result tables.

Every store export, whatever its headers, is projected onto the same 13 source
columns; loading adds the realised unit price as a 14th. The result tables
written by the jobs have fixed schemas so they can be reloaded without type
inference.
"""

from __future__ import annotations

STORE = "Store_Name"
ITEM = "Item_Code"
BARCODE = "Item_Barcode"
DESCRIPTION = "Description"
CATEGORY = "Category"
DEPARTMENT = "Department"
SUB_DEPARTMENT = "Sub_Department"
SECTION = "Section"
QUANTITY = "Quantity"
SALES = "Total_Sales"
RRP = "RRP"
SUPPLIER = "Supplier"
SALE_DATE = "Date_Of_Sale"
PRICE = "realised_unit_price"

# The 13 source columns in their canonical order, with Spark SQL types.
SOURCE_COLUMNS: list[tuple[str, str]] = [
    (STORE, "string"),
    (ITEM, "string"),
    (BARCODE, "string"),
    (DESCRIPTION, "string"),
    (CATEGORY, "string"),
    (DEPARTMENT, "string"),
    (SUB_DEPARTMENT, "string"),
    (SECTION, "string"),
    (QUANTITY, "double"),
    (SALES, "double"),
    (RRP, "double"),
    (SUPPLIER, "string"),
    (SALE_DATE, "date"),
]
LINE_COLUMNS: list[tuple[str, str]] = SOURCE_COLUMNS + [(PRICE, "double")]
LINE_NAMES = [name for name, _ in LINE_COLUMNS]

TEXT_COLUMNS = [name for name, kind in SOURCE_COLUMNS if kind == "string"]
NUMERIC_COLUMNS = [QUANTITY, SALES, RRP, PRICE]

# Accepted header spellings per canonical column, in priority order: the first
# spelling present in a file wins. Matching is case-sensitive and applies to
# headers after outer white space is stripped and spaces and hyphens become "_".
HEADER_ALIASES: dict[str, list[str]] = {
    STORE: ["Store", "StoreName", "Store_Name"],
    ITEM: ["Item_Code", "ItemCode", "SKU", "Sku_Code"],
    BARCODE: ["Item_Barcode", "Barcode", "ItemBarcode"],
    DESCRIPTION: ["Description", "Item_Description", "ItemDesc"],
    CATEGORY: ["Category"],
    DEPARTMENT: ["Department"],
    SUB_DEPARTMENT: ["Sub_Department", "SubDepartment", "Sub_Dept"],
    SECTION: ["Section", "Segment"],
    QUANTITY: ["Quantity", "Qty", "Units"],
    SALES: ["Total_Sales", "Sales_Value", "Sales"],
    RRP: ["RRP", "Price_RRP"],
    SUPPLIER: ["Supplier", "Vendor", "Manufacturer"],
    SALE_DATE: ["Date_Of_Sale", "Sale_Date", "Transaction_Date", "Date"],
}

# File extensions (lower case) that the loaders accept.
SUPPORTED_EXTENSIONS = ["csv", "txt", "xlsx", "xls", "parquet", "pq"]

RATE_COLUMNS = [
    "missing_rate",
    "dup_rate",
    "neg_qty_rate",
    "bad_rrp_rate",
    "extreme_price_rate",
]
SCORE_COLUMNS = [
    "score_completeness",
    "score_uniqueness",
    "score_validity",
    "avg_rrp_std",
    "score_consistency",
    "data_health_score",
]


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def _health_columns(group: str) -> list[tuple[str, str]]:
    return (
        [(group, "string"), ("rows", "bigint")]
        + [(c, "double") for c in RATE_COLUMNS]
        + [(c, "double") for c in SCORE_COLUMNS]
    )


PROMO_SUMMARY_COLUMNS: list[tuple[str, str]] = [
    (STORE, "string"),
    (ITEM, "string"),
    ("baseline_units", "double"),
    ("promo_units", "double"),
    ("promo_days_count", "bigint"),
    ("baseline_days_count", "bigint"),
    ("promo_uplift_pct", "double"),
    (DESCRIPTION, "string"),
    (SUPPLIER, "string"),
    (SUB_DEPARTMENT, "string"),
    (SECTION, "string"),
    ("promo_coverage_sku", "double"),
    ("avg_price_all", "double"),
    ("avg_rrp_all", "double"),
    ("avg_discount_depth_all", "double"),
    ("units_all", "double"),
    ("baseline_avg_price", "double"),
    ("promo_avg_price", "double"),
]

PRICE_INDEX_COLUMNS: list[tuple[str, str]] = [
    (STORE, "string"),
    (SUB_DEPARTMENT, "string"),
    (SECTION, "string"),
    ("focal_avg_price", "double"),
    ("focal_units", "double"),
    ("peer_avg_price", "double"),
    ("peer_units", "double"),
    ("price_index", "double"),
]

PRICE_INDEX_ROLLUP_COLUMNS: list[tuple[str, str]] = [
    ("focal_avg_price_rollup", "double"),
    ("peer_avg_price_rollup", "double"),
    ("price_index_rollup", "double"),
]

PROFILE_COLUMNS_COLUMNS: list[tuple[str, str]] = [
    ("column_name", "string"),
    ("data_type", "string"),
    ("non_null", "bigint"),
    ("missing", "bigint"),
    ("distinct_values", "bigint"),
]

_PROFILE_STATISTICS = ["min", "max", "sum", "mean", "std", "p05", "p25", "p50", "p75", "p95"]
PROFILE_NUMERIC_COLUMNS: list[tuple[str, str]] = (
    [("column_name", "string")]
    + [(c, "double") for c in _PROFILE_STATISTICS + ["skewness", "kurtosis"]]
    + [("zeros", "bigint"), ("negatives", "bigint")]
)

# Fixed schemas of the tables that are read back by name: the five KPI result
# tables, and the two profile tables other profile tables are derived from.
RESULT_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "data_quality_store": _health_columns(STORE),
    "data_quality_supplier": _health_columns(SUPPLIER),
    "promo_summary": PROMO_SUMMARY_COLUMNS,
    "price_index": PRICE_INDEX_COLUMNS,
    "price_index_rollup": PRICE_INDEX_ROLLUP_COLUMNS,
    "profile_columns": PROFILE_COLUMNS_COLUMNS,
    "profile_numeric": PROFILE_NUMERIC_COLUMNS,
}
RESULT_SCHEMAS: dict[str, str] = {name: _ddl(cols) for name, cols in RESULT_COLUMNS.items()}
LINE_SCHEMA = _ddl(LINE_COLUMNS)
