"""Reference SQL (DuckDB dialect) for the cleaned line table."""

from __future__ import annotations

from tillscope.operators.cleaning import NAME_COLUMNS


def _spellings(column: str) -> str:
    return f"""{column}_names AS (
    SELECT {column} AS value, first_value({column}) OVER (
        PARTITION BY lower(regexp_replace(trim({column}, ' '), ' +', ' ', 'g')) ORDER BY count(*) DESC, {column}
    ) AS spelling
    FROM lines WHERE {column} IS NOT NULL GROUP BY {column}
)"""


CLEAN_SALES_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM pos_lines),
{", ".join(_spellings(c) for c in NAME_COLUMNS)}
SELECT line_id, Store_Name_names.spelling AS Store_Name, Item_Code, Item_Barcode,
       {", ".join(f"{c}_names.spelling AS {c}" for c in NAME_COLUMNS[1:-1])},
       Quantity, Total_Sales, RRP, Supplier_names.spelling AS Supplier, Date_Of_Sale,
       CASE WHEN Quantity > 0 THEN Total_Sales / Quantity END AS realised_unit_price
FROM lines
{" ".join(f"LEFT JOIN {c}_names ON lines.{c} = {c}_names.value" for c in NAME_COLUMNS)}
"""
