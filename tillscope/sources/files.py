"""Loading line exports from files of any supported format.

``load_sales`` picks the reader from the file extension (case ignored) and
projects whatever headers the file has onto the canonical line table:
comma-separated text (.csv, .txt), Parquet (.parquet, .pq) and workbooks
(.xlsx, .xls). Any other extension is rejected with ``ValueError``.

Text formats are read with every column as a string, so identifiers keep
their leading zeros, then numbers and dates are parsed with the same rules as
the raw export loader.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.functions.columns import realised_unit_price
from tillscope.functions.parsing import null_if_token, parse_number, parse_sale_date
from tillscope.schema import HEADER_ALIASES, PRICE, SOURCE_COLUMNS

FORMATS = {
    "csv": "csv",
    "txt": "csv",
    "parquet": "parquet",
    "pq": "parquet",
    "xlsx": "workbook",
    "xls": "workbook",
}


def clean_header_name(header: str) -> str:
    """Strip outer white space, then turn spaces and hyphens into '_' (case kept)."""
    return header.strip().replace(" ", "_").replace("-", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned header (see ``clean_header_name``)."""
    return df.toDF(*[clean_header_name(c) for c in df.columns])


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse text columns as numbers; anything that is not wholly a number becomes null."""
    return df.withColumns({c: _from_text(F.col(f"`{c}`"), "double") for c in columns})


def coerce_date(df: DataFrame, column: str) -> DataFrame:
    """Parse a text column as a sale date; other layouts and impossible dates become null."""
    return df.withColumn(column, _from_text(F.col(f"`{column}`"), "date"))


def resolve_aliases(columns: list[str]) -> dict[str, str | None]:
    """For each canonical column, the file column that feeds it, or None.

    Matching is case-sensitive on cleaned names; the first alias present wins
    and, among columns that clean to the same name, the leftmost.
    """
    cleaned: dict[str, str] = {}
    for raw in columns:
        cleaned.setdefault(clean_header_name(raw), raw)
    return {
        canonical: next((cleaned[a] for a in aliases if a in cleaned), None)
        for canonical, aliases in HEADER_ALIASES.items()
    }


def detect_format(path: str) -> str:
    """Reader name for ``path`` from its extension; ValueError when unsupported."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower().lstrip(".")
    if ext not in FORMATS:
        raise ValueError(f"Unsupported file type: .{ext}" if ext else "Unsupported file type")
    return FORMATS[ext]


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of the comma-separated text at ``path`` may go over several lines.

    The first line of such a field opens a quote without closing it, so it has
    an odd number of quotes. The search is split like any text and ends early.
    """
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def scan_csv(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Comma-separated text with a header; every column read as a string.

    Fields with line breaks need ``multi_line``, which reads each file in one
    task. By default it is on only if the text has such fields; without them,
    large files are split.
    """
    if multi_line is None:
        multi_line = has_line_breaks(spark, path)
    return spark.read.options(header=True, escape='"', multiLine=multi_line, inferSchema=False).csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _from_text(column: Column, kind: str) -> Column:
    text = null_if_token(column.cast("string"))
    if kind == "double":
        return parse_number(text)
    if kind == "date":
        return parse_sale_date(text)
    return text


def _from_typed(column: Column, field_type: T.DataType, kind: str) -> Column:
    if kind == "string":
        return column.cast("string")
    if isinstance(field_type, T.StringType):
        return _from_text(column, kind)
    if kind == "double":
        return F.nanvl(column.cast("double"), F.lit(None).cast("double"))
    return column.cast("date")


def normalise(raw: DataFrame) -> DataFrame:
    """Project a frame with export headers onto the 14-column line table.

    Absent canonical columns become null; extra columns are dropped.
    """
    chosen = resolve_aliases(raw.columns)
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name, kind in SOURCE_COLUMNS:
        source = chosen[name]
        if source is None:
            cols.append(F.lit(None).cast(kind).alias(name))
        else:
            cols.append(_from_typed(F.col(f"`{source}`"), types[source], kind).alias(name))
    return raw.select(*cols).withColumn(PRICE, realised_unit_price())


def load_sales(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Load a line export (file or directory) into the canonical line table.

    ``fmt`` overrides the extension (useful for directories): one of 'csv',
    'parquet' or 'workbook'. All files of a directory are read by one header;
    where headers differ from file to file, use ``load_export_folder``.
    """
    reader = fmt or detect_format(path)
    if reader == "csv":
        raw = scan_csv(spark, path)
    elif reader == "parquet":
        raw = scan_parquet(spark, path)
    elif reader == "workbook":
        from tillscope.sources.workbooks import scan_workbooks

        raw = scan_workbooks(spark, path)
    else:
        raise ValueError(f"Unsupported format: {reader}")
    return normalise(raw)


def load_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Load every export below ``path``, each file by its own header, into the canonical line table."""
    from tillscope.sources.delivered import delivered_lines, files_in_folder, parse_files

    return delivered_lines(parse_files(files_in_folder(spark, path)))
